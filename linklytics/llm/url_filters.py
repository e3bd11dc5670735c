"""Allow and block rules for page addresses, matched by hashed expressions.

A rule names a host and the beginning of a path. An address is expanded into
the expressions that a rule for it could have: every suffix of its host, with
every beginning of its path that ends in a slash. Rules and expressions meet on
the first bits of their digest; the complete digest and the rule's whole path
are then confirmed, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import LOWER_AZ

PREFIX_DIGITS = 8
UPPER, LOWER = (bytes(range(65, 91)).decode(), bytes(LOWER_AZ[65:91]).decode())


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to different ``url`` values.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the address's path starts with the rule's. The longest
    host and path together wins; of equally long ones the longer host, and then
    ``block``. Without a rule ``rule`` is null and the verdict is ``default``.
    ``urls`` must hold each ``url`` once; a null address has an empty host.
    """
    numbered = rules.where("host is not null and path is not null").select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        _digest(F.col("host"), _folder(F.col("path"))).alias("rule_digest"))
    # Longer expressions than any rule has can't match, which bounds the expansion of odd addresses.
    depth = numbered.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, folders = depth[0] or 0, depth[1] or 0
    parsed = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = F.transform(F.sequence(F.lit(1), F.lit(max(1, labels))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    paths = F.transform(F.sequence(F.lit(1), F.lit(max(1, folders))),
                        lambda n: _folder(F.concat(
                            F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    inside = F.filter(F.array_distinct(F.concat(F.array(F.lit("")), paths)), lambda p: F.startswith(F.col("path"), p))
    asked = parsed.where("host != ''") \
        .withColumn("suffix", F.explode(F.array_distinct(hosts))).withColumn("folder", F.explode(inside)) \
        .withColumn("digest", _digest(F.col("suffix"), F.col("folder")))
    short = lambda c: F.substring(c, 1, PREFIX_DIGITS)
    confirmed = asked.join(numbered, short(F.col("digest")) == short(F.col("rule_digest"))) \
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path")))
    strength = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "rule_verdict",
                        F.concat("rule_host", "rule_path").alias("rule"))
    decided = confirmed.groupBy("url").agg(F.max(strength).alias("best")) \
        .select("url", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("rule_verdict"))
    return parsed.join(decided, "url", "left").select(
        "url", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))


def filter_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    Each different address is judged once, so hot addresses cost no more than
    others; the pages then look their verdict up. Null, empty and malformed
    addresses get no rule. Repeated rows return one row each.
    """
    judged = judge(pages.where("url is not null").select("url").distinct(), rules, default).withColumnRenamed("url", "judged_url")
    empty = F.lit("")
    return pages.select("page_id", "url").join(judged, F.col("url") == F.col("judged_url"), "left").select(
        "page_id", F.coalesce("host", empty).alias("host"), F.coalesce("path", empty).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))
