"""Secrets in texts: candidate strings, judged by a random forest.

Anything that looks like a key is a candidate, and so is whatever is assigned to
a name such as "password" or stands as the password in an address. A random forest, trained from
labelled findings, removes the false positives (checksums, card numbers, paths,
long words, placeholders) by the candidate's length, its changes between kinds
of characters, how much of it dictionary words cover, whether it is part of a
path, and the words next to it. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linklytics.llm.common import materialized, unused

REDACTED = "[SECRET]"
KEY_LIKE = r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.-]{14,}(?![A-Za-z0-9@])={0,2}"
# The text before a value that is assigned to a secret's name, up to an opening quote.
NAMED = r"(?i:password|passwd|pwd|passphrase|secret|token|key)[\"']?\s{0,20}[=:]\s{0,3}"
# The text before the password in an address such as scheme://user:password@host.
IN_ADDRESS = r"://[^\s:/@]*:"
# Values found by their context have any length and any signs. The short tests in front spare most places the long ones.
# In an address the match begins with // and the user name, which ``candidates`` takes off again.
CANDIDATE = "|".join([
    r"(?<=:)//[^\s:/@]*+:[^\s/\"'<>]+(?=@)",
    rf"(?<=\")(?<=[=:]\s{{0,3}}\")(?<={NAMED}\")(?!\[SECRET\])[^\"\n]++(?=\")",
    rf"(?<=')(?<=[=:]\s{{0,3}}')(?<={NAMED}')(?!\[SECRET\])[^'\n]++(?=')",
    rf"(?<=[=:\s])(?<=[=:]\s{{0,3}})(?<={NAMED})(?!\[SECRET\])[^\s\"'=:][^\s\"']*(?<![,;.)\]}}>])",
    KEY_LIKE])
BLOCK = 256

# Parts of ordinary names, which random strings seldom contain.
DICTIONARY = """about access account address admin after align application array author base before black block body
build button cache change class click client code color column comment common component config connect contain content
control copy count create current data date default delete design detail direct display document domain download
element email error event example export false field file filter first font format from function global group guide
header hello height history home host html icon image import index info input install item java json label language
large last layout length level library light line link list load local login machine main manager map master media
member menu message method model module mouse name network next node normal number object online option order output
page panel param part password path person place player point port position post price print private process product
profile program project public query random read record remove report request resource result return right sample
screen script search second section select server service session setting share simple size small source space start
state static status step store stream string style submit support switch system table target task template test text
thing this time title token tool track true type under update upload user value version video view visual wait
web white widget width window with word work world write year your""".split()
SECRET_WORDS = ["password", "passwd", "pwd", "secret", "token", "api", "key", "auth", "bearer", "credential", "aws"]
PLAIN_WORDS = ["sha", "md5", "commit", "checksum", "digest", "uuid", "hash", "order", "isbn", "card", "file", "path", "revision"]
# Beginnings of values that stand for a secret without being one: variables, masks and instructions.
PLACEHOLDER = r"^(?i:[<{*]|\$[{(]|\$[a-z_]+$|%[({]|x+$|your|example|(null|none|true|false|str|string)\b|(os|process|self|config|settings|env)\.|get)"
FEATURES = ["length", "digits", "capitals", "changes", "letters_mixed", "variety", "hexadecimal", "covered", "slashes",
            "dots", "dashes", "issuer", "assigned", "quoted", "secret_words", "plain_words", "signs", "named", "in_address", "placeholder"]


def _places(lengths: Column) -> Column:
    """The sum of all lengths before each one, in blocks: place i is at [i / BLOCK][i % BLOCK].

    Adding to one long array takes time that grows with the square of its size.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * BLOCK + 1, BLOCK))
    start = F.struct(F.lit(0).alias("done"), F.array().cast("array<array<int>>").alias("sums"))
    sums = lambda done, block: F.aggregate(block, F.array(done), lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))
    return F.aggregate(blocks, start, lambda made, block: F.struct(
        F.aggregate(block, made["done"], lambda s, n: s + n).alias("done"),
        F.concat(made["sums"], F.array(sums(made["done"], block))).alias("sums")))["sums"]


def candidates(docs: DataFrame, *ids: str) -> DataFrame:
    """One row for each candidate in ``docs``.

    Returns the columns ``ids``, the candidate's number ``i`` in its text,
    ``start``, ``value``, the text close ``before`` and ``after``, and ``kept``:
    how many characters of the match belong to a user name.
    """
    text = F.coalesce("text", F.lit(""))
    # The generators keep Spark from searching the text again for each use of the pieces.
    cut = docs.select(*ids, F.inline(F.array(F.struct(F.split(text, CANDIDATE, -1).alias("gaps"),
                                                      F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("matches")))))
    steps = F.transform("matches", lambda m, i: F.length(F.col("gaps")[i]) + F.length(m))
    placed = cut.where("size(matches) > 0").select(*ids, "gaps", "matches", F.inline(F.array(F.struct(_places(steps).alias("places")))))

    def around(match: Column, i: Column) -> Column:
        gap = F.col("gaps")[i]
        # A long name directly before a value is a candidate itself, and still belongs to the text before the value.
        joined = F.when((i > 0) & (F.length(gap) <= 4), F.concat(F.right(F.col("matches")[i - 1], F.lit(40)), gap)).otherwise(gap)
        kept = F.when(match.startswith("//"), F.instr(match, ":")).otherwise(0)
        return F.struct(i.alias("i"), (F.col("places")[F.floor(i / BLOCK).cast("int")][i % BLOCK] + F.length(gap) + kept).alias("start"),
                        F.substring(match, kept + 1, F.length(match)).alias("value"),
                        F.lower(F.right(F.concat(joined, F.when(kept > 0, F.lit("//:")).otherwise("")), F.lit(40))).alias("before"),
                        F.lower(F.left(F.col("gaps")[i + 1], F.lit(20))).alias("after"), kept.alias("kept"))

    return placed.select(*ids, F.inline(F.transform("matches", around)))


def with_features(found: DataFrame) -> DataFrame:
    """Add the columns FEATURES to rows with ``value``, ``before`` and ``after``."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    near = F.concat_ws(" ", "before", "after")
    words = lambda known: F.regexp_count(near, F.lit("(?<![a-z])(" + "|".join(known) + ")"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w))), ""))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    columns = {
        "length": size, "digits": share("[0-9]"), "capitals": share("[A-Z]"), "changes": F.length(kinds) / size,
        "letters_mixed": flag(value.rlike("[a-z]") & value.rlike("[A-Z]")),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(40)),
        "hexadecimal": flag(value.rlike("^(?=.*[0-9])[0-9a-f]+$")), "covered": 1 - covered / size,
        "slashes": share("/"), "dots": share(r"\."), "dashes": share("[-_]"),
        "issuer": flag(value.rlike("^(AKIA|ASIA|ghp_|gho_|glpat-|sk_live_|sk-|xox[bp]-|AIza)")),
        "assigned": flag(F.col("before").rlike("[=:]\\s*[\"']?$")), "quoted": flag(F.col("before").rlike("[\"']$")),
        "secret_words": words(SECRET_WORDS), "plain_words": words(PLAIN_WORDS),
        "signs": share("[^A-Za-z0-9]"), "named": flag(F.col("before").rlike(NAMED + "[\"']?$")),
        "in_address": flag(F.col("before").rlike(IN_ADDRESS + "$") & F.col("after").startswith("@")),
        "placeholder": flag(value.rlike(PLACEHOLDER))}
    return found.withColumns({name: column.cast("double") for name, column in columns.items()})


def example_findings(spark: SparkSession, rows: int = 12_000) -> DataFrame:
    """Labelled findings that ship with the scanner: ``before``, ``value``, ``after`` and ``label`` (1: a secret).

    Each row fills one of the forms below with repeatable random characters.
    """
    hexadecimal, letters = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    capitals, digits = letters.upper(), "0123456789"
    mixed, signs = letters + capitals + digits, "$!#%&*^?+-_@"
    forms = [  # before, fixed beginning, alphabet, length, after, label
        ("password=", "", hexadecimal, 18, " ", 1), ("password: ", "", letters + capitals + digits, 16, " ", 1),
        ("db_passwd = '", "", letters + capitals + digits, 20, "'", 1), ("token = \"", "", hexadecimal, 40, "\" ", 1),
        ("auth_token: ", "", letters + capitals + digits, 36, " ", 1), ("api_key = \"", "", letters + digits, 32, "\"", 1),
        ("secret=", "", letters + capitals + digits + "+/", 40, " ", 1), ("authorization: bearer ", "", letters + capitals + digits + "-_", 64, " ", 1),
        (" ", "AKIA", capitals + digits, 16, " ", 1), ("aws key ", "AKIA", capitals + digits, 16, " ", 1),
        (" the ", "ghp_", letters + capitals + digits, 36, " ", 1), ("with ", "sk_live_", letters + capitals + digits, 24, ".", 1),
        ("commit ", "", hexadecimal, 40, " ", 0), ("sha256 ", "", hexadecimal, 64, " ", 0), ("checksum: ", "", hexadecimal, 32, " ", 0),
        ("file digest=", "", hexadecimal, 40, " ", 0), ("revision = \"", "", hexadecimal, 40, "\"", 0), (" ", "", hexadecimal, 32, " ", 0),
        (" the card ", "4", digits, 15, " ", 0), (" ", "", digits, 16, " ", 0), ("order id: ", "", digits, 18, " ", 0),
        (" the ", "", "aeiounrstlhdc", 17, " of ", 0), (" in ", "", "thendrioasl", 15, ", ", 0), (" ", "", "aeinrstlhcgbu", 22, ".", 0),
        (". ", "The", "aeiounrstlhd", 14, " ", 0), (".", "Er", "eniscthgubr", 13, " ", 0), (", ", "En", "aeinrstlhcgbu", 16, ". ", 0),
        (" ", "", "AEIOUNRSTLHD", 17, "!! ", 0), (" ", "", "ENISCTHGUBRA", 20, " ", 0), ("\n", "S", "aeiounrstlhd", 15, " the ", 0),
        (" from ", "192.168.", "0123456789.", 9, " ", 0), (" of ", "80.169.", "0123456789.", 8, " the ", 0),
        ("see path ", "/usr/share/", letters, 12, "/", 0), ("file = \"", "static/images/", letters, 8, "\"", 0), ("from ", "docs/user-guide/", letters, 8, " ", 0),
        ("password=", "your_password_", "here", 4, " ", 0), ("token = \"", "example-token-", "value", 5, "\"", 0), ("key: ", "XXXXXXXXXXXX", "X", 8, " ", 0),
        ("visit ", "www.example.com/page/", letters, 6, " ", 0), (" ", "well-known-state-of-", letters, 7, " ", 0),
        # Signed web tokens of any length.
        ("token=", "eyJ", mixed + "-_.", 240, " ", 1), ("bearer ", "eyJ", mixed + "-_.", 300, "\n", 1), ("id_token: \"", "eyJ", mixed + "-_.", 600, "\"", 1),
        # Values found by their context: short ones, ones with signs, and passwords in addresses.
        ("password=", "", mixed, 13, " ", 1), ("password=", "", letters + digits, 8, " ", 1), ("pwd: ", "", mixed, 10, "\n", 1),
        ("passwd = \"", "", mixed + signs, 12, "\"", 1), ("password=", "", mixed + signs, 18, " ", 1), ("password: ", "", mixed + signs * 2, 9, " ", 1),
        ("secret = '", "", mixed + signs, 28, "'", 1), ("token=", "", mixed, 10, " ", 1), ("api_key: ", "", mixed, 12, " ", 1),
        ("password=", "", letters, 9, " ", 1), ("password = \"", "", letters + "   ", 24, "\"", 1),
        ("postgres://app:", "", mixed, 16, "@db.internal/x", 1), ("mysql://root:", "", letters + digits, 9, "@localhost:3306/", 1),
        ("https://user:", "", mixed + signs, 14, "@host.example/", 1), ("redis://:", "", mixed, 24, "@cache:6379", 1), ("amqp://svc:", "", letters, 9, "@mq/", 1),
        ("password: ", "", letters, 7, " ", 0), ("the key: ", "", letters, 5, " ", 0), ("token: ", "", letters, 4, " ", 0), ("key = ", "", digits, 2, " ", 0),
        ("key=", "", letters, 5, ")", 0), ("token: ", "", letters, 9, " of ", 0), ("password=", "passwor", "d", 1, ", ", 0), ("token=", "toke", "n", 1, ")", 0),
        ("password=", "${", capitals + "_", 10, "} ", 0), ("password: ", "<", letters, 8, "> ", 0), ("password=", "*******", "*", 2, " ", 0),
        ("secret = ", "os.environ[", capitals, 8, "\"", 0), ("token = ", "get_token(", letters, 4, ")", 0), ("password = ", "Non", "e", 1, "\n", 0),
        ("postgres://user:", "passwor", "d", 1, "@localhost/", 0), ("https://user:", "${", capitals, 8, "}@host/", 0)]
    table = spark.createDataFrame([(i, *f) for i, f in enumerate(forms)],
                                  "form int, before string, head string, alphabet string, size int, after string, label int")
    # The length varies by up to a quarter, so that the forest doesn't learn exact ones.
    size = F.col("size") - F.pmod(F.xxhash64("id", F.lit(-1)), F.floor(F.col("size") / 4) + 1).cast("int") * (F.col("head") == "").cast("int")
    characters = F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(
        F.col("alphabet"), F.pmod(F.xxhash64("id", i), F.length("alphabet")).cast("int") + 1, F.lit(1)))
    return spark.range(rows).withColumn("form", (F.col("id") % len(forms)).cast("int")).join(F.broadcast(table), "form") \
        .select("before", F.concat("head", F.array_join(characters, "")).alias("value"), "after", "label")


def train(findings: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """A random forest from labelled findings (``before``, ``value``, ``after``, ``label`` 0 or 1)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label").fit(
        rows.select("features", F.col("label").cast("double").alias("label")))


def judge(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Add ``score``, the forest's probability that a candidate is a secret."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found))
    return model.transform(rows).select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, min_score: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict.

    Returns ``doc_id``, ``start`` (characters before it), ``length``,
    ``preview`` (its first four characters), ``sha256`` of the value, ``score``
    and ``is_secret``. The value itself is left out, so that a report of
    findings leaks nothing. Texts that are null or empty, and texts without
    candidates, give no row; repeated documents give their findings again.
    """
    return judge(candidates(docs, "doc_id"), model).select(
        "doc_id", "start", F.length("value").alias("length"), F.left("value", F.lit(4)).alias("preview"),
        F.sha2("value", 256).alias("sha256"), "score", (F.col("score") >= min_score).alias("is_secret"))


def redact(text: Column, verdicts: Column, mark: str = REDACTED) -> Column:
    """``text`` with ``mark`` in place of each secret; ``verdicts`` has ``kept`` and ``secret`` of every candidate in order."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda match, i: F.when(
        verdicts[i]["secret"], F.concat(F.left(match, verdicts[i]["kept"]), F.lit(mark))).otherwise(match))
    return F.array_join(F.zip_with(F.split(text, CANDIDATE, -1), matches, lambda gap, match: F.concat(gap, F.coalesce(match, F.lit("")))), "")


def redact_secrets(docs: DataFrame, model: RandomForestClassificationModel, min_score: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark, and ``n_chars`` of changed texts brought up to date.

    Null and empty texts stay as they are, and so do texts without a secret.
    """
    own_id, own_key, own_verdicts = (unused(docs, n) for n in ("secret_id", "secret_key", "verdicts"))
    keyed = docs.select("text", F.col("doc_id").alias(own_id), F.xxhash64("text").alias(own_key))
    verdict = F.struct("i", "kept", (F.col("score") >= min_score).alias("secret"))
    # A text's candidates are gathered without their values, and repeated documents count once.
    verdicts = materialized(judge(candidates(keyed, own_id, own_key), model).groupBy(own_id, own_key)
                            .agg(F.sort_array(F.collect_set(verdict)).alias(own_verdicts))
                            .where(F.exists(own_verdicts, lambda v: v["secret"])))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_key))
    clean = F.when(F.col(own_verdicts).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(own_verdicts)))
    joined = docs.join(verdicts, same, "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(own_verdicts).isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
