"""Short codes: routes reserved by the service, path parsing and base 62."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linklytics.functions.values import col

# Paths the service answers itself; they are never short codes.
RESERVED_ROUTES = ["login-user", "signup-user", "auth", "logout", "favicon.ico",
                   "links", "link-auth", "index.html"]

# Digits of the short codes, in value order: a-z, A-Z, 0-9.
BASE62_ALPHABET = ("abcdefghijklmnopqrstuvwxyz"
                   "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
                   "0123456789")

# The largest bigint needs eleven digits; longer text is never a code.
MAX_CODE_DIGITS = 11
MAX_NUMBER = 2 ** 63 - 1


def path_code(path: str | Column) -> Column:
    """The first path segment: cut at '?' or '#', drop one leading '/'."""
    return F.regexp_extract(col(path), r"^/?([^/?#]*)", 1)


def is_link_code(code: str | Column) -> Column:
    code = col(code)
    return (code != F.lit("")) & ~code.isin(RESERVED_ROUTES)


def _div(c: Column, d: int) -> Column:
    """Exact floor division of a non-negative bigint column by a constant."""
    return F.floor(c.cast("decimal(20,0)") / F.lit(d).cast("decimal(20,0)")).cast("long")


def base62_code(n: str | Column) -> Column:
    """Bijective base 62 of a positive sequence number (1 -> 'a', 63 -> 'aa').

    While n > 0 the next digit, from the right, is alphabet[(n - 1) mod 62]
    and n becomes (n - 1) div 62; the loop runs over a fixed number of steps
    and stops changing once n reaches 0.
    """
    n = col(n).cast("long")
    alphabet = F.lit(BASE62_ALPHABET)

    def step(acc: Column, _: Column) -> Column:
        rest = acc["n"] - F.lit(1)
        digit = F.substring(alphabet, (F.pmod(rest, F.lit(62)) + 1).cast("int"), 1)
        nxt = F.struct(_div(rest, 62).alias("n"), F.concat(digit, acc["s"]).alias("s"))
        return F.when(acc["n"] > 0, nxt).otherwise(acc)

    start = F.struct(n.alias("n"), F.lit("").alias("s"))
    code = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_CODE_DIGITS)), start, step, lambda acc: acc["s"])
    return F.when(n >= 1, code)


def base62_value(code: str | Column) -> Column:
    """Inverse of ``base62_code``: the sequence number a code stands for.

    NULL when the text has a character outside the alphabet or more digits
    than any code handed out.
    """
    code = col(code)
    valid = code.rlike("^[a-zA-Z0-9]+$") & (F.length(code) <= F.lit(MAX_CODE_DIGITS))
    digit_values = F.transform(
        F.split(code, ""), lambda ch: F.instr(F.lit(BASE62_ALPHABET), ch).cast("decimal(20,0)"))
    value = F.aggregate(digit_values, F.lit(0).cast("decimal(38,0)"),
                        lambda acc, d: (acc * F.lit(62).cast("decimal(10,0)") + d).cast("decimal(38,0)"))
    return F.when(valid & (value <= F.lit(MAX_NUMBER).cast("decimal(38,0)")), value.cast("long"))
