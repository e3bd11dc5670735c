"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string, score int, _spans string"


def documents(spark, texts, source="s", lang="en", first=0):
    """Documents with ids from ``first`` on, and extra columns that share names with columns inside the operators."""
    return spark.createDataFrame([(first + i, t, lang, source, len(t or ""), "x", 7, "y") for i, t in enumerate(texts)], DOCS)


def odd_documents(spark):
    """Null and empty texts, a very long one, null ids and repeated rows."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (None, "a lost text of five words"), (None, None),
            (5, "the same row twice in here"), (5, "the same row twice in here"), (6, "…!?"), (7, "\x00 odd \x7f bytes ÄÖÜ 漢字")]
    return spark.createDataFrame([(i, t, None, None, None, "x", 7, "y") for i, t in rows], DOCS)
