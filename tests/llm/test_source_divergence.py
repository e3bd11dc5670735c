"""Distances between sources against sums over all of a language's terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from linklytics.llm.source_divergence import compare_sources

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def dense(rows, min_documents=10, top=10):
    """Every pair of sources over every kept term."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = WORD.findall(lower(text or ""))
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    kept = {lang: sorted(t for t, n in counted.items() if n >= min_documents) for lang, counted in docs.items()}

    def shares(counted, lang):
        total = sum(counted[t] for t in kept[lang])
        return {t: 1 + 1_000_000_000 * (counted[t] + 2) // (total + 2 * len(kept[lang])) for t in kept[lang]}

    far = lambda p, q: (p - q) ** 2 // (p + q)
    ranked = lambda lang, source, part, items: [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(
        sorted(items, key=lambda e: (-e[0], e[1].encode())), 1)]
    found = []
    for (lang, source), counted in groups.items():
        p = shares(counted, lang)
        q = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()), lang)
        peers = [(sum(far(p[t], other[t]) for t in kept[lang]), name) for (l, name), c in groups.items()
                 if l == lang and name != source for other in [shares(c, lang)]]
        found += ranked(lang, source, "pair", peers)
        found += ranked(lang, source, "term", [(far(p[t], q[t]), t) for t in kept[lang] if counted[t] and p[t] > q[t]])[:top]
    return sorted(found)


def compared(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "lang string, source string, text string, term int, item string, rank int")
    return sorted(map(tuple, compare_sources(table.repartition(3), **options).collect()))


def test_equals_the_sum_over_all_terms(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Éa", "漢字", "ÄB", "a", "A", "don't", "x1y", " ", "zz", *("w" + chr(97 + i) + chr(97 + j) for i in range(9) for j in range(9))]
    rows = [(lang, source, " ".join(rng.choices(words, [rng.random() ** (3 + ord(source[-1]) % 3) for _ in words], k=rng.randint(1, 40))))
            for lang in ("en", "de") for source in ("s1", "s2", "s3", "Ä4") for _ in range(25)]
    rows += [("en", None, None), (None, "s1", "w w"), (None, None, ""), ("fr", "only", "un deux"), *[("en", "s1", "same words here")] * 12]
    monkeypatch.setattr("linklytics.llm.source_divergence.SHARD_ROWS", 90)
    monkeypatch.setattr("linklytics.llm.source_divergence.TERMS_AT_ONCE", 50)
    assert compared(spark, rows) == dense(rows)
    assert compared(spark, rows, min_documents=3, top_terms=2) == dense(rows, 3, 2)


def test_without_terms_or_rows(spark):
    rows = [("en", "b", "1 2 3"), ("en", "a", None), ("en", "c", "rare")]
    assert compared(spark, rows) == dense(rows)
    assert [r[4] for r in compared(spark, rows)] == [0] * 6
    assert compared(spark, []) == []
