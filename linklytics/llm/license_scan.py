"""Licence statements in texts, by a trained paragraph classifier.

Logistic regression on single words and word pairs gives every paragraph the
probability of each licence family and of "unknown". The probabilities are
calibrated on notices that the regression has not seen. A family counts only if
a comparison confirms it: a long statement must share its wording with one of
the family's known notices, and a short one must name the family's licence as a
title, after a label or in a grant, in whatever version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import id_share
from linklytics.llm.license_notices import FORMS, MENTIONS, NAMES, NOTICES

UNKNOWN = "unknown"
SHINGLE_WORDS = 5
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
# "GPLv3" is read as "GPL 3".
_JOINED = re.compile(r"\b([al]?gpl|mpl|apache)v?(?=\d)")
# A paragraph ends with its line; long ones are read sentence by sentence. A label such as "License:" stays with its value.
_PARAGRAPH = re.compile(r"[^\n]+?(?:(?:[.!?;]|(?<!identifier)(?<!license)(?<!licence):)(?=\s)|(?=\n)|\Z)", re.IGNORECASE)

_NAMES = {tuple(name.split()): family for name, family in NAMES.items()}
_FIRST_WORDS = {name[0] for name in _NAMES}
_LONGEST_NAME = max(map(len, _NAMES))
_NUMBER = re.compile(r"v?\d+(?:\.\d+)*")
# Words between a grant and the name, in titles beside the name, and in labels before it.
_BETWEEN = set("the a an terms conditions and of either both gnu new modified simplified revised permissive standard version".split())
_TITLE = set("the a gnu license public software version v clause new modified simplified revised international unported universal or later only".split())
_LABEL = set("spdx license identifier project software code the gnu".split())
_GRANTS = set("licensed released distributed available published provided offered shared made issued governed covered subject redistributed".split())
_JOINING = _BETWEEN | {"license", "or", "later", "only"}
_DENIALS = {"not", "never", "longer", "isn", "aren", "wasn"}


def words_of(text: str) -> list[str]:
    return _WORD.findall(_JOINED.sub(r"\1 ", text.lower().replace("licence", "license")))


def grams(words: list[str]) -> list[str]:
    return [*words, *map(" ".join, zip(words, words[1:]))]


def _essence(words: list[str]) -> set[str]:
    """What a short statement says: without versions and filling words, and with one word for all grants."""
    return {"granted" if w in _GRANTS else w for w in words if w not in _BETWEEN and not _NUMBER.fullmatch(w)}


def shingles(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def named_licenses(words: list[str]) -> list[tuple[int, int, bool]]:
    """Names of licences by which a short statement grants them: where each starts and ends, and whether it is denied.

    Further names count if only words such as "or" stand between them and a name that counts.
    """
    found: list[tuple[int, int, bool]] = []
    at, counted = 0, None
    while at < len(words):
        size = next((n for n in range(_LONGEST_NAME, 0, -1) if tuple(words[at:at + n]) in _NAMES), 0) if words[at] in _FIRST_WORDS else 0
        if not size:
            at += 1
            continue
        family, end = _NAMES[tuple(words[at:at + size])], at + size
        number = next((w.lstrip("v") for w in words[end:end + 4] if _NUMBER.fullmatch(w)), None)
        # Families that carry a version are that version only.
        fits = family is not None and not (family.endswith("-2.0") and number and number.split(".")[0] != "2")
        start = at
        while start and (words[start - 1] in _BETWEEN or _NUMBER.fullmatch(words[start - 1])):
            start -= 1
        before, after = words[:start], words[end:]
        called = "license" in words[at:end + 4]
        title = all(w in _TITLE or w in words[at:end] or _NUMBER.fullmatch(w) for w in words[:at] + after) and (
            called or family == "Unlicense" or family not in ("MIT", "ISC") and (size > 1 or number is not None))
        label = "license" in before and _LABEL.issuperset(before)
        grant = before[-1:] in (["under"], ["by"], ["to"]) and (before[-2:-1] and before[-2] in _GRANTS or before[-1] == "under" and called)
        listed = counted is not None and all(w in _JOINING or _NUMBER.fullmatch(w) for w in words[counted:at])
        if fits and (title or label or grant or listed or after[:1] == ["licensed"]):
            found.append((at, end, found[-1][2] if listed else not _DENIALS.isdisjoint(before[-5:])))
            counted = end
        at = end
    return found


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LicenseModel:
    families: list[str]
    vocabulary: dict[str, int]
    weights: np.ndarray
    temperature: float
    notices: dict[str, list[str]]

    @cached_property
    def templates(self) -> dict[str, list[set[str]]]:
        return {family: [shingles(words_of(s)) for n in own for s in _PARAGRAPH.findall(n)] for family, own in self.notices.items()}

    @cached_property
    def pairs(self) -> set[str]:
        return {p for own in self.notices.values() for n in own for p in grams(words_of(n)) if " " in p}

    def probabilities(self, words: list[str]) -> np.ndarray:
        known = [self.vocabulary[g] for g in grams(words) if g in self.vocabulary]
        x = self.weights[known].sum(axis=0) / max(1.0, len(known)) ** 0.5 + self.weights[-1]
        return _softmax(x[None, :] / self.temperature)[0]

    def similarity(self, words: list[str], family: str) -> float:
        """Largest share of a notice's shingles that are in the paragraph, or of the paragraph's in a notice."""
        own = shingles(words)
        return max((len(own & t) / min(len(own), len(t)) for t in self.templates.get(family, [])), default=0.0)

    @cached_property
    def forms(self) -> dict[str, list[set[str]]]:
        """The words of short statements of each family, in all forms."""
        made: dict[str, list[set[str]]] = {}
        for name, family in NAMES.items():
            if family in self.notices:
                made.setdefault(family, []).extend(_essence(words_of(form.format(name))) for form in [*FORMS, "{}"] if form != "{}" or "license" in name)
        return made

    def stated(self, words: list[str]) -> list[tuple[str, float, float]]:
        """``family``, ``probability`` and ``similarity`` of each licence that a short statement names and does not deny.

        The classifier tells the family from the name and the words of the
        grant; a statement of that family in a known form has to confirm it.
        """
        found: dict[str, tuple[str, float, float]] = {}
        names = named_licenses(words)
        start = names[0][0] if names else 0
        while start and (words[start - 1] in _BETWEEN or _NUMBER.fullmatch(words[start - 1])):
            start -= 1
        for at, end, denied in names:
            own = words[max(0, start - 2):names[0][0]] + words[at:end + 1]
            if end < len(words) and words[end] in _FIRST_WORDS:
                own.pop()
            p = self.probabilities(own)
            family, essence = self.families[int(p.argmax())], _essence(own)
            alike = max((len(form & essence) / len(form) for form in self.forms.get(family, [])), default=0.0)
            if not denied and family != UNKNOWN:
                found.setdefault(family, (family, float(p.max()), alike))
        return list(found.values())

    def paragraphs(self, text: str | None, min_probability: float, min_similarity: float) -> list[tuple]:
        """``start``, ``end``, ``family``, ``probability`` and ``similarity`` of each confirmed statement."""
        found, heading = [], []
        for m in _PARAGRAPH.finditer(text or ""):
            words = words_of(m[0])
            said = heading + words
            names = [] if _FIRST_WORDS.isdisjoint(said) else named_licenses(said)
            heading = words if words == ["license"] else []
            if names:
                confirmed = [s for s in self.stated(said) if s[1] >= min_probability and s[2] >= min_similarity]
                found += [(m.start(), m.end(), *s) for s in confirmed]
                if confirmed or all(denied for _, _, denied in names):
                    continue
            # A paragraph confirmed by a notice shares a shingle with it, and so at least one word pair.
            if len(words) < 2 or self.pairs.isdisjoint(map(" ".join, zip(words, words[1:]))):
                continue
            p = self.probabilities(words)
            best = int(p.argmax())
            family = self.families[best]
            if family != UNKNOWN and p[best] >= min_probability:
                alike = self.similarity(words, family)
                if alike >= min_similarity:
                    found.append((m.start(), m.end(), family, float(p[best]), float(alike)))
        return found


def _examples(notices: dict[str, list[str]], unknown: list[str]) -> list[tuple[str, list[str]]]:
    """Labelled paragraphs: the notices, their sentences and halves, and paragraphs without a licence."""
    out = [(UNKNOWN, words_of(t)) for t in unknown]
    for family, own in notices.items():
        for notice in own:
            words = words_of(notice)
            half = len(words) // 2
            parts = [words, *(words_of(s) for s in _PARAGRAPH.findall(notice))]
            if half >= 8:
                parts += [words[:half], words[half:], words[half // 2:half + half // 2]]
            out += [(family, p) for p in parts if len(p) > 2]
    out += [(family, words_of(form.format(name))) for name, family in NAMES.items() if family in notices for form in FORMS]
    return out


def _regression(x: np.ndarray, y: np.ndarray, classes: int) -> np.ndarray:
    """Multinomial logistic regression by accelerated gradient steps with a small ridge penalty."""
    balance = (len(y) / classes / np.maximum(1, np.bincount(y, minlength=classes)))[y][:, None]
    w = ahead = np.zeros((x.shape[1], classes))
    goal = np.eye(classes)[y]
    for i in range(300):
        gradient = x.T @ (balance * (_softmax(x @ ahead) - goal)) / len(y) + 1e-4 * ahead
        new = ahead - 2.0 * gradient
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def fit(paragraphs: list[str], notices: dict[str, list[str]] = NOTICES) -> LicenseModel:
    """Train on ``notices`` and on ``paragraphs`` that state no licence.

    Every third example is held out to calibrate: the temperature that makes
    the held-out labels likeliest divides all scores. The final regression then
    sees all examples.
    """
    examples = _examples(notices, MENTIONS + paragraphs)
    families = [UNKNOWN, *sorted(notices)]
    vocabulary = {g: i for i, g in enumerate(sorted({g for f, w in examples if f != UNKNOWN for g in grams(w)}))}
    x = np.zeros((len(examples), len(vocabulary) + 1))
    for row, (_, words) in zip(x, examples):
        known = [vocabulary[g] for g in grams(words) if g in vocabulary]
        np.add.at(row, known, 1 / max(1.0, len(known)) ** 0.5)
        row[-1] = 1
    y = np.array([families.index(f) for f, _ in examples])
    held_out = np.arange(len(y)) % 3 == 2
    scores = x[held_out] @ _regression(x[~held_out], y[~held_out], len(families))
    fit_of = lambda t: np.log(_softmax(scores / t)[np.arange(held_out.sum()), y[held_out]] + 1e-12).sum()
    temperature = max(np.geomspace(0.3, 3, 24), key=fit_of)
    return LicenseModel(families, vocabulary, _regression(x, y, len(families)), float(temperature), notices)


def ordinary_paragraphs(docs: DataFrame, rows: int = 400) -> list[str]:
    """A bounded sample of ``rows`` paragraphs that name no licence, as examples of "unknown"."""
    share = 20 * rows / max(1, docs.count())
    # An excerpt from anywhere in the text, up to the end of its line.
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.char_length("text")) + 1
    excerpt = F.trim(F.regexp_extract(F.substring("text", place.cast("int"), F.lit(400)), r"\s([^\n]+)", 1))
    return [r["p"] for r in docs.where((id_share(F.col("doc_id")) < share) & (F.trim("text") != "")).select(excerpt.alias("p"), "doc_id")
            .where("p != '' and not p rlike '(?i)licen[sc]e|copyright|CC BY|CC0'").orderBy(F.xxhash64("doc_id"), "p").limit(rows).collect()]


def scan_licenses(docs: DataFrame, model: LicenseModel, min_probability: float = 0.5, min_similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``licenses`` and ``statements`` of every document.

    ``statements`` lists each confirmed paragraph with its place (``start``,
    ``end`` in characters), ``family``, ``probability`` and ``similarity`` (to a
    known notice, or to a known form where it only names the licence); a
    paragraph that names several licences is listed once for each;
    ``licenses`` are the different families, sorted; ``license`` is the family
    of the most probable statement, the first of equal ones. Null and empty
    texts, and texts without a confirmed statement, have a null ``license``.
    Repeated rows return one row each.
    """
    kind = "array<struct<start:int,end:int,family:string,probability:double,similarity:double>>"

    @F.pandas_udf(kind)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.paragraphs(t, min_probability, min_similarity) for t in texts], dtype=object)

    found = docs.select("doc_id", scan("text").alias("statements"))
    best = F.aggregate("statements", F.struct(F.lit(-1.0).alias("probability"), F.lit(None).cast("string").alias("family")), lambda b, s: F.when(
        s["probability"] > b["probability"], F.struct(s["probability"].alias("probability"), s["family"].alias("family"))).otherwise(b))
    return found.select("doc_id", best["family"].alias("license"),
                        F.array_sort(F.array_distinct(F.transform("statements", lambda s: s["family"]))).alias("licenses"), "statements")
