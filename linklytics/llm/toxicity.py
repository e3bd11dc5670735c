"""Toxicity of texts whose words may be disguised.

Disguised spellings (digits and signs for letters, letters spaced out, letters
repeated) are treated as the output of a noisy channel. Each disguised token
is a lattice of possible letters; the Viterbi algorithm finds the reading that
is likeliest under a character language model counted over the whole corpus.
The restored text is then scored by a model learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklytics.llm.common import id_share, materialized

# Letters that a digit or sign can stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SEPARATORS = " .-_*"
SYMBOLS = 27
ORDER = 4
LONGEST_TOKEN = 60

_SPACED = re.compile(r"(?<![^\W_])[a-z0-9@$!|+](?:[ .\-_*]{1,3}[a-z0-9@$!|+](?![^\W_])){2,}")
_REPEATED = re.compile(r"([a-z])\1\1")
_DOUBLED = re.compile(r"\b(?=[a-z]*?([a-z])\1)[a-z]{3,}\b")
_DISGUISED = re.compile(r"[a-z0-9@$!|+(*._\-]+")
_SIGNED = re.compile(r"(?<![\w@$!|+])[a-z0-9@$!|+]*[a-z@$][$@|+](?![\w@$|+])")
_WORD = re.compile(r"[^\W\d_]{2,}")
_EDGES = ".,;:?\"'[]{}<>%&#)"

_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[[ord(c) for c in STANDS_FOR]] = 2
_ENDING, _DIGIT = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_ENDING[[ord(c) for c in "$@|+"]] = True
_DIGIT[48:58] = True
_CODE = np.zeros(256, dtype=np.int64)
_CODE[97:123] = np.arange(1, SYMBOLS)


def count_characters(texts: DataFrame) -> DataFrame:
    """How often each run of ORDER symbols (a-z, or 0 for anything else) occurs in column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    codes = _CODE[np.frombuffer(f"   {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)]
                    run = codes[:-3] * SYMBOLS ** 3 + codes[1:-2] * SYMBOLS ** 2 + codes[2:-1] * SYMBOLS + codes[3:]
                    if len(run) > 50_000:
                        total += np.bincount(run, minlength=len(total))
                    else:
                        np.add.at(total, run, 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"run": seen, "n": total[seen]})

    return texts.select("text").mapInPandas(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def character_model(counts: pd.DataFrame) -> np.ndarray:
    """Log probability of a symbol after the three before it, smoothed with shorter contexts."""
    table = np.zeros(SYMBOLS ** ORDER)
    table[counts["run"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy()
    table = table.reshape((SYMBOLS,) * ORDER)
    estimate = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        part = table.sum(axis=tuple(range(ORDER - order)))
        estimate = (part + 5 * estimate) / (part.sum(axis=-1, keepdims=True) + 5)
    return np.log(estimate).astype(np.float32)


def restore_token(token: str, model: np.ndarray, before: str = "", every_sign: bool = False) -> str:
    """The likeliest reading of a disguised token, by Viterbi search over its lattice.

    ``before`` is what was read up to here. With ``every_sign`` each character is
    a letter of its own.

    A letter reads as itself or as a repetition of the letter before; a digit
    or sign reads as a letter that it can stand for, or as nothing; a separator
    reads as nothing or as the space between two words.
    """
    start = tuple(0 if c == " " else ord(c) - 96 for c in f"   {before}"[-3:])
    best: dict[tuple[int, int, int], tuple[float, str]] = {start: (0.0, "")}
    for i, seen in enumerate(token):
        options: list[tuple[str | None, float]] = []
        if "a" <= seen <= "z":
            options.append((seen, 0.0))
        options += [(letter, -1.0) for letter in STANDS_FOR.get(seen, "")]
        if every_sign and options:
            pass
        elif i and token[i - 1] == seen:
            options.append((None, -0.5))
        elif seen in SEPARATORS or seen in "!|+$":
            options.append((None, -1.5 if seen in STANDS_FOR else -0.2))
        if seen in SEPARATORS:
            options.append((" ", -0.2 if i and token[i - 1] in SEPARATORS else -2.5))
        following: dict[tuple[int, int, int], tuple[float, str]] = {}
        for state, (score, text) in best.items():
            for letter, cost in options or [(" ", 0.0)]:
                if letter is None:
                    new, value, read = state, score + cost, text
                else:
                    code = 0 if letter == " " else ord(letter) - 96
                    new = (state[1], state[2], code)
                    value, read = score + cost + float(model[state][code]), text + letter
                if new not in following or value > following[new][0]:
                    following[new] = (value, read)
        best = following
    return max((score + float(model[state][0]), text) for state, (score, text) in best.items())[1]


@dataclass
class Restorer:
    """Restores whole texts; readings of tokens are remembered."""

    model: np.ndarray
    known: dict[tuple[str, bool], str] = field(default_factory=dict)

    def token(self, token: str) -> str:
        core = token.strip(_EDGES).rstrip("!*$|+")
        if core.isalpha() and not _REPEATED.search(core):
            return core
        if not _DISGUISED.fullmatch(core) or not re.search("[a-z]", core):
            return token
        return self.read(core)

    def read(self, core: str, every_sign: bool = False) -> str:
        if (core, every_sign) not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            # Very long runs are read in parts, each after what was read before it.
            read = ""
            for i in range(0, len(core), LONGEST_TOKEN):
                read += restore_token(core[i:i + LONGEST_TOKEN], self.model, read[-3:], every_sign)
            self.known[core, every_sign] = read
        return self.known[core, every_sign]

    def spaced(self, m: re.Match) -> str:
        # Three spaced digits or signs are more likely numbers than a word.
        return self.read(m[0]) if re.search("[a-z]", m[0]) or len(re.findall(r"[^ .\-_*]", m[0])) > 3 else m[0]

    def text(self, text: str | None) -> str:
        """The restored text in lower case.

        Many ordinary words have a doubled letter or a sign at the end, so such
        words stay, and readings that differ from them follow at the end.
        """
        low = (text or "").lower()
        if len(low) < 2:
            return low
        raw = np.frombuffer(low.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        kind = _CLASS[raw]
        word = kind > 0
        single = word.copy()
        single[1:] &= ~word[:-1]
        single[:-1] &= ~word[1:]
        # Words that end in signs for letters, or hold nothing else.
        sign = _ENDING[raw]
        closing = sign[1:] & (word[:-1] & ~_DIGIT[raw[:-1]])
        closing[:-1] &= ~word[2:] | (raw[2:] == ord("!"))
        signed = {self.read(m[0], every_sign=True) for m in _SIGNED.finditer(low)} if closing.any() else set()
        if single.sum() > 2:
            near = np.flatnonzero(single)
            if ((near[2:] - near[:-2]) <= 8).any():
                low = _SPACED.sub(self.spaced, low)
        mixed = (kind[1:] != kind[:-1]) & word[1:] & word[:-1]
        repeated = (raw[2:] == raw[1:-1]) & (raw[1:-1] == raw[:-2]) & (kind[2:] == 1)
        if mixed.any() or repeated.any():
            low = " ".join(map(self.token, low.split()))
        if ((raw[1:] == raw[:-1]) & (kind[1:] == 1)).any():
            doubled = {m[0] for m in _DOUBLED.finditer(low)}
            low = " ".join([low, *sorted({self.read(w) for w in doubled} - doubled)])
        return " ".join([low, *sorted(signed)]) if signed else low


def features(restored: str) -> set[str]:
    """The different words of a restored text, with the beginnings that stand for a word's stem."""
    words = set(_WORD.findall(restored))
    return words | {f"{w[:5]}-" for w in words if len(w) > 5} | {f"{w[:4]}-" for w in words if len(w) > 4}


def evidence(toxic: np.ndarray, clean: np.ndarray, toxic_docs: int, clean_docs: int) -> np.ndarray:
    """A cautious log-likelihood ratio of a feature found in so many toxic and clean documents."""
    ratio = np.log((toxic + 0.5) / (toxic_docs + 1)) - np.log((clean + 0.5) / (clean_docs + 1))
    return np.maximum(0, ratio - 1.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))


def _summary(found: list[tuple[str, float]]) -> tuple[float, float, float]:
    """Evidence of a document: its strongest word, its second, and how many are strong."""
    by_stem: dict[str, float] = {}
    for feature, weight in found:
        by_stem[feature[:4]] = max(by_stem.get(feature[:4], 0.0), weight)
    top = sorted(by_stem.values(), reverse=True)
    return (top[0] if top else 0.0, top[1] if len(top) > 1 else 0.0, float(np.log1p(sum(w > 2 for w in top))))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method for logistic regression with a small ridge penalty; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -5, 5)
    return w


@dataclass
class ToxicityModel:
    characters: np.ndarray
    weights: dict[str, float]
    logistic: np.ndarray

    def scores(self, texts: pd.Series, restorer: Restorer) -> np.ndarray:
        known = self.weights.keys()
        x = np.array([_summary([(f, self.weights[f]) for f in features(restorer.text(t)) & known]) for t in texts])
        z = np.column_stack([x.reshape(-1, 3), np.ones(len(x))]) @ self.logistic
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(corpus: DataFrame, labels: DataFrame, max_documents: int = 40_000, max_features: int = 50_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) of ``corpus`` (doc_id, text), and from the characters of all its texts.

    The classifier is fitted on a bounded sample of about ``max_documents``
    labelled documents, chosen by a hash of the id, of which copies (up to case
    and white space) count once. A word or word
    beginning weighs by the toxic and clean documents that have it; the
    logistic regression that turns a document's evidence into a probability
    sees each document with its own contribution taken out.
    """
    characters = character_model(count_characters(corpus).toPandas())
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = max_documents / max(1, known.count())
    # The sample's ids are bounded, so they go to the texts and not the texts to them.
    sampled = F.broadcast(known.where(id_share(F.col("doc_id")) < share))
    chosen = corpus.select("doc_id", "text").where("text is not null").join(sampled, "doc_id").select(
        F.col("toxic").cast("int"), "text", F.xxhash64(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))).alias("copy"))

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(characters)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [list(features(restorer.text(t))) for t in batch["text"]]})

    sample = materialized(chosen.groupBy("copy", "toxic").agg(F.min("text").alias("text")).select("toxic", "text")
                          .mapInPandas(restore, "toxic int, words array<string>"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs or not clean_docs:
        constant = 5.0 if toxic_docs else -5.0
        return ToxicityModel(characters, {}, np.array([0.0, 0.0, 0.0, constant]))
    table = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")) \
        .where("toxic > 1 and toxic * {} > clean * {}".format(clean_docs, toxic_docs)) \
        .orderBy((F.col("toxic") / (F.col("clean") + 1)).desc(), "word").limit(max_features).toPandas()
    counts = dict(zip(table["word"], zip(table["toxic"].tolist(), table["clean"].tolist())))

    def collect_evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for label, words in zip(batch["toxic"], batch["words"]):
                found = [w for w in words if w in counts]
                seen = np.array([counts[w] for w in found], dtype=float).reshape(-1, 2)
                weights = evidence(seen[:, 0] - label, seen[:, 1] - (1 - label), toxic_docs, clean_docs)
                out.append((label, *_summary(list(zip(found, weights.tolist())))))
            yield pd.DataFrame(out, columns=["toxic", "first", "second", "strong"])

    seen = sample.mapInPandas(collect_evidence, "toxic int, first double, second double, strong double").toPandas()
    logistic = _fit_logistic(seen[["first", "second", "strong"]].to_numpy(), seen["toxic"].to_numpy())
    weights = evidence(table["toxic"].to_numpy(dtype=float), table["clean"].to_numpy(dtype=float), toxic_docs, clean_docs)
    return ToxicityModel(characters, {w: x for w, x in zip(table["word"], weights.tolist()) if x > 0}, logistic)


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a whole text is toxic; null and empty texts get that of a text without evidence."""

    @F.pandas_udf("double")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(model.characters)
        for texts in batches:
            yield pd.Series(model.scores(texts, restorer))

    return compute(text)
