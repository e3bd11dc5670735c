"""Language identification by cross-parsing entropy.

A reference text of each language is indexed by a suffix automaton. A text is
then cut greedily into the longest phrases that occur in the reference; in its
own language a text needs few, long phrases. Phrases times the bits that it
takes to point into the reference, per letter, estimate the cross entropy, and
the language with the smallest estimate wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.llm.common import id_share

SEGMENT = 512
SLICE_CHARS = 4_000_000
MAX_SYMBOLS = 200
UNDETERMINED = "und"


def suffix_automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Transition table of the suffix automaton of ``codes``; -1 where no transition leaves a state."""
    transitions, link, length = [[-1] * symbols], [-1], [0]
    last = 0
    for c in codes.tolist():
        state = len(length)
        transitions.append([-1] * symbols)
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and transitions[p][c] == -1:
            transitions[p][c] = state
            p = link[p]
        if p != -1:
            q = transitions[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(length)
                transitions.append(transitions[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and transitions[p][c] == q:
                    transitions[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return np.array(transitions, dtype=np.int32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


class Parser:
    """Counts the phrases of texts against the reference text of each language."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in references]
        frequent = Counter(c for _, text in references for c in text.lower() if c.isalpha())
        known = sorted(sorted(frequent), key=lambda c: -frequent[c])[:MAX_SYMBOLS]
        self.other, self.padding, symbols = len(known) + 1, len(known) + 17, len(known) + 18
        # 0 separates words, then come the known letters, 16 digits that spell any other letter, and padding.
        self.code = np.where(_letters(), self.other, 0).astype(np.uint8)
        for i, c in enumerate(known):
            self.code[ord(c)] = i + 1
        self.steps, self.pointer_bits = [], []
        for _, text in references:
            codes = self.encode(text)
            table = suffix_automaton(codes, symbols)
            restart = np.where(table[0] >= 0, table[0], 0)
            # Each entry is the next state times two, plus one where a phrase ends before the symbol.
            step = np.where(table >= 0, table * 2, restart * 2 + 1)
            step[:, self.padding] = np.arange(len(step)) * 2
            self.steps.append(step.astype(np.int32).ravel())
            self.pointer_bits.append(np.log2(max(2, len(codes))))
        self.symbols = symbols

    def encode(self, text: str) -> np.ndarray:
        letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = self.code[letters]
        rare = codes == self.other
        if rare.any():
            # A letter outside the table is spelt by the five hexadecimal digits of its number, the script's own first.
            width = np.where(rare, 5, 1)
            digit = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            spelt = self.other + ((np.repeat(letters, width) >> (4 * (4 - digit)).astype(np.uint32)) & 15)
            codes = np.where(np.repeat(rare, width), spelt, np.repeat(codes, width)).astype(np.uint8)
        keep = codes != 0
        keep[1:] |= codes[:-1] != 0
        return codes[keep]

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits per symbol of each encoded text (rows) in each language (columns)."""
        pieces = [max(1, -(-len(t) // SEGMENT)) for t in texts]
        lanes = np.full((sum(pieces), SEGMENT), self.padding, dtype=np.uint8)
        owner = np.repeat(np.arange(len(texts)), pieces)
        flat, at = lanes.ravel(), 0
        for t, n in zip(texts, pieces):
            flat[at:at + len(t)] = t
            at += n * SEGMENT
        columns = np.ascontiguousarray(lanes.T)
        lengths = np.array([max(1, len(t)) for t in texts])
        result = np.empty((len(texts), len(self.steps)))
        for i, (step, bits) in enumerate(zip(self.steps, self.pointer_bits)):
            state = np.zeros(len(lanes), dtype=np.int32)
            phrases = np.ones(len(lanes), dtype=np.int32)
            for symbol in columns:
                entry = step[state * self.symbols + symbol]
                phrases += entry & 1
                state = entry >> 1
            result[:, i] = np.bincount(owner, phrases, len(texts)) * bits / lengths
        return result

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``language`` and ``score`` of each text; the score is the winner's share of 2^(-4 x entropy)."""
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        rows, encoded, waiting = [], [], 0

        def flush():
            if rows and self.languages:
                bits = self.entropies(encoded)
                share = np.exp2(-4 * (bits - bits.min(axis=1, keepdims=True)))
                best = bits.argmin(axis=1)
                names[rows] = [self.languages[i] for i in best]
                scores[rows] = 1 / share.sum(axis=1)
            rows.clear()
            encoded.clear()

        for i, text in enumerate(texts):
            codes = self.encode(text) if text else np.zeros(0, dtype=np.uint8)
            if codes.any():
                rows.append(i)
                encoded.append(codes)
                waiting += len(codes) + SEGMENT
                if waiting > SLICE_CHARS:
                    flush()
                    waiting = 0
        flush()
        return pd.DataFrame({"language": names, "score": scores})


@lru_cache(maxsize=2)
def _parser(references: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(references)


def reference_texts(labelled: DataFrame, texts_per_language: int = 80, chars_per_text: int = 700,
                    max_languages: int = 200) -> tuple[tuple[str, str], ...]:
    """A reference text for each language of ``labelled`` (doc_id, text, lang), smallest name first.

    The reference is a bounded sample: from ``texts_per_language`` different
    texts, chosen by a hash, an excerpt of ``chars_per_text`` characters each from
    anywhere in the text, for the ``max_languages`` most frequent languages. The
    bounds keep the indexes of all languages within a task's memory.
    """
    usable = labelled.where("lang is not null and trim(text) != ''")
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not counts:
        return ()
    wanted = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], 20.0 * texts_per_language / r["count"])])
    # Many texts begin alike, so the id decides where an excerpt begins.
    places = F.greatest(F.char_length("text") - chars_per_text + 1, F.lit(1))
    place = (F.pmod(F.xxhash64("doc_id", F.lit("place")), places) + 1).cast("int")
    picked = usable.where(id_share(F.col("doc_id")) < F.coalesce(wanted[F.col("lang")], F.lit(0.0))) \
        .select("lang", F.substring("text", place, F.lit(chars_per_text)).alias("part")).withColumn("at", F.xxhash64("part")) \
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("at", "part"))) \
        .where(F.col("n") <= 4 * texts_per_language).collect()
    parts: dict[str, list[str]] = {}
    for row in sorted(picked, key=lambda r: (r["lang"], r["n"])):
        own = parts.setdefault(row["lang"], [])
        if len(own) < texts_per_language and (not own or own[-1] != row["part"]):
            own.append(row["part"])
    return tuple((name, "\n".join(own)) for name, own in sorted(parts.items()))


def identify(text: Column, references: tuple[tuple[str, str], ...]) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for whole texts.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no references. Equal estimates go to the language that
    comes first in ``references``.
    """

    @F.pandas_udf("language string, score double")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = _parser(references)
        for texts in batches:
            yield parser.predict(texts)

    return parse(text)
