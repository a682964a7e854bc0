"""Language identification that can tell mixed texts apart.

Every word, a run of letters, gets a score per language from its trigrams.  The script of a
word (by Unicode range) first narrows the languages it may belong to.  The
best labelling of all words, where every change of language costs a fixed
penalty, then splits the text into spans; a document's language is the one
that labels most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First code points of Unicode ranges and the script of their letters.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0x20000, "han"), (0x30000, "other"),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS], dtype=np.uint32)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

#: Cost of a change of language, in the unit of the scores (nats).
SWITCH_PENALTY = 20.0
#: Numbers that trigrams are hashed to.
GRAMS = 1 << 17
#: A language is a candidate for a script that has this share of its letters.
SCRIPT_SHARE = 0.005


@cache
def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class Words:
    """The words of a text: all their trigrams in a row, where each word
    starts among them and in the text, and the script of its first letter."""

    grams: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> Words:
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = letter_table()[codes]
        around = np.zeros(len(codes) + 2, dtype=np.uint32)
        around[1:-1] = codes * letters
        places = np.flatnonzero(letters & (around[:-2] == 0))
        # One trigram per letter, with its neighbours; 0 stands for the end of a word.
        mixed = (around[:-2] * np.uint32(0x9E3779B1) + around[1:-1]) * np.uint32(0x85EBCA77) + around[2:]
        grams = ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(15))[letters].astype(np.int64)
        scripts = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, codes[places], side="right") - 1]
        return cls(grams, (np.cumsum(letters) - 1)[places], places, scripts)

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.grams))


@dataclass
class LanguageModel:
    """Per language, the log probability of every trigram number and the
    scripts in use."""

    languages: list[str]
    logs: np.ndarray
    usual: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """A row per word, relative to its best language."""
        scores = np.add.reduceat(self.logs[words.grams], words.starts, axis=0)
        usual = self.usual[words.scripts]
        best = np.where(usual, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(usual, scores - best, -2 * SWITCH_PENALTY)


def learn_languages(docs: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """A model learned from ``text`` and ``lang`` of about
    ``rows_per_language`` documents of each language, chosen by a hash of
    their text.  Rows without a text or language are left out."""
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("turn"))
    sizes = known.groupBy("lang").count()
    part = F.least(F.lit(1.0), F.lit(float(rows_per_language)) / F.col("count"))
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod("turn", F.lit(1_000_000)) < part * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(GRAMS + len(SCRIPT_NAMES), dtype=np.int64)
                for text in texts:
                    words = Words.of(text)
                    total[:GRAMS] += np.bincount(words.grams, minlength=GRAMS)
                    total[GRAMS:] += np.bincount(words.scripts, weights=words.lengths(), minlength=len(SCRIPT_NAMES)).astype(np.int64)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "number": seen, "n": total[seen]})

    # A fixed number of sums per language comes to the driver.
    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, number int, n long")
    rows = counts.groupBy("lang", "number").agg(F.sum("n").alias("n")).toPandas()
    return model_of(rows)


def model_of(rows: pd.DataFrame) -> LanguageModel:
    """A model from counts per language: trigram numbers, then scripts."""
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((GRAMS + len(SCRIPT_NAMES), len(languages)))
    counts[rows["number"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    grams, scripts = counts[:GRAMS] + 0.1, counts[GRAMS:]
    usual = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    usual[~usual.any(axis=1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), usual)


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word that maximises the sum of ``scores`` less
    ``penalty`` for every change."""
    main = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, main : main + 1], axis=0, dtype=float)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    if (gain - lowest).max(initial=0) <= penalty / 2:
        return np.full(len(scores), main)  # even two stretches that share one change don't gain what it costs
    best, came_from = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(best)), key=best.__getitem__)
        switched = best[top] - penalty
        came_from.append([top if switched > b else k for k, b in enumerate(best)])
        best = [s + max(b, switched) for s, b in zip(row, best)]
    labels = [max(range(len(best)), key=best.__getitem__)]
    for step in reversed(came_from):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_pred`` labels most letters of the text, ``lang_score`` is its share
    of them, and ``lang_spans`` lists ``(start, length, lang)`` in characters.
    A text that is null or has no letter gets ``und``, 0 and no spans.
    """

    @F.pandas_udf("lang_pred string, lang_score double, lang_spans array<struct<start: int, length: int, lang: string>>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                words = Words.of(text)
                if not model.languages or not len(words.grams):
                    out.append(("und", 0.0, []))
                    continue
                labels = best_labels(model.scores(words), penalty)
                share = np.bincount(labels, weights=words.lengths(), minlength=len(model.languages)) / len(words.grams)
                first = np.flatnonzero(np.diff(labels, prepend=-1))
                edges = [*words.places[first].tolist(), len(text)]
                spans = [{"start": a, "length": b - a, "lang": model.languages[k]} for a, b, k in zip(edges, edges[1:], labels[first])]
                out.append((model.languages[share.argmax()], float(share.max()), spans))
            yield pd.DataFrame(out, columns=["lang_pred", "lang_score", "lang_spans"])

    return docs.drop("lang_pred", "lang_score", "lang_spans").withColumn("_found", identify("text")).select("*", "_found.*").drop("_found")


def fold(doc_id: Column, parts: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string")) % parts
