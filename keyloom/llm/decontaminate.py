"""Find benchmark items in a corpus, reworded ones included.

Passages become TF-IDF vectors over hashed words and are projected to a few
latent dimensions by a randomised singular value decomposition.  Passages
whose direction is close to an item's are candidates; items that stand in a
text word for word are found without that.  A candidate counts if
the longest common subsequence of words covers most of the item, or half of
it with the item's answer word for word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.common import staged

#: Hashed word features, and latent dimensions kept of them.
FEATURES, RANK = 1 << 14, 64
#: Words in a block; a passage is two blocks, and passages overlap by one.
BLOCK = 16
#: Cosine from which a passage is compared word by word with a piece of an item
#: as long as itself; shorter pieces turn a passage less, by the root of their length.
LEAST_COSINE = 0.25
#: Share of an item's words to find in order; with its answer, half is enough.
LEAST_SHARE, SHARE_WITH_ANSWER = 0.75, 0.5
#: Bits that sum up which words a block has.
SIGNATURE = 512
#: Items with fewer words are only found word for word; longer ones are also
#: looked up by so many words they begin with.
SHORT_ITEM = 8
#: Multiplier of the hash of a run of words.
RUN_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Passages multiplied at once while the latent dimensions are fitted.
PASSAGES_AT_ONCE = 32
#: Tasks that add up the sums the latent dimensions are fitted to.
SUM_TASKS = 16
#: Benchmark items compared in one pass over the corpus.
ITEMS_PER_PASS = 10_000

SPACED = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))
LEAK = "array<struct<item_id: long, share: double, first_word: int>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(SPACED).split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def features_of(words: list[bytes]) -> np.ndarray:
    return (hashes_of(words) % np.uint64(FEATURES)).astype(np.int64)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from those of the words."""
    runs = np.zeros(max(0, len(hashes) - length + 1), dtype=np.uint64)
    for k in range(length):
        runs = runs * RUN_FACTOR + hashes[k : k + len(runs)]
    return runs


def text_features(docs: DataFrame) -> DataFrame:
    """``features``: the word features of every text in order, as 16-bit numbers."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [features_of(words_of(text)).astype(np.int16).tobytes() for text in batch["text"]]}, dtype=object)

    return staged(docs.select("text").mapInPandas(features, "features binary"), "text-features")


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often each feature occurs in all ``texts(features)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["features"]), np.int16), minlength=FEATURES)
        yield pd.DataFrame({"feature": np.arange(FEATURES), "n": total})

    rows = texts.mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(FEATURES, dtype=np.int64)
    out[rows["feature"]] = rows["n"]
    return out


def add_passages(total: np.ndarray, features: np.ndarray, first: np.ndarray, guess: np.ndarray, idf: np.ndarray) -> None:
    """Add to ``total`` the product of the transposed TF-IDF matrix of some
    passages, the matrix and ``guess``.  Passages begin at ``first``."""
    row = np.repeat(np.arange(len(first)), np.diff(first, append=len(features)))
    used = np.zeros(FEATURES, dtype=bool)
    used[features] = True
    used = np.flatnonzero(used)
    column = np.empty(FEATURES, dtype=np.int64)
    column[used] = np.arange(len(used))
    weight = idf[features]
    weight /= np.sqrt(np.bincount(row, weight**2))[row]
    # A few passages have few features, so their matrix is small enough to be written out.
    matrix = np.zeros((len(first), len(used)), dtype=np.float32)
    np.add.at(matrix.reshape(-1), row * len(used) + column[features], weight)
    total[used] += matrix.T @ (matrix @ np.take(guess, used, axis=0))


def latent_basis(texts: DataFrame, idf: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Features by latent dimensions, scaled so that all dimensions vary
    alike: the right singular vectors of TF-IDF passages.

    They are fitted to all passages of ``texts(features)``.  Each round
    multiplies the matrix and its transpose with the current guess, task by
    task; a fixed number of sums of fixed size meets at the driver.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES * RANK, dtype=np.float64)
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part, np.float32)
        yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

    def multiply(guess: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((FEATURES, RANK), dtype=np.float32)
            for batch in batches:
                ends = np.cumsum([len(x) // 2 for x in batch["features"]])
                features = np.frombuffer(b"".join(batch["features"]), np.int16)
                starts = np.r_[0, ends][:-1]
                first = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b, 2 * BLOCK) for a, b in zip(starts, ends))])
                for at in range(0, len(first), PASSAGES_AT_ONCE):
                    some = first[at : at + PASSAGES_AT_ONCE]
                    end = first[at + PASSAGES_AT_ONCE] if at + PASSAGES_AT_ONCE < len(first) else len(features)
                    add_passages(total, features[some[0] : end], some - some[0], guess, idf)
            yield pd.DataFrame({"total": [total.tobytes()]})

        out = np.zeros((FEATURES, RANK))
        sums = texts.mapInPandas(partial, "total binary").repartition(SUM_TASKS).mapInPandas(add, "total binary")
        for row in sums.toLocalIterator():
            out += np.frombuffer(row.total, np.float32).reshape(FEATURES, RANK)
        return out

    guess = np.linalg.qr(np.random.default_rng(0).normal(size=(FEATURES, RANK)))[0]
    for _ in range(rounds):
        image = multiply(guess.astype(np.float32))
        basis = guess
        guess = np.linalg.qr(image)[0]
    values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
    useful = values > 1e-6 * max(values.max(), 1e-12)
    scaled = np.zeros((FEATURES, RANK))
    scaled[:, useful] = (image @ turn[:, useful]) / values[useful] ** 1.5
    return (scaled * idf[:, None]).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Item:
    """A benchmark item, with the places of each of its words as bits."""

    item_id: int
    words: list[bytes]
    answer: bytes
    places: dict[bytes, int]

    @classmethod
    def of(cls, item_id: int, text: str | None, answer: str | None) -> Item:
        words = words_of(text)
        if answer is None:
            # Without an answer of its own, an item's last sentence stands for it.
            answer = re.split(r"[.!?]\s+", (text or "").strip())[-1]
        places: dict[bytes, int] = {}
        for i, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << i
        closing = words_of(answer)
        return cls(item_id, words, b" ".join(closing) if len(closing) >= 3 else b"", places)

    def pieces(self) -> list[list[bytes]]:
        """The item in equal parts no longer than a passage."""
        count = -(-len(self.words) // (2 * BLOCK))
        cuts = [len(self.words) * k // count for k in range(count + 1)]
        return [self.words[a:b] for a, b in zip(cuts, cuts[1:])]

    def share_in(self, words: list[bytes]) -> float:
        """The share of the item's words that ``words`` has in the same order."""
        full = (1 << len(self.words)) - 1
        state = full
        for word in words:
            if match := self.places.get(word, 0) & state:
                state = (state + match | state - match) & full
        return 1 - state.bit_count() / len(self.words)

    def found_in(self, words: list[bytes], may_reach: bool = True) -> float:
        """The share found if it makes a leak, else 0.  ``may_reach`` is false
        if only the answer can make it one."""
        text = b" " + b" ".join(words) + b" "
        answered = bool(self.answer) and b" " + self.answer + b" " in text
        if not (may_reach or answered):
            return 0.0
        share = self.share_in(words)
        return share if share >= (SHARE_WITH_ANSWER if answered else LEAST_SHARE) else 0.0


def signatures(features: np.ndarray, block: np.ndarray, blocks: int) -> np.ndarray:
    """Per block a bit for each of its words, by a hash."""
    bits = np.zeros((blocks, SIGNATURE), dtype=bool)
    bits[block, features % SIGNATURE] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def signatures_of(texts: list[np.ndarray]) -> np.ndarray:
    """One signature per text, given as features."""
    return signatures(np.concatenate([*texts, np.zeros(0, np.int64)]), np.repeat(np.arange(len(texts)), [len(x) for x in texts]), len(texts))


class Finder:
    """Looks items up word for word, then compares texts with the longer ones
    in the latent space, and word by word if they are close."""

    def __init__(self, items: list[Item], basis: np.ndarray):
        self.items, self.basis = items, basis
        self.openings: dict[int, dict[int, list[int]]] = {}
        for i, item in enumerate(items):
            length = min(len(item.words), SHORT_ITEM)
            opening = int(run_hashes(hashes_of(item.words[:length]), length)[0])
            self.openings.setdefault(length, {}).setdefault(opening, []).append(i)
        self.sorted_openings = {length: np.sort(np.array(list(x), dtype=np.uint64)) for length, x in self.openings.items()}
        pieces = [(i, part) for i, item in enumerate(items) if len(item.words) >= SHORT_ITEM for part in item.pieces()]
        self.item_of = np.array([i for i, _ in pieces], dtype=np.int64)
        self.sizes = np.array([len(part) for _, part in pieces], dtype=np.int64)
        self.least_cosine = LEAST_COSINE * np.sqrt(self.sizes / (2 * BLOCK))
        features = [features_of(part) for _, part in pieces]
        self.pieces = unit(np.array([basis[x].sum(axis=0) for x in features], dtype=np.float32).reshape(-1, RANK))
        self.signatures = signatures_of(features)
        self.answers = signatures_of([features_of(items[i].answer.split()) for i, _ in pieces])
        self.answered = np.array([bool(items[i].answer) for i, _ in pieces], dtype=bool)

    def verbatim(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items that stand in ``words`` word for word, and where."""
        for length, known in self.sorted_openings.items():
            runs = run_hashes(hashes, length)
            for at in np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs).tolist():
                for number in self.openings[length][int(runs[at])]:
                    wanted = self.items[number].words
                    if words[at : at + len(wanted)] == wanted:
                        yield number, at

    def candidates(self, features: np.ndarray) -> Iterator[tuple[int, int, bool]]:
        """Passages and pieces of items that may match: close in the latent
        space, and with enough words of the piece, or half of them and its
        answer's, around the passage.  The last value is false in the second case."""
        block = np.arange(len(features)) // BLOCK
        blocks = np.add.reduceat(self.basis[features], np.arange(0, len(features), BLOCK), axis=0)
        passages = unit(blocks[:-1] + blocks[1:] if len(blocks) > 1 else blocks)
        passage, piece = np.nonzero(passages @ self.pieces.T >= self.least_cosine)
        seen = np.zeros((len(blocks) + 3, SIGNATURE // 64), dtype=np.uint64)
        seen[1:-2] = signatures(features, block, len(blocks))
        absent = ~(seen[:-3] | seen[1:-2] | seen[2:-1] | seen[3:])[passage]
        missing = np.bitwise_count(self.signatures[piece] & absent).sum(axis=1, dtype=np.int64)
        reaches = missing <= (1 - LEAST_SHARE) * self.sizes[piece]
        half = self.answered[piece] & (missing <= (1 - SHARE_WITH_ANSWER) * self.sizes[piece])
        half[half] = ~(self.answers[piece[half]] & absent[half]).any(axis=1)
        possible = reaches | half
        return zip(passage[possible].tolist(), piece[possible].tolist(), reaches[possible].tolist())

    def leaks(self, text: str | None) -> list[dict]:
        words = words_of(text)
        if not words:
            return []
        hashes = hashes_of(words)
        found: dict[int, tuple[float, int]] = {}
        for number, at in self.verbatim(words, hashes):
            found.setdefault(number, (1.0, at))
        features = (hashes % np.uint64(FEATURES)).astype(np.int64)
        for passage, piece, reaches in self.candidates(features) if len(self.pieces) else ():
            number = int(self.item_of[piece])
            item = self.items[number]
            margin = BLOCK if len(item.words) <= 2 * BLOCK else len(item.words)
            start = max(0, passage * BLOCK - margin)
            if found.get(number, (0.0, 0))[0] < 1 and (share := item.found_in(words[start : (passage + 2) * BLOCK + margin], reaches)):
                found[number] = max(found.get(number, (0.0, 0)), (share, start))
        return [{"item_id": self.items[i].item_id, "share": share, "first_word": start} for i, (share, start) in found.items()]


def search_for(items: list[Item], basis: np.ndarray) -> Callable[[str], Column]:
    """A column function that lists the leaks of a text."""

    @F.pandas_udf(LEAK)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(items, basis)
        for texts in batches:
            yield pd.Series([finder.leaks(text) for text in texts], dtype=object)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` its ``text`` holds.

    ``benchmark`` has ``item_id``, ``text`` and, if there is one, ``answer``.
    Each leak gives the item, the share of its words found in order, and about
    where.  A null or empty text has no leaks; items without words are never
    found.  Whole texts are searched, for all items, ``ITEMS_PER_PASS`` at a time.
    """
    texts = text_features(docs)
    counts = word_counts(texts)
    idf = np.log((counts.sum() + 1) / (counts + 1)).astype(np.float32)
    basis = latent_basis(texts, idf)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = staged(benchmark.select("item_id", "text", answer.alias("answer")), "benchmark-items")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAK))
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        chosen = [item for row in rows if (item := Item.of(row.item_id, row.text, row.answer)).words]
        out = out.withColumn("leaks", F.concat("leaks", search_for(chosen, basis)("text")))
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).drop("leaks")
