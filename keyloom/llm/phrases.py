"""Phrases whose words belong together, per language.

Phrases are counted by sorting suffixes: every word starts one, and a pointer
stands for it.  A three-way quicksort looks at one word of the suffixes at a
time and splits the pointers into those with a smaller, an equal and a greater
word; only the equal ones go on to the next word.  At the full length, the
size of an equal part is the count of a phrase.

A task sorts the suffixes of the texts it reads, and Spark adds up the counts
by phrase.  Longer phrases are counted after shorter ones: a suffix whose
leading words are too rare over all texts is abandoned, since nothing that
starts with them can be frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.common import small, staged
from keyloom.operators.joins import bounded_broadcast

#: Characters that end a piece; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower case for A to Z, a line feed for the end of a piece, a space between words.
TEXT_BYTES = bytes(ord("\n") if c in PIECE_ENDS else ord(" ") if c == 9 else c for c in range(256)).lower()

#: Bytes of text that are sorted together, and pointers that are sorted at once.
SORTED_BYTES = 1 << 22
FEW_POINTERS = 1 << 15
ROWS = 1 << 17
#: Groups in which the best phrases of a language are chosen first.
GROUPS = 200


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of ``texts`` in order, as places in the array of distinct
    words; -1 ends a piece."""
    text = b"\n".join(texts).translate(TEXT_BYTES).replace(b"\n", b" \n ") + b" \n"
    words = pc.split_pattern(pa.array([text], pa.binary()).cast(pa.string()), " ").values.dictionary_encode()
    numbers, distinct = words.indices.to_numpy(), words.dictionary
    empty, end = (pc.index(distinct, word).as_py() for word in ("", "\n"))
    numbers = numbers[numbers != empty]
    return np.where(numbers == end, -1, numbers), distinct


def sort_suffixes(words: np.ndarray, pointers: np.ndarray, length: int) -> None:
    """Order ``pointers`` by the ``length`` words that follow each of them."""
    parts = [(0, len(pointers), 0)]
    while parts:
        start, end, depth = parts.pop()
        part = pointers[start:end]
        if depth == length or len(part) < 2:
            continue
        if len(part) <= FEW_POINTERS:
            part[:] = part[np.lexsort([words[part + i] for i in reversed(range(depth, length))])]
            continue
        here = words[part + depth]
        pivot = np.median(here[:: 1 + len(here) // 1000]).astype(here.dtype)
        smaller, greater = here < pivot, here > pivot
        low, high = start + np.count_nonzero(smaller), end - np.count_nonzero(greater)
        part[:] = np.concatenate([part[smaller], part[here == pivot], part[greater]])
        parts += [(start, low, depth), (low, high, depth + 1), (high, end, depth)]


def count_sorted(words: np.ndarray, distinct: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Every phrase of ``length`` words with its count."""
    last = max(0, len(words) - length + 1)
    pointers = np.flatnonzero(np.logical_and.reduce([words[i : last + i] >= 0 for i in range(length)]))
    sort_suffixes(words, pointers, length)
    columns = [words[pointers + i] for i in range(length)]
    starts = np.flatnonzero(np.logical_or.reduce([np.diff(column, prepend=-1) != 0 for column in columns]))
    phrases = pc.binary_join_element_wise(*[distinct.take(pa.array(column[starts])) for column in columns], " ")
    return phrases, np.diff(starts, append=len(pointers))


def task_counts(docs: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """``(lang, words, phrase, n)`` for the phrases of ``lengths`` words in
    ``docs(lang, text)``, each task counting for itself."""
    lengths = list(lengths)

    def counted(texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, some in texts.items():
            words, distinct = word_numbers(some)
            for length in lengths:
                phrases, counts = count_sorted(words, distinct, length)
                same = {"lang": pa.array([lang] * len(counts), pa.string()), "words": pa.array([length] * len(counts), pa.int32())}
                yield from pa.table({**same, "phrase": phrases, "n": counts}).to_batches(ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                texts[lang].append(text.as_buffer().to_pybytes())
                size += len(texts[lang][-1])
                if size >= SORTED_BYTES:
                    yield from counted(texts)
                    texts, size = defaultdict(list), 0
        yield from counted(texts)

    return docs.mapInArrow(count, "lang string, words int, phrase string, n long")


def key_of(phrase: Column | str) -> Column:
    return F.xxhash64("lang", phrase)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more,
    and the number of all words of each language."""
    add_up = F.sum("n").alias("n")
    short = task_counts(docs, range(1, min(longest, 2) + 1)).groupBy("lang", "words", "phrase").agg(add_up)
    # Single words are kept whole for their sum; rare pairs go at once.
    short = staged(short.where((F.col("words") == 1) | (F.col("n") >= least)), "phrases")
    sizes = short.where("words = 1").groupBy("lang").agg(add_up)
    found = short.where(F.col("n") >= least)
    for words in range(3, longest + 1):
        # Two phrases with one key only keep a rare phrase a little longer.
        known = found.where(F.col("words") == words - 1).select(key_of("phrase").alias("key")).distinct()
        known = bounded_broadcast(staged(known, "phrase-keys"))
        rows = task_counts(docs, [words])
        for part in (words - 1, 1 - words):
            rows = rows.withColumn("key", key_of(F.substring_index("phrase", " ", part))).join(known, "key", "left_semi").drop("key")
        longer = rows.groupBy("lang", "words", "phrase").agg(add_up).where(F.col("n") >= least)
        found = found.unionByName(staged(longer, "phrases"))
    return found, sizes


def outside_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those found inside one longer phrase so often that
    it makes up ``percent`` of their count."""
    inside = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    longer = phrases.where("words > 2").select("lang", F.explode(inside).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = phrases.join(longer, ["lang", "phrase"], "left")
    return kept.where(F.col("within").isNull() | (100 * F.col("within") < percent * F.col("n"))).drop("within")


def weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Cut each phrase in two where its parts are least bound to each other:
    counts ``l`` and ``r`` of the parts and ``score``, in millionths."""
    cuts = phrases.select("lang", "phrase", "n", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"), "words")
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    n, left, right = (F.col(name).cast("decimal(19,0)") for name in ("n", "l", "r"))
    score = F.call_function("div", n * n * 1_000_000, left * right)
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "n").agg(weakest).select("lang", "phrase", "n", "weakest.l", "weakest.r", "weakest.score")


def find_phrases(
    docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, percent: int = 50, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, which must occur ``least`` times, ``l`` and ``r``
    its parts at the cut with the lowest score, and ``n`` all words of the
    language.  The score is the square of ``a`` over the product of ``l`` and
    ``r``, in millionths, rounded down.  A phrase is left out if one longer
    phrase makes up ``percent`` of its count.  Equal scores rank by count, then
    by phrase.

    Only A to Z lose their case; punctuation and line ends end a piece, which
    no phrase crosses.  Null texts have no words; a null language is ``und``.
    Repeated rows count as often as they occur.  An empty table gives no
    phrases; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    counts, sizes = frequent_phrases(docs, longest, least)
    phrases = staged(weakest_cut(outside_longer(counts.where("words > 1"), percent), counts), "scored-phrases")
    best = [F.desc("score"), F.desc("n"), F.col("phrase")]
    # A language may hold most phrases: choose within groups of them first.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    sizes = small(sizes.withColumnRenamed("n", "all"))
    return phrases.join(sizes, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("all").alias("n"), "score")
