"""Mix the sources of a corpus to target weights.

Every source gets a share of a word budget in proportion to its weight, but
no document may be repeated more than ``max_epochs`` times.  Sources whose
share is larger than that allows are held at their limit and what they
leave is shared out again among the rest, until every target can be met.

A target of, say, 1.3 times the source is met with one whole repetition of
every document and a seeded choice of documents for the last 0.3: documents
are taken in the order of a hash until the target is reached, and the one
that crosses it gives only its leading words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyloom.llm.common import staged, word_count
from keyloom.operators.joins import bounded_broadcast

#: Hash slices per source: the choice is made among slices first, and in
#: order of the hash only within the slice where a target is reached.
SLICES = 65536


def source_sizes(docs: DataFrame) -> DataFrame:
    """``(source, source_size)`` in words; a null source is one of its own."""
    return docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """``sizes`` with a ``weight``: ``cycle`` repeated over the sources in
    code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (rank % len(cycle) + 1).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with a ``target`` in words.

    ``total`` is shared by weight; a target stops at ``max_epochs`` times
    its source's size.  Sources without a positive weight get 0.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_epochs)), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, capped = 0.0, -1
    while True:
        full = (weight > 0) & (limit <= weight * level)
        row = sources.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("open"),
        ).first()
        if row.n == capped or row.open == 0:
            break
        capped, level = row.n, max(0.0, total - row.held) / row.open
    return sources.withColumn("target", F.when(weight > 0, F.least(limit, weight * level)).otherwise(0.0))


def mix_sources(docs: DataFrame, sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass
    through.  ``sources(source, source_size, weight)`` names every source
    once.  ``share`` is the budget as a share of all words.  Adds ``size``
    (words), ``source_size``, ``target`` (the source's), ``repeats`` (whole
    repetitions), ``part_words`` (leading words of one more repetition) and
    ``taken`` (words in all).  A null text counts no words and is never
    chosen; rows that repeat each other share what falls on them evenly; an
    empty table gives an empty result.  The same rows and seed give the same
    mix, however they are partitioned.
    """
    added = ["size", "source_size", "target", "repeats", "part_words", "taken"]
    docs = docs.drop(*added)
    sources = staged(sources, "mix-sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    targets = staged(water_fill(sources, total, max_epochs), "mix-targets").select(
        F.col("source").alias("_from"),
        F.struct(
            "source_size",
            "target",
            F.coalesce(F.expr("cast(round(target) as long) div nullif(source_size, 0)"), F.lit(0)).alias("whole"),
        ).alias("_t"),
    )
    rest = F.round("_t.target").cast("long") - F.col("_t.whole") * F.col("_t.source_size")
    turn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = staged(
        docs.select(F.col("source").alias("_source"), turn.alias("turn"), word_count(F.col("text")).alias("size"))
        .where("size > 0")
        .groupBy("_source", "turn")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows")),
        "mix-sizes",
    ).withColumn("slice", F.pmod(F.shiftright("turn", 16), F.lit(SLICES)))
    in_order = Window.partitionBy("_source").orderBy("slice")
    reached = (
        sized.groupBy("_source", "slice")
        .agg(F.sum("words").alias("words"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .join(bounded_broadcast(targets), F.col("_source").eqNullSafe(F.col("_from")))
        .where((F.col("before") <= rest) & (rest < F.col("before") + F.col("words")))
        .select(F.col("_source").alias("_at"), F.col("slice").alias("_slice"), F.col("before").alias("_before"), rest.alias("rest"))
    )
    within = Window.partitionBy("_source").orderBy("turn")
    edge = (
        sized.join(bounded_broadcast(reached), F.col("_source").eqNullSafe(F.col("_at")) & (F.col("slice") == F.col("_slice")))
        .withColumn("before", F.col("_before") + F.sum("words").over(within) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(
            F.col("_source").alias("_at"),
            F.struct("slice", "turn", F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("part")).alias("_edge"),
        )
    )
    plan = staged(targets.join(edge, F.col("_from").eqNullSafe(F.col("_at")), "left").drop("_at"), "mix-plan")
    size, position = word_count(F.col("text")), F.struct(F.pmod(F.shiftright(turn, 16), F.lit(SLICES)).alias("slice"), turn.alias("turn"))
    at = F.struct("_edge.slice", "_edge.turn")
    return (
        docs.join(bounded_broadcast(plan), F.col("source").eqNullSafe(F.col("_from")), "left")
        .withColumn("size", size)
        .withColumn("source_size", F.col("_t.source_size"))
        .withColumn("target", F.coalesce(F.col("_t.target"), F.lit(0.0)))
        .withColumn("_whole", F.coalesce(F.col("_t.whole"), F.lit(0)))
        .withColumn("repeats", F.when(F.col("size") == 0, 0).otherwise(F.col("_whole") + F.when(position < at, 1).otherwise(0)).cast("long"))
        .withColumn("part_words", F.when((F.col("size") > 0) & (position == at), F.least("_edge.part", "size")).otherwise(0).cast("long"))
        .withColumn("taken", F.col("repeats") * F.col("size") + F.col("part_words"))
        .drop("_from", "_t", "_edge", "_whole")
    )
