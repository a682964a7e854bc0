"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import bounded_broadcast
from keyloom.sources.tables import Workspace, shuffles_cleared

#: A word: a longest run of characters other than space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows up to which a table of a few numbers each is broadcast; beyond, Spark shuffles.
SMALL_ROWS = 250_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared scratch folder and read
    back, so that later steps neither repeat its work nor depend on the
    executors that did it.  What was shuffled for it goes from their disks."""
    path = Workspace.fresh(df.sparkSession, label).path("rows")
    with shuffles_cleared(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``, where
    ``component`` is the smallest id reachable.

    Alternates two rewrites of the edge list until it is a forest of stars:
    connect larger neighbours to the smallest one, then smaller ones.  Every
    step is a grouped minimum and a join, so no component is ever gathered
    in one place; only a count and a checksum reach the driver.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "edges"
    )
    seen = None
    while True:
        state = edges.agg(
            F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("x"), F.expr("bit_xor(xxhash64(v, u))").alias("y")
        ).first()
        if state == seen or state.n == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        edges = staged(small.union(low).distinct(), "edges")


def small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it has few enough rows for any driver."""
    return bounded_broadcast(df, SMALL_ROWS)


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members(bucket, id)`` whose bucket holds several ids,
    with the smallest and greatest of them as ``lead`` and ``last``."""
    leads = members.groupBy("bucket").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    return staged(members.join(small(staged(leads, "leads")), "bucket"), "shared-buckets")


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of every id with the first and last of its buckets:
    never more than two for a member."""
    pairs = shared.select("id", F.explode(F.array("lead", "last")).alias("leader")).where("leader <> id")
    return pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def pairs_across(shared: DataFrame, components: DataFrame, facts: DataFrame, may_match: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs ``(a, b)`` of ids that share a bucket but lie in different
    ``components(id, component)``; an id without one is its own.  Only pairs
    whose ``facts(id, seen)`` pass ``may_match`` leave the join."""
    labelled = shared.select("bucket", "id").join(small(components), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = labelled.join(small(staged(mixed.select("bucket"), "mixed-buckets")), "bucket")
    rows = staged(rows.join(facts.select("id", "seen"), "id"), "mixed-members")
    others = rows.select(F.col("bucket").alias("same"), F.col("id").alias("b"), F.col("component").alias("other"), F.col("seen").alias("other_seen"))
    meet = (F.col("bucket") == F.col("same")) & (F.col("component") < F.col("other")) & may_match(F.col("seen"), F.col("other_seen"))
    return rows.join(others, meet).select(F.col("id").alias("a"), "b").distinct()
