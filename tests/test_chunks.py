"""Line numbering and chunking (all rows are made up)."""

import random

import pytest
from pyspark.sql import functions as F

from keyloom.operators.chunks import assign_chunks, chunk_summary, number_lines


def chunk_sizes(spark, n_lines, chunk_lines=1000):
    rows = [("u", "jobs", i + 1) for i in range(n_lines)]
    df = spark.createDataFrame(rows, "upload_id string, entity string, line_no bigint")
    chunks = chunk_summary(assign_chunks(number_lines(df), chunk_lines)).orderBy("chunk").collect()
    return [r.lines for r in chunks]


@pytest.mark.parametrize(
    "n, sizes",
    [(0, []), (998, [998]), (999, [999]), (1000, [1000]), (1001, [1000, 1]), (2500, [1000, 1000, 500])],
)
def test_every_line_lands_in_exactly_one_chunk(spark, n, sizes):
    assert chunk_sizes(spark, n) == sizes


def test_smaller_chunks_give_old_boundaries(spark):
    assert chunk_sizes(spark, 2500, 999) == [999, 999, 502]


def test_bucketed_numbering_equals_plain_ranks(spark):
    rng = random.Random(7)
    rows = []
    for u in range(5):
        positions = sorted(rng.sample(range(1, 5000), rng.randint(1, 900)))
        rows += [(f"u{u}", p) for p in positions]
    df = spark.createDataFrame(rows, "upload_id string, line_no bigint").repartition(7)
    got = {(r.upload_id, r.line_no): r.ordinal for r in number_lines(df, bucket_size=37).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        for i, p in enumerate(sorted(p for uu, p in rows if uu == u)):
            want[(u, p)] = i + 1
    assert got == want


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [("u", i * 3 + 1) for i in range(3000)]
    a = number_lines(spark.createDataFrame(rows, "upload_id string, line_no bigint").repartition(1), bucket_size=100)
    b = number_lines(spark.createDataFrame(rows, "upload_id string, line_no bigint").repartition(13), bucket_size=100)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.agg(F.max("ordinal")).first()[0] == 3000
