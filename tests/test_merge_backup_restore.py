"""Upsert, backup and restore on hand-written rows (all rows are made up)."""

import os

import pytest

from keyloom.operators.merge import latest_per_key, upsert

SCHEMA = "id bigint, job string, run string"


def rows(df):
    return sorted((r.id, r.job, r.run) for r in df.collect())


def test_upsert_is_idempotent_and_keeps_keys_unique(spark):
    target = spark.createDataFrame([(i, f"t{i}", "r0") for i in range(20)], SCHEMA)
    batch = spark.createDataFrame([(i, f"b{i}", "r1") for i in range(10, 30)], SCHEMA)
    once = upsert(target, batch)
    twice = upsert(once, batch)
    assert rows(once) == rows(twice)
    assert once.count() == once.select("id").distinct().count() == 30


def test_latest_per_key_ignores_input_order_and_partitioning(spark):
    data = [(i % 7, f"u{i % 5}", i, f"v{i}") for i in range(200)]
    schema = "id bigint, upload_id string, line_no bigint, value string"
    a = latest_per_key(spark.createDataFrame(data, schema).repartition(1), "id", ["upload_id", "line_no"])
    b = latest_per_key(spark.createDataFrame(list(reversed(data)), schema).repartition(11), "id", ["upload_id", "line_no"])
    assert sorted(a.collect()) == sorted(b.collect())
    want = {}
    for row in data:
        if row[0] not in want or (row[1], row[2]) > (want[row[0]][1], want[row[0]][2]):
            want[row[0]] = row
    assert sorted(tuple(r) for r in a.collect()) == sorted(want.values())
