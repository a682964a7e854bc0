"""Physical plans, path lineage and raw bodies (all rows are made up)."""

import os

from keyloom.functions import entity_from_path, run_from_path
from keyloom.plans import uploads, validation
from keyloom.sources.bodies import read_upload_bodies
from tests.builders import lines_of, upload, write_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def small_tables(spark, folder):
    return write_tables(
        spark,
        folder,
        uploads=[upload("u1", "hired_employees"), upload("u2", "jobs")],
        upload_lines=lines_of("u1", ["1,A,2021-01-01T00:00:00Z,1,1", "1,B,2021-01-01T00:00:00Z,1,1"]) + lines_of("u2", ["1,Clerk"]),
        jobs=[(1, "Clerk", "r0")],
        departments=[(1, "Sales", "r0")],
    )


def test_classification_runs_without_python_and_pushes_filters(spark, scratch):
    root = small_tables(spark, scratch)
    plan = plan_of(validation.classify_rows(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters: [IsNotNull(text), Not(EqualTo(text,))" in plan
    assert "BroadcastHashJoin" in plan


def test_no_single_partition_shuffle_for_reductions(spark, scratch):
    root = small_tables(spark, scratch)
    for df in (validation.last_write_wins(spark, root), uploads.assign_chunks_job(spark, root)):
        plan = plan_of(df)
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan


def test_path_lineage_in_both_layouts(spark):
    paths = [
        ("jobs/007/1.csv",),
        ("hired_employees/run=2025-x-000000002/part-2.csv",),
        ("s3a://bucket/landing/entity=departments/run=r9/part-00000.txt",),
    ]
    df = spark.createDataFrame(paths, "path string").select(
        "path", entity_from_path("path").alias("entity"), run_from_path("path").alias("run")
    )
    got = {r.path: (r.entity, r.run) for r in df.collect()}
    assert got["jobs/007/1.csv"] == ("jobs", "007")
    assert got["hired_employees/run=2025-x-000000002/part-2.csv"] == ("hired_employees", "2025-x-000000002")
    assert got["s3a://bucket/landing/entity=departments/run=r9/part-00000.txt"] == ("departments", "r9")


def test_bodies_split_on_every_line_end(spark, scratch):
    bodies = {
        "lf": ("a\nb\n\nc\n", ["a", "b", "", "c"]),
        "crlf": ("a\r\nb\r\n", ["a", "b"]),
        "cr": ("a\rb\r\rc", ["a", "b", "", "c"]),
        "mixed": ("a\r\nb\rc\nd", ["a", "b", "c", "d"]),
        "blank_last": ("a\n\n", ["a", ""]),
    }
    for name, (body, _) in bodies.items():
        folder = os.path.join(scratch, f"upload_id={name}")
        os.makedirs(folder)
        with open(os.path.join(folder, "body.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    got = {}
    for r in read_upload_bodies(spark, scratch).collect():
        got.setdefault(r.upload_id, {})[r.line_no] = r.text
    for name, (_, lines) in bodies.items():
        assert [got[name][i] for i in sorted(got[name])] == lines
        assert sorted(got[name]) == list(range(1, len(lines) + 1))


def test_lookups_beyond_the_broadcast_bound_fall_back_to_shuffle_joins(spark, scratch):
    root = small_tables(spark, scratch)
    broadcast = sorted(validation.classify_rows(spark, root).collect())
    spark.conf.set("keyloom.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = validation.classify_rows(spark, root)
        plan = plan_of(df)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert sorted(df.collect()) == broadcast
    finally:
        spark.conf.unset("keyloom.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
