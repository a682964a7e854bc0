"""Folders of many small runs."""

import glob
import os

from pyspark.sql import functions as F

from keyloom.sources.files import read_archive, read_landed_lines, write_archive, write_backup, write_chunks
from keyloom.spec import get_spec


def test_many_small_runs_are_written_by_several_tasks(spark, scratch):
    spec = get_spec("jobs")
    lines = spark.range(60).select("id", F.col("id").alias("line_no"), F.lit("cook").alias(spec.label_column), F.format_string("r%02d", F.col("id") % 30).alias("run"))
    write_archive(lines, scratch, spec)
    files = glob.glob(f"{scratch}/jobs/run=*/part-*")
    tasks = {os.path.basename(path).split("-")[1] for path in files}
    assert len(files) == 30 and len(tasks) > 4
    assert read_archive(spark, scratch, spec).count() == 60


def test_a_small_run_is_a_single_file(spark, scratch):
    lines = spark.range(6).selectExpr("'jobs' as entity", "concat('r', id) as run", "1L as ordinal", "'1,Cook' as text")
    write_chunks(lines, scratch, {"jobs": get_spec("jobs")}, 10)
    write_backup(spark.sql("select 1L as id, 'r1' as run"), scratch, "backup", "b1")
    folders = [*glob.glob(f"{scratch}/entity=jobs/run=*"), *glob.glob(f"{scratch}/backup/run=r1/*")]
    assert len(folders) == 7 and all(len(os.listdir(folder)) == 1 for folder in folders)


def test_folders_are_listed_by_few_tasks(spark, scratch):
    rows = spark.range(40).selectExpr("'jobs' as entity", "concat('r', id) as run", "'1,Cook' as text")
    rows.write.mode("append").partitionBy("entity", "run").text(scratch)
    spark.sparkContext.setJobGroup("listing", "list landed files")
    try:
        lines = read_landed_lines(spark, scratch, header=False)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert lines.count() == 40


def test_lines_of_a_file_read_in_parts_keep_their_numbers(spark, scratch):
    counts = {"a": 3000, "b": 1, "c": 700}
    for run, n in counts.items():
        lines = spark.range(n).coalesce(1).selectExpr("'jobs' as entity", f"'{run}' as run", "cast(id + 1 as string) as text")
        lines.write.mode("append").partitionBy("entity", "run").text(scratch)
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(name) for name in names]
    try:
        for name in names:
            spark.conf.set(name, "1000")
        found = read_landed_lines(spark, scratch, header=False)
        assert found.rdd.getNumPartitions() > 10
        rows = found.select("run", "line_no", "text").collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert all(r.text == str(r.line_no) for r in rows)
    assert {run: sum(r.run == run for r in rows) for run in counts} == counts
