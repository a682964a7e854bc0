"""Clean a corpus stage by stage.

Each stage takes the documents its predecessor kept and returns those it
keeps; the last one returns the mix to train on.  Stages are written out, so
a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import decontaminate, language, lines, mixing, near_copies
from keyloom.llm.common import staged
from keyloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: A document stays if one language labels at least this share of its letters.
LEAST_LANGUAGE_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those no language dominates; ``lang``
    becomes the language found."""
    found = language.identify_languages(docs, language.learn_languages(docs))
    kept = found.where((F.col("lang_pred") != "und") & (F.col("lang_score") >= LEAST_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of every line; texts left without words go."""
    kept = lines.drop_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_copies.drop_near_copies(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, read_table(spark, sf_dir, "benchmark")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; documents the mix leaves out go.
    ``repeats`` and ``part_words`` say how often each one is taken."""
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(mixing.source_sizes(docs)))
    return mixed.where("taken > 0").select(*COLUMNS, "repeats", "part_words", "taken")


STAGES = [
    ("language", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
