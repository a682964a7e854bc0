"""The corpus operators applied to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe, decontaminate, html_text, language, lines, mixing, phrases, quality, search, warc
from keyloom.llm.common import staged
from keyloom.llm.near_copies import near_copy_groups
from keyloom.sources.tables import Workspace, read_table


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and list what the
    archives hold, one row per page."""
    folder = Workspace.fresh(spark, "warc").path("archives")
    warc.write_archives(read_table(spark, root, "pages").select(F.col("page_id").alias("key"), "url", "html"), folder)
    records = staged(warc.read_archives(spark, folder, payloads=False).drop("payload"), "warc-records")
    return warc.with_originals(records).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of 1.5 times the corpus in which
    sources weigh 3, 1, 2 in turn and none is repeated more than twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    sources = mixing.cyclic_weights(mixing.source_sizes(docs))
    return mixing.mix_sources(docs, sources).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part_words")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_main_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language.fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.size("lang_spans").alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the
    labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(language.fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = quality.learn_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat across or within them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "lines", "lines_removed", "text")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies every document belongs to."""
    return near_copy_groups(read_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, reworded ones included."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests.

    ``vocabulary`` is the path of the tokenizer's file, by default the one
    with word ends in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return bpe.decode_ids(docs.select("doc_id", "ids"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.id_text(), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words are bound most closely."""
    return phrases.find_phrases(read_table(spark, root, "documents"))
