"""Ranked search of a whole corpus for many queries at once.

Terms are dealt to owners by weight, the heaviest first.  Queries travel in
bundles from owner to owner.  A bundle carries the scores that documents have
so far, only those that are not zero, and each owner adds what its terms
contribute.  After the last owner the best documents are selected.

Documents are read in shards of bounded size, and a bundle visits every owner
once per shard.  So no task ever sees more than one shard, however frequent a
term is.  On the way, documents are dropped that can't reach the best ones of
their shard any more, even with all that the remaining owners could add;
this never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.common import small, staged

#: Separators of terms: ASCII other than digits and letters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TERM_BYTES = bytes(ord(" ") if c in SEPARATORS else c for c in range(256)).lower()
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Documents of a shard, queries of a bundle (about), and query terms looked for in one pass.
SHARD_DOCUMENTS = 4096
BUNDLE_QUERIES = 256
PASS_TERMS = 200_000
OWNERS = 4

LENGTH_SHARE = 25  # Percent of the length penalty that follows a document's length.
STATE = "bundle long, shard long, queries array<long>, docs array<int>, scores array<long>"


def index_terms(docs: DataFrame, terms: list[str], doc_id: str, text: str) -> DataFrame:
    """Where ``terms`` occur: per shard and term, the ``docs`` (places in the
    shard) with their ``counts`` and ``sizes`` in terms.  A row without a term
    lists the ids and sizes of all documents of its shard, by ascending id."""
    known = {term.encode("utf-8", "surrogatepass"): i for i, term in enumerate(terms)}
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = pa.table(batch.slice(start, SHARD_DOCUMENTS))
                part = part.take(pc.sort_indices(part["id"], null_placement="at_start"))
                sizes, places, found, counts = [], [], [], []
                for place, value in enumerate(part["text"]):
                    words = (value.as_py() or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
                    sizes.append(len(words))
                    ids = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                    ids, times = np.unique(ids[ids >= 0], return_counts=True)
                    found.append(ids)
                    counts.append(times)
                    places.append(np.full(len(ids), place))
                places, found, counts = map(np.concatenate, (places, found, counts))
                order = np.argsort(found, kind="stable")
                places, found, counts, sizes = places[order], found[order], counts[order], np.array(sizes)
                starts = np.flatnonzero(np.diff(found, prepend=-1))
                split = lambda values: np.split(values, starts[1:]) if len(starts) else []
                columns = {
                    "shard": pa.array([next(shards)] * (len(starts) + 1), pa.int64()),
                    "term": pa.array([terms[i] for i in found[starts]] + [None], pa.string()),
                    "docs": pa.array([*split(places), None], pa.list_(pa.int32())),
                    "counts": pa.array([*split(counts), None], pa.list_(pa.int32())),
                    "sizes": pa.array([*split(sizes[places]), sizes], pa.list_(pa.int64())),
                    "ids": pa.array([None] * len(starts) + [part["id"].to_pylist()], pa.list_(part["id"].type)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"shard long, term string, docs array<int>, counts array<int>, sizes array<long>, ids array<{dict(docs.dtypes)['id']}>"
    return docs.mapInArrow(index, schema)


def term_counts(queries: DataFrame) -> DataFrame:
    """``(query, term, times)`` for ``queries(query, text)``."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), 0)
    return queries.select("query", F.explode(words).alias("term")).groupBy("query", "term").agg(F.count("*").alias("times"))


def share(weight: Column, times: Column, penalty: Column | int) -> Column:
    """What a term adds to the score of a document that holds it ``times``."""
    return weight * F.call_function("div", 1_000_000_000 * times, 1000 * times + 12 * penalty)


def deal_terms(wanted: DataFrame, index: DataFrame, documents: int, bundles: int) -> DataFrame:
    """Query terms with their weight, owner and, per bundle, the queries that
    hold them; ``rest`` is the most that later owners can add to each query."""
    seen = index.where("term is not null").groupBy("term").agg(
        F.sum(F.size("docs")).alias("holders"), F.max(F.array_max("counts")).cast("long").alias("most")
    )
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("holders") + 1)))
    seen = seen.select("term", "most", weight.cast("long").alias("weight")).where("weight > 0")
    heaviest = F.lit(seen.agg(F.max("weight")).first()[0] or 1)
    owner = F.least(F.call_function("div", (heaviest - F.col("weight")) * OWNERS, heaviest), F.lit(OWNERS - 1)).cast("int")
    seen = small(staged(seen.withColumn("owner", owner), "search-terms"))
    terms = wanted.join(seen, "term").withColumn("most", F.col("times") * share(F.col("weight"), F.col("most"), 100 - LENGTH_SHARE))
    later = terms.groupBy("query").agg(*[F.sum(F.when(F.col("owner") > i, F.col("most")).otherwise(0)).alias(f"rest{i}") for i in range(OWNERS)])
    rest = F.element_at(F.array(*[f"rest{i}" for i in range(OWNERS)]), F.col("owner") + 1)
    bundle = F.pmod(F.xxhash64("query"), F.lit(bundles)).alias("bundle")
    held = F.sort_array(F.collect_list(F.struct("query", "times", rest.alias("rest"))))
    dealt = terms.join(later, "query").groupBy("term", "weight", "owner", bundle).agg(held.alias("held"))
    return dealt.select("term", "weight", "owner", "bundle", "held.query", "held.times", "held.rest")


def visit_owner(documents: int, words: int, top: int, last: bool):
    """The step of a bundle at one owner, for one shard."""

    def visit(key: tuple, carried: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        queries = np.unique(np.concatenate([*carried["queries"], *terms["query"]]))
        scores = np.zeros((len(queries), SHARD_DOCUMENTS), np.int64)
        rest = np.full(len(queries), 1 << 62)
        for row in carried.itertuples():
            scores[np.searchsorted(queries, row.queries), row.docs] = row.scores
        for row in terms.itertuples():
            times, here = row.counts.astype(np.int64), np.searchsorted(queries, row.query)
            penalty = 100 - LENGTH_SHARE + LENGTH_SHARE * row.sizes * documents // words
            added = row.weight * (1_000_000_000 * times // (1000 * times + 12 * penalty))
            scores[np.ix_(here, row.docs)] += np.outer(row.times, added)
            rest[here] = row.rest
        kept = scores > 0
        if last:
            best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            chosen = np.zeros_like(kept)
            np.put_along_axis(chosen, best, True, axis=1)
            kept &= chosen
        elif top < SHARD_DOCUMENTS:
            kept &= scores + rest[:, None] >= np.partition(scores, -top, axis=1)[:, -top, None]
        at, docs = np.nonzero(kept)
        state = {"queries": [queries[at]], "docs": [docs.astype(np.int32)], "scores": [scores[at, docs]]}
        return pd.DataFrame({"bundle": [key[0]], "shard": [key[1]], **state})

    return visit


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``top`` documents for each query: ``query_id, rank, doc_id, score``.

    Only A to Z lose their case.  A score adds up, over the terms of a query
    with repeats, the rarity of the term times its saturated frequency in the
    document, longer documents being held back; all but the rarity is integer
    arithmetic.  Equal scores rank by ascending id, null first.  Documents that
    score nothing are left out, and so are queries without terms or hits.

    Null texts have no terms.  Equal rows of ``queries`` count once; each row
    of ``docs`` counts as a document.  Empty tables give an empty result.
    Other columns are ignored.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    asked = staged(asked.select(F.monotonically_increasing_id().alias("query"), "id", "text"), "search-queries")
    wanted = staged(term_counts(asked), "search-query-terms")
    passes = -(-wanted.select("term").distinct().count() // PASS_TERMS) or 1
    parts = []
    for i in range(passes):
        here = wanted.select("term").distinct().where(F.pmod(F.xxhash64("term"), F.lit(passes)) == i)
        parts.append(staged(index_terms(docs, [row.term for row in here.collect()], doc_id, text), "search-index"))
    index = parts[0]
    for part in parts[1:]:
        index = index.unionByName(part.where("term is not null"))

    shards = parts[0].where("term is null").select("shard", "ids", "sizes")
    size = shards.select(F.explode("sizes").alias("size")).agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("words")).first()
    bundles = -(-asked.count() // BUNDLE_QUERIES) or 1
    dealt = small(staged(deal_terms(wanted, index, size.documents, bundles), "search-owners"))
    postings = index.where("term is not null").select("shard", "term", "docs", "counts", "sizes").join(dealt, "term")
    state = docs.sparkSession.createDataFrame([], STATE)
    for owner in range(OWNERS):
        visit = visit_owner(size.documents, size.words or 1, top, owner == OWNERS - 1)
        terms = postings.where(F.col("owner") == owner).groupBy("bundle", "shard")
        state = state.groupBy("bundle", "shard").cogroup(terms).applyInPandas(visit, STATE)

    hits = state.select("shard", F.inline(F.arrays_zip("queries", "docs", "scores")))
    hits = hits.join(shards.select("shard", "ids"), "shard").select(
        F.col("queries").alias("query"), F.col("scores").alias("score"), F.get("ids", F.col("docs")).alias("doc")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(small(asked.select("query", "id")), "query").select(F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
