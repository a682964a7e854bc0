"""Groups of documents that share most of their word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles reaches a threshold; every link is found.  Comparing all texts is
avoided by a bound on groups: a text can only be linked to a member of a
group if enough of its shingles lie in the union of the group's shingles.

1. Taken against the union of all other texts, the bound leaves only texts
   that are mostly made of shared shingles.
2. Those are joined to a similar leader each, which forms the groups.
3. The bound is taken again against the union of all other groups.  Texts
   that still pass probe those groups with their rarest shingles, and only
   groups that answer are opened and compared.

A shared shingle costs a row per text that has it, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.common import connected_components, small, staged

SHINGLE_WORDS = 5
#: Odd multipliers for the words of a shingle, and one for the words of a shorter text.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
#: Shingles aimed at per range of hashes when they are counted.
RANGE_SHINGLES = 1 << 20


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.  Only
    A to Z lose their case; words are separated by ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if len(words) < SHINGLE_WORDS:
        return (hashes * FACTORS[: len(words)]).sum(keepdims=True).astype(np.uint64) + np.uint64(len(words)) if words else hashes
    last = len(words) - SHINGLE_WORDS + 1
    mixed = sum(hashes[i : i + last] * factor for i, factor in enumerate(FACTORS))
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of ``size`` have in common with any set they are linked to."""
    return -(-percent * size // 100)


def count_shared(rows: DataFrame, percent: int, ranges: int, every: int = 1) -> DataFrame:
    """``(id, size, spare)`` for ``rows(id, owner, text)`` or, with
    ``shingles`` in place of ``text``, for sets already made.

    ``spare`` is how many more shingles the text shares with other owners
    than it needs for a link; below 0 there is none.  With ``every`` = 2,
    only the even half of all hashes is counted.  The bound still holds then:
    shingles that are not shared may all be in that half.

    Hashes are dealt into ``ranges``.  A batch settles what its own texts share
    and sends such a shingle once, so frequent ones cost a row per batch.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(x) for x in batch["text"]] if "text" in batch else [np.asarray(x, dtype=np.int64).view(np.uint64) for x in batch["shingles"]]
            size = np.array([len(x) for x in sets])
            if every > 1:
                sets = [x[x % np.uint64(every) == 0] for x in sets]
            used = np.array([len(x) for x in sets])
            row = np.repeat(np.arange(len(sets)), used)
            hashes = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
            order = np.argsort(hashes, kind="stable")
            hashes, row = hashes[order], row[order]
            ids, owner = batch["id"].to_numpy(), batch["owner"].to_numpy()[row]
            spare = size - least_overlap(size, percent) - used
            if len(hashes):
                start = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
                shared = np.minimum.reduceat(owner, start) != np.maximum.reduceat(owner, start)
                in_shared = np.repeat(shared, np.diff(np.r_[start, len(hashes)]))
                spare = spare + np.bincount(row[in_shared], minlength=len(sets))
                yield from parcels(hashes[start][shared], hashes[~in_shared], ids[row[~in_shared]], owner[~in_shared])
            yield pd.DataFrame(
                {"part": ids % ranges, "ids": [np.int64(x).tobytes() for x in ids], "known": b"", "hashes": b"", "owners": b"", "size": size, "spare": spare}
            )

    def parcels(known: np.ndarray, hashes: np.ndarray, ids: np.ndarray, owners: np.ndarray) -> Iterator[pd.DataFrame]:
        """Per range: shingles known to be shared, and others with their text."""
        width = np.uint64(-(-(1 << 64) // ranges)) if ranges > 1 else None
        part_of = lambda x: (x // width).astype(np.int64) if width else np.zeros(len(x), np.int64)
        edges = np.arange(ranges + 1)
        known_at, at = np.searchsorted(part_of(known), edges), np.searchsorted(part_of(hashes), edges)
        out = []
        for part in range(ranges):
            a, b, c, d = known_at[part], known_at[part + 1], at[part], at[part + 1]
            if b > a or d > c:
                same = np.array_equal(owners[c:d], ids[c:d])
                out.append((part, pack(ids[c:d]), short(known[a:b]), short(hashes[c:d]), b"" if same else pack(owners[c:d]), None, None))
        yield pd.DataFrame(out, columns=["part", "ids", "known", "hashes", "owners", "size", "spare"])

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        sent = group["size"].notna()
        facts = pd.DataFrame({"id": [np.frombuffer(x, np.int64)[0] for x in group["ids"][sent]], "size": group["size"][sent].to_numpy(), "spare": group["spare"][sent].to_numpy()})
        parcels = group[~sent]
        ids = [unpack(x) for x in parcels["ids"]]
        owners = np.concatenate([unpack(x) if x else same for x, same in zip(parcels["owners"], ids)] or [np.zeros(0, np.int64)])
        ids = np.concatenate(ids or [np.zeros(0, np.int64)])
        hashes = np.frombuffer(b"".join(parcels["hashes"]), np.uint32)
        known = np.frombuffer(b"".join(parcels["known"]), np.uint32)
        if len(hashes):
            order = np.argsort(hashes, kind="stable")
            hashes, ids, owners = hashes[order], ids[order], owners[order]
            start = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            shared = (np.minimum.reduceat(owners, start) != np.maximum.reduceat(owners, start)) | np.isin(hashes[start], known)
            found, times = np.unique(ids[np.repeat(shared, np.diff(np.r_[start, len(hashes)]))], return_counts=True)
            facts = pd.concat([facts, pd.DataFrame({"id": found, "size": 0, "spare": times})])
        return facts.astype({"id": "int64", "size": "int64", "spare": "int64"})

    sent = rows.mapInPandas(send, "part long, ids binary, known binary, hashes binary, owners binary, size long, spare long")
    counted = sent.groupBy("part").applyInPandas(settle, "id long, size long, spare long")
    return counted.groupBy("id").agg(F.max("size").alias("size"), F.sum("spare").alias("spare"))


def pack(ids: np.ndarray) -> bytes:
    """``ids`` as their distinct values and a number for each."""
    values, numbers = np.unique(ids, return_inverse=True)
    return np.int64(len(values)).tobytes() + values.astype(np.int64).tobytes() + numbers.astype(np.uint16 if len(values) < 1 << 16 else np.uint32).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    count = int(np.frombuffer(packed, np.int64, 1)[0])
    values = np.frombuffer(packed, np.int64, count, 8)
    return values[np.frombuffer(packed, np.uint16 if count < 1 << 16 else np.uint32, offset=8 + 8 * count)]


def short(hashes: np.ndarray) -> bytes:
    """32 bits of each hash.  Two shingles that agree in them pass for one,
    which can only let a text through to the exact comparison."""
    return ((hashes >> np.uint64(1)) & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose sets reach the similarity."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set"), F.col("size").alias(f"{x}_size")) for x in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    joined = pairs.join(b, "b").join(a, "a").select("a", "b", common.alias("common"), (F.col("a_size") + F.col("b_size")).alias("both"))
    return joined.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")


def leaders(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: for every text ``b`` the leader ``a`` it most likely
    resembles.  Of its first shingles by hash, enough that a linked text must
    have one of them too, each names the smallest text that has it."""
    first = F.slice("shingles", 1, (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"))
    members = staged(sets.select("id", F.explode(first).alias("bucket")), "shingle-members")
    lead = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").drop("last")
    votes = members.join(lead, "bucket").where("a < id").groupBy("id", "a").count()
    return votes.groupBy("id").agg(F.max(F.struct("count", "a")).alias("top")).select(F.col("top.a").alias("a"), F.col("id").alias("b"))


def links_across(sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different groups among ``sets(id, component,
    size, shingles)``.

    A text probes the other groups with its rarest shingles, as many as a
    linked text can't all lack; a group is opened for the members that meet a
    probe with one of their own.
    """
    rows = staged(sets.select("id", "component", "size", F.explode("shingles").alias("shingle")), "group-shingles")
    groups = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("texts"))
    groups = groups.where("low < high").select("shingle", "texts")
    # Shingles that no other group has use up probes but lead nowhere.
    ordered = rows.join(groups, "shingle").groupBy("id", "component", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("found"))
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("found"))
    probes = ordered.where(spare > 0).select("id", "component", "size", F.explode(F.slice("found.shingle", 1, spare.cast("int"))).alias("shingle"))
    probes = staged(probes, "probes")
    other = probes.select("shingle", F.col("id").alias("b"), F.col("component").alias("other"), F.col("size").alias("b_size"))
    alike = F.least("size", "b_size") * 100 >= F.greatest("size", "b_size") * percent
    met = probes.join(other, "shingle").where((F.col("component") < F.col("other")) & alike)
    return linked(staged(met.select(F.col("id").alias("a"), "b").distinct(), "opened-pairs"), sets, percent)


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Texts are linked if they share ``percent`` or more of all their shingles;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text of
    fewer than five words is one shingle.  A text without words, or null, has
    none and is linked with nothing, not even its own copies.  Rows that
    share an id keep a row each.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("id"))
    keys = staged(docs.select("doc_id", "id", F.length("text").alias("length")), "document-keys")
    ranges = max(1, int((keys.agg(F.sum("length")).first()[0] or 0) / 12 / RANGE_SHINGLES))
    shared = staged(count_shared(docs.select("id", F.col("id").alias("owner"), "text"), percent, ranges, every=2), "shared-shingles")
    texts = keys.groupBy("id").agg(F.min("doc_id").alias("first"))

    mostly = shared.where("size > 0 and spare >= 0").join(texts, "id").select(F.col("id").alias("_id"), F.col("first").alias("_first"))

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(x) for x in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "size": [len(x) for x in sets], "shingles": [x.view(np.int64) for x in sets]})

    one_each = docs.join(small(staged(mostly, "mostly-shared")), (F.col("id") == F.col("_id")) & F.col("doc_id").eqNullSafe(F.col("_first")))
    sets = one_each.select("id", "text").mapInPandas(to_sets, "id long, size int, shingles array<long>")
    sets = staged(sets.withColumn("shingles", F.sort_array("shingles")).dropDuplicates(["id"]), "shingle-sets")

    links = staged(linked(staged(leaders(sets, percent), "leader-pairs"), sets, percent), "leader-links")
    groups = small(connected_components(links))
    grouped = staged(sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "grouped-sets")
    between = count_shared(grouped.select("id", F.col("component").alias("owner"), "shingles"), percent, max(1, ranges // 4))
    rest = staged(grouped.join(small(staged(between.where("spare >= 0").select("id"), "open-texts")), "id"), "open-sets")
    links = links.union(links_across(rest, percent))

    components = staged(connected_components(links), "text-components")
    smallest = components.join(texts, "id").groupBy("component").agg(F.min("first").alias("component_id"))
    found = components.join(smallest, "component").select("id", "component_id")
    facts = shared.select("id", "size").join(texts, "id").join(found, "id", "left").select("id", "size", F.coalesce("component_id", "first").alias("component_id"))
    return keys.join(small(staged(facts, "text-facts")), "id").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of every group: the one with the smallest
    id.  Documents without words stay.  Of rows that share an id, one stays."""
    groups = near_copy_groups(docs, percent)
    kept = staged(groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count("*").alias("_rows")), "kept-documents")
    kept = kept.withColumnRenamed("doc_id", "_kept")
    same = F.col("doc_id").eqNullSafe(F.col("_kept"))
    once = docs.join(small(kept.where("_rows = 1")), same)
    repeated = docs.join(small(kept.where("_rows > 1")), same).dropDuplicates(["doc_id"])
    return once.union(repeated).drop("_kept", "_rows")
