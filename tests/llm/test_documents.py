"""Corpus operators on small tables.  All texts are made up for the tests."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyloom.llm import decontaminate, fingerprints, language, lines, mixing, near_copies, quality
from keyloom.llm.common import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def sentence(random_, words, n):
    return " ".join(random_.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with exact and near copies, nulls, blanks and repeated rows."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=4)) for _ in range(400)]
    rows = []
    for i in range(60):
        base = sentence(r, words, r.randint(30, 120)).split()
        for _ in range(r.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append((len(rows), " ".join(copy), "en", f"s{i % 3}", 0, "x"))
    odd = [None, "", " \n ", "one", "one", "ONE two", "é" * 5000, "w " * 30000]
    rows += [(len(rows) + k, text, None, None, None, None) for k, text in enumerate(odd)]
    rows += [rows[0], (None, "null id text of six words", None, "s1", 1, None)]
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_components_are_the_smallest_reachable_ids(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 5), (8, 12), (12, 20), (20, 1)], "a long, b long")
    found = {(r.id, r.component) for r in connected_components(links).collect()}
    assert found == {(5, 3), (4, 3), (3, 3), (9, 1), (8, 1), (12, 1), (20, 1), (1, 1)}


def test_near_copy_groups_equal_brute_force(spark, corpus):
    sets = []
    for _, text, *_ in corpus:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(corpus)))
    for a, b in combinations(range(len(corpus)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {}
    for g, row in zip(group, corpus):
        if row[0] is not None:
            smallest[g] = min(smallest.get(g, row[0]), row[0])
    wanted = sorted((str(row[0]), len(s), smallest.get(g)) for row, s, g in zip(corpus, sets, group))
    found = near_copies.near_copy_groups(table(spark, corpus)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == wanted


def test_lines_stay_once(spark):
    common = "this very long line of words stands in many of the documents here"
    near = common.upper() + "!"
    rows = [(1, f"{common}\nfirst own line of several words\nok", None, None, 0, ""), (2, f"ok\n{near}\nsecond own text that nobody else has", None, None, 0, "")]
    rows += [(3, None, None, None, None, None), (4, "", None, None, 0, None), (5, f"{common}\n{common}", None, None, 0, None)]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "second own text that nobody else has", 3: None, 4: "", 5: ""}


def test_short_and_unspaced_lines_stay_once(spark):
    texts = ["All rights reserved.\n\nPage 1\n---", "All rights reserved. \n\nPage 2\n---", "今天的天气非常好我们一起去公园散步吧", "今天的天气非常好他们一起去公园散步吧", "第一章", "第二章"]
    found = lines.drop_repeated_lines(table(spark, [(i, text, None, None, 0, None) for i, text in enumerate(texts)])).orderBy("doc_id").collect()
    assert [x.text for x in found] == [texts[0], "\nPage 2", texts[2], "", "第一章", "第二章"]


def test_edited_lines_stay_once(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(900)]
    rows = []
    for n in [*range(5, 31), 50, 80] * 4:
        line = sentence(r, words, n).split()
        edited = list(line)
        for at in r.sample(range(n), n // 4 if n < 15 else n // 8):
            edited[at] = "new"
        rows += [(len(rows), " ".join(line), None, None, 0, None), (len(rows) + 1, " ".join(edited), None, None, 0, None)]
    found = {x.doc_id: x.text for x in lines.drop_repeated_lines(table(spark, rows)).collect()}
    assert found == {i: "" if i % 2 else text for i, text, *_ in rows}


def test_fingerprint_likeness_follows_generalised_jaccard(spark):
    r = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for shared in (0, 100, 300, 400):
        for _ in range(20):
            pick = r.sample(words, 800 - shared)
            a, b = pick[:400], pick[:shared] + pick[400:]
            rows.append((" ".join(a), " ".join(b), shared / (800 - shared)))
    df = spark.createDataFrame([*rows, ("", None, 1.0), ("same text", "same text", 1.0), ("a", "", 0.0)], "a string, b string, wanted double")
    found = df.select("wanted", fingerprints.likeness(fingerprints.weighted_samples(F.col("a")), fingerprints.weighted_samples(F.col("b"))).alias("found"))
    means = {r.wanted: r.found for r in found.groupBy("wanted").agg(F.avg("found").alias("found")).collect()}
    assert all(abs(wanted - got) < 0.05 for wanted, got in means.items())


def test_fingerprint_likeness_counts_repeated_words(spark):
    def weights(words):
        return {w: 1 + math.log(n) for w, n in Counter(words).items()}

    def jaccard(a, b):
        a, b = weights(a), weights(b)
        return sum(min(a.get(w, 0), b.get(w, 0)) for w in a | b) / sum(max(a.get(w, 0), b.get(w, 0)) for w in a | b)

    r, rows = random.Random(4), []
    for i in range(60):
        common = [f"c{i}_{j}" for j in range(9)]
        rows.append((0, common + [f"x{i}"] * 1000, common + [f"y{i}"] * 1000))
        pool = [f"w{i}_{j}" for j in range(500)]
        base = [w for w in pool for _ in range(r.choice([1, 1, 1, 2, 3, 20]))]
        rows.append((1, base, r.sample(base, len(base) * 2 // 3) + [f"z{i}_{j}" for j in range(100) for _ in range(r.randint(1, 4))]))
    df = spark.createDataFrame([(kind, " ".join(a), " ".join(b), jaccard(a, b)) for kind, a, b in rows], "kind int, a string, b string, wanted double")
    found = fingerprints.likeness(fingerprints.weighted_samples(F.col("a")), fingerprints.weighted_samples(F.col("b")))
    errors = df.select("kind", (found - F.col("wanted")).alias("error")).groupBy("kind").agg(F.avg("error").alias("mean")).collect()
    assert all(abs(row["mean"]) < 0.05 for row in errors), errors


def test_mix_meets_capped_targets(spark, corpus):
    docs = table(spark, corpus).withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(mixing.source_sizes(docs))).cache()
    sources = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(abs(s.taken - s.target) <= 2 and s.target <= 2 * s.size for s in sources)
    assert abs(sum(s.target for s in sources) - 1.5 * sum(s.size for s in sources)) < 1
    assert mixed.where("taken > 2 * size").isEmpty()
    assert mixing.mix_sources(docs.limit(0), mixing.cyclic_weights(mixing.source_sizes(docs.limit(0)))).isEmpty()


def test_leaks_are_found_reworded_too(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(900)]
    items = [sentence(r, words, 30) for _ in range(20)]
    reworded = " ".join(w for i, w in enumerate(items[3].split()) if i % 8)
    rows = [(i, f"{sentence(r, words, 200)} {items[i]} {sentence(r, words, 90)}", None, None, 0, None) for i in range(3)]
    rows += [(3, f"{sentence(r, words, 60)} {reworded} {sentence(r, words, 60)}", None, None, 0, None)]
    rows += [(i, sentence(r, words, 300), None, None, 0, None) for i in range(4, 60)] + [(60, None, None, None, 0, None), (61, "", None, None, 0, None)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = decontaminate.find_leaks(table(spark, rows), benchmark).select("doc_id", F.explode("leaks.item_id").alias("item")).collect()
    assert {(x.doc_id, x.item) for x in found} == {(i, i) for i in range(4)}


def test_short_verbatim_leaks_are_always_found(spark):
    r = random.Random(6)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(900)]
    items = [sentence(r, words[: 20 + i], 2 + i % 7) for i in range(70)]
    rows = [(i, f"{sentence(r, words[100:], 150 + i)} {item} {sentence(r, words[100:], 90)}", None, None, 0, None) for i, item in enumerate(items)]
    found = decontaminate.find_leaks(table(spark, rows), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    found = {(x.doc_id, x.leak.item_id): x.leak.first_word for x in found.select("doc_id", F.explode("leaks").alias("leak")).collect()}
    assert all(found.get((i, i)) == 150 + i for i in range(70))


def test_language_changes_without_a_main_one():
    scores = np.array([[-12.0, 0.0, -30.0], [-12.0, -30.0, 0.0]])
    assert language.best_labels(scores, 20.0).tolist() == [1, 2]


def test_languages_and_spans(spark):
    german, english = "der die und ist nicht einen werden schule ", "the and of with house there which thing "
    rows = [(i, (german, english)[i % 2] * 9, ("de", "en")[i % 2], None, 0, None) for i in range(20)]
    model = language.learn_languages(table(spark, rows))
    odd = [(1, german * 6 + english * 5, None, None, 0, None), (2, None, None, None, 0, None), (3, "12 !", None, None, 0, None)]
    found = {r.doc_id: r for r in language.identify_languages(table(spark, odd), model).collect()}
    assert found[1].lang_pred == "de" and [s.lang for s in found[1].lang_spans] == ["de", "en"]
    assert found[1].lang_spans[1].start == len(german) * 6
    assert (found[2].lang_pred, found[3].lang_pred, found[3].lang_score) == ("und", "und", 0.0)


def test_quality_of_held_out_texts(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(500)]
    good = lambda: sentence(r, words, 150)
    bad = lambda: f"{sentence(r, words, 60)} {sentence(r, words, 150).upper().replace(' ', '!! ')}"
    rows = [(i, (bad, good)[i % 2](), None, None, 0, None) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(table(spark, [*rows, (900, None, None, None, 0, None)]), quality.learn_quality(table(spark, rows), labels)).collect()
    assert all(0 <= x.quality_score <= 1 for x in scored)
    held = [x for x in scored if 200 <= x.doc_id < 300]
    assert sum((x.quality_score > 0.5) == bool(x.doc_id % 2) for x in held) >= 97


def test_stages_return_documents(spark, corpus, scratch):
    docs = table(spark, [row for row in corpus if row[0] is not None]).withColumn("lang", F.lit("en"))
    spark.createDataFrame([(1, "never seen words of some benchmark that is not in there")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns[:5] == corpus_pipeline.COLUMNS
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
