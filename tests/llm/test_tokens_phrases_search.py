"""Encoding, phrases and search against plain versions on small tables.  All
texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyloom.llm import bpe, phrases, queries, search

DOCS = "doc_id long, text string, lang string, rank int, score string"
CASES = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", "   ", "\n\t", "Σας ΣΑΣ İx ẞ", "a" * 3000, "don't we'll <|endoftext|> x<|startoftext|>", "1,2;3:4!5?", "é é 中文 \U0001f600"]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = ["".join(r.choices("abcdeé'", k=r.randint(1, 6))) for _ in range(40)]
    texts = [" ".join(r.choice(words) + r.choice(["", "", "", ".", ","]) for _ in range(r.randint(0, 80))) for _ in range(120)]
    texts += [*ODD, *texts[:5], "The The " * 4000]
    return [(i, text, r.choice(["en", "fr", None]), 1, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def vocabulary_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def test_tokens_equal_those_of_the_tokenizers_library(spark, rows, vocabulary_path):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary_path)
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "x", None, None, None)], DOCS)
    got = bpe.decode_ids(bpe.encode_texts(docs, vocabulary_path, ids="rank"), vocabulary_path, ids="rank").collect()
    assert len(got) == len(rows) + 4
    for row in got:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row["rank"], row.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False)), row.text


def test_words_that_hold_every_pair_of_merges_are_encoded_alike(vocabulary_path):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary_path)
    own, r = bpe.Vocabulary(vocabulary_path), random.Random(9)
    pieces = [p.removesuffix("</w>") for p in own.pieces.values() if p.isascii() and p.removesuffix("</w>").isalpha()]
    for _ in range(5000):
        word = "".join(r.choices(pieces, k=r.randint(1, 4))) + r.choice(["", "a" * r.randint(1, 9)])
        assert own.encode(word).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def plain_phrases(rows, top, least, longest, percent):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CASES)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and 100 * a >= percent * count[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        words = sum(a for p, a in count.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, left, right, words, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("top, least, longest", [(2000, 10, 3), (7, 3, 4), (5, 2, 2)])
def test_phrases_equal_plain_counts(spark, rows, top, least, longest):
    docs = spark.createDataFrame(rows, DOCS)
    got = phrases.find_phrases(docs, top, least, longest)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, top, least, longest, 50)


def test_suffixes_are_sorted_by_all_words(monkeypatch):
    monkeypatch.setattr(phrases, "FEW_POINTERS", 4)
    words = np.random.default_rng(1).zipf(1.5, 5000).clip(0, 60).astype(np.int32)
    pointers = np.arange(len(words) - 2)
    phrases.sort_suffixes(words, pointers, 3)
    ordered = [tuple(words[p : p + 3]) for p in pointers]
    assert ordered == sorted(ordered) and len(set(pointers)) == len(pointers)


def plain_ranks(rows, items, top):
    terms = {i: re.findall(search.TERM, (text or "").translate(CASES)) for i, text, *_ in rows}
    counts = {i: Counter(t) for i, t in terms.items()}
    documents, words = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holders = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, count in counts.items():
            penalty = 75 + 25 * len(terms[i]) * documents // words
            parts = [
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * penalty))
                for t in re.findall(search.TERM, (text or "").translate(CASES))
                if t in count
            ]
            scores += [(-sum(parts), i)] if sum(parts) else []
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.mark.parametrize("top, terms", [(20, 200_000), (3, 30)])
def test_search_equals_scores_of_all_documents(spark, rows, monkeypatch, top, terms):
    monkeypatch.setattr(search, "PASS_TERMS", terms)
    items = [(i, text) for i, (_, text, *_) in enumerate(rows[:30])] + [(90, None), (91, "zzz"), (92, "the THE the")]
    asked = spark.createDataFrame(items + items[:4], "item_id long, text string")
    got = search.rank_documents(spark.createDataFrame(rows, DOCS), asked, top)
    assert sorted(map(tuple, got.collect())) == plain_ranks(rows, items, top)


def test_empty_tables_give_empty_results(spark, vocabulary_path):
    empty, item = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert phrases.find_phrases(empty).count() == 0
    assert search.rank_documents(empty, item).count() == 0
    assert search.rank_documents(spark.createDataFrame([(1, "a", None, 1, "")], DOCS), item.limit(0)).count() == 0
    assert bpe.encode_texts(empty, vocabulary_path).count() == 0


def test_queries_name_every_document_once(spark, rows, tmp_path, vocabulary_path):
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.document_tokens(spark, str(tmp_path), vocabulary_path).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    assert {r.n_tokens for r in got if r.doc_id == 120} == {0}
