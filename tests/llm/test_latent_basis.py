"""Latent dimensions of passages.  All texts are made up."""

import numpy as np
from pyspark.sql import functions as F

from keyloom.llm import decontaminate


def test_every_passage_counts_however_many_there_are(spark):
    rare = [" ".join(f"rare{i}x{k}" for k in range(32)) for i in range(20)]
    common = " ".join(f"common{k}" for k in range(32)) + " "
    docs = spark.range(2500).select(F.repeat(F.lit(common), 100).alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(text,) for text in rare], "text string"))
    texts = decontaminate.text_features(docs)
    basis = decontaminate.latent_basis(texts, np.ones(decontaminate.FEATURES, dtype=np.float32))
    for text in rare:
        assert np.abs(basis[decontaminate.features_of(decontaminate.words_of(text))]).sum(axis=1).all()


def test_sums_equal_those_of_the_whole_matrix():
    r = np.random.default_rng(3)
    sizes, idf = [32, 32, 5, 32, 1], r.uniform(1, 9, decontaminate.FEATURES).astype(np.float32)
    features = r.integers(0, 40, sum(sizes)).astype(np.int16)
    guess = r.normal(size=(decontaminate.FEATURES, decontaminate.RANK)).astype(np.float32)
    first = np.cumsum([0, *sizes[:-1]])
    matrix = np.zeros((len(sizes), decontaminate.FEATURES))
    for row, part in enumerate(np.split(features, first[1:])):
        np.add.at(matrix[row], part, idf[part] / np.sqrt((idf[part] ** 2).sum()))
    total = np.zeros((decontaminate.FEATURES, decontaminate.RANK))
    decontaminate.add_passages(total, features, first, guess, idf)
    assert np.allclose(total, matrix.T @ (matrix @ guess), atol=1e-4)
