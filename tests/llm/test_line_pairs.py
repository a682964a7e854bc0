"""Similar lines against all pairs of a small table.  All lines are made up."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from keyloom.llm import lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_lines():
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(500)]
    common, found = "one very common run", []
    for _ in range(60):
        base = r.choices(words, k=r.randint(5, 12))
        for _ in range(r.choice([1, 1, 3])):
            line = list(base)
            for _ in range(r.randint(0, 4)):
                line[r.randrange(len(line))] = r.choice(words)
            found.append(" ".join(line) + r.choice(["", " " + common]))
    return list(dict.fromkeys(found))


def test_only_lines_that_are_alike_go_and_all_of_them(spark):
    texts = made_up_lines()
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        x, y = texts[a].split(), texts[b].split()
        if edits(x, y) <= 0.25 * max(len(x), len(y)):
            group = [group[a] if g == group[b] else g for g in group] if group[a] < group[b] else [group[b] if g == group[a] else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = {r.doc_id for r in lines.drop_repeated_lines(docs).where("lines_removed > 0").collect()}
    assert gone == {i for i, g in enumerate(group) if g != i}


def test_word_bits_never_rule_out_a_similar_pair(spark):
    r = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(400):
        a = r.choices(words, k=r.randint(5, 90))
        b = list(a)
        for _ in range(int(len(a) * 0.25)):
            b[r.randrange(len(b))] = r.choice(words)
        rows.append((" ".join(a), " ".join(b), edits(a, b) <= 0.25 * len(a)))
    pairs = spark.createDataFrame(rows, "a string, b string, alike boolean")
    pairs = pairs.select("alike", lines.word_bits(F.col("a")).alias("x"), lines.word_bits(F.col("b")).alias("y"))
    assert pairs.where("alike").where(~lines.may_be_similar(0.75)(F.col("x"), F.col("y"))).count() == 0


def test_long_lines_that_only_quote_the_same_words_are_not_compared(spark):
    r = random.Random(6)
    quote = [f"quoted{i}" for i in range(20)]
    made_up = [" ".join([*quote, *(f"{r.random():.9f}" for _ in range(n))]) for n in (150, 160, 170, 180)]
    rows = [(a, b) for a, b in combinations(made_up, 2)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    pairs = pairs.select(lines.word_bits(F.col("a")).alias("x"), lines.word_bits(F.col("b")).alias("y"))
    assert pairs.where(lines.may_be_similar(0.75)(F.col("x"), F.col("y"))).count() == 0
