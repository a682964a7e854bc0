"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are normalised (case, digits, punctuation and spacing do not count) and
equal ones become one line; short lines must be equal as they are.  Longer lines that have a run of three words in common
meet, and are linked if their word edit similarity is high enough.  Of every
connected group only the first occurrence stays.  The work is done by
DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.common import connected_components, leader_pairs, let, pairs_across, shared_buckets, small, staged

#: Lines with fewer words are compared as they are, without regard to similarity.
LEAST_WORDS = 5
#: Characters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word
#: when lines are compared, and as half a word of a line's length.
UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}])"
#: White space that does not count at the ends of a line.
BLANKS = " \t\r\f\u000b\u00a0\u3000\ufeff"
#: Signs that do not count, apart from line ends.
SIGNS = "\t\r.,;:!?\"'`()[]{}<>|/\\_-#$%&*+=@^~\u00a0\u00a1\u00ab\u00bb\u00bf\u2013\u2014\u2018\u2019\u201c\u201d\u201e\u2026"
#: Runs of words by which a line meets others; lines of up to RUNS + 2 words give all.
RUNS = 12
#: Lines of up to so many words also meet by their ends.
FEW_WORDS = 8
#: Sets of 64 bits, a power of two, that sum up the words of a line.  Fewer would be full after a hundred words and rule out little.
BIT_SETS = 8


def normalised(text: Column) -> Column:
    """``text`` in lower case, digits as 0 and signs as spaces."""
    return F.translate(F.lower(text), SIGNS + "123456789", " " * len(SIGNS) + "0" * 9)


def words_of(plain: Column) -> Column:
    return F.array_remove(F.split(plain, " "), "")


def numbered_lines(docs: DataFrame) -> DataFrame:
    """One row per line of ``docs(doc, text)`` that is not blank: its number and
    a hash of its words, and its normalised text if it has ``LEAST_WORDS``.
    Shorter lines are hashed as they are: a digit or sign may be all they say."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("line", F.btrim("line", F.lit(BLANKS)))
    plain = normalised(F.col("line"))
    # Such characters take three bytes or more.
    spaced = F.when(F.octet_length("line") >= F.length("line") + 2, F.regexp_replace(plain, UNSPACED, " $1 ")).otherwise(plain)

    def row(spaced: Column) -> Column:
        unspaced = (F.length(spaced) - F.length("line")) / 2
        return let(
            words_of(spaced),
            lambda words: F.when(F.size(words) - unspaced / 2 >= LEAST_WORDS, F.struct(spaced.alias("plain"), F.xxhash64(words).alias("id"))),
        )

    rows = lines.where("line <> ''").withColumn("long", let(spaced, row))
    return rows.select("doc", "line_no", F.col("long.plain").alias("plain"), F.coalesce("long.id", F.xxhash64("line")).alias("id"))


def runs_of(plain: Column) -> Column:
    """Numbers of the runs of three words in ``plain`` by which lines meet.

    At a similarity of 0.75 an edit touches at most every fourth word, so two
    lines always have three neighbouring words in common, or else, up to
    ``FEW_WORDS``, their first two and last two.  A line with more than
    ``RUNS`` runs gives those with most letters, which other lines have least.
    """

    def numbers(words: Column) -> Column:
        def number(word: Column, i: Column) -> Column:
            before = F.get(words, i), F.get(words, i + 1)
            letters = F.least(F.octet_length(before[0]) + F.octet_length(before[1]) + F.octet_length(word), F.lit(63))
            return F.shiftleft((F.lit(63) - letters).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*before, word), 7))

        runs = F.slice(F.sort_array(F.array_distinct(F.transform(F.slice(words, 3, F.size(words)), number))), 1, RUNS)
        ends = F.xxhash64(F.lit("ends"), F.slice(words, 1, 2), F.slice(words, -2, 2))
        return F.when(F.size(words) <= FEW_WORDS, F.concat(runs, F.array(ends))).otherwise(runs)

    return let(words_of(plain), numbers)


def word_bits(plain: Column) -> Column:
    """The number of words in ``plain`` and, in ``BIT_SETS`` sets of 64 bits,
    a bit for each of them by its hash."""

    def bits(hashes: Column, part: int) -> Column:
        mine = F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(BIT_SETS - 1)) == part)
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(mine, F.lit(0).cast("long"), lambda total, h: total.bitwiseOR(bit(h)))

    hashes = F.transform(words_of(plain), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.struct(F.size(h).alias("words"), *[bits(h, i).alias(f"bits{i}") for i in range(BIT_SETS)]))


def may_be_similar(least: float) -> Callable[[Column, Column], Column]:
    """Whether two lines can be similar, by their ``word_bits``.  A word that
    the other line lacks takes an edit, and so does every bit that it lacks:
    no similar pair is lost."""

    def check(a: Column, b: Column) -> Column:
        allowed = F.greatest(a.words, b.words) * (1 - least) + 1e-9
        lacking = [sum(F.bit_count(x[f"bits{i}"].bitwiseAND(F.bitwise_not(y[f"bits{i}"]))) for i in range(BIT_SETS)) for x, y in ((a, b), (b, a))]
        return (F.abs(a.words - b.words) <= allowed) & (lacking[0] <= allowed) & (lacking[1] <= allowed)

    return check


def word_signs(plain: Column) -> Column:
    """A sign per word, so that an edit distance counts whole words.  Signs are
    the UTF-16 characters below the surrogates: too many for unlike words to
    share one by chance."""
    codes = F.transform(words_of(plain), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0xD7FF)) + 1), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def similar(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The ``pairs(a, b)`` of lines whose word edit similarity is at least
    ``least``, by their ``words(id, seen, signs)``."""
    a, b = (words.select(F.col("id").alias(x), F.col("seen").alias(f"{x}_seen"), F.col("signs").alias(f"{x}_signs")) for x in "ab")
    allowed = F.floor(F.greatest("a_seen.words", "b_seen.words") * (1 - least) + 1e-9).cast("int")
    near = pairs.join(a, "a").join(b, "b").where(may_be_similar(least)(F.col("a_seen"), F.col("b_seen"))).withColumn("allowed", allowed)
    # Beyond what is allowed, the distance is -1.
    return near.where("levenshtein(a_signs, b_signs, allowed) >= 0").select("a", "b")


def repeated_lines(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """``(doc, line_no)`` of every line of ``docs(doc, text)`` that is not the
    first of its group, by ``doc`` and number."""
    lines = staged(numbered_lines(docs), "lines")
    first = F.min(F.struct("doc", "line_no")).alias("first")
    distinct = staged(lines.groupBy("id").agg(first, F.count("*").alias("rows")), "line-firsts")
    long = lines.where("plain is not null")
    runs = long.select("id", runs_of(F.col("plain")).alias("runs"))
    runs = staged(runs.groupBy("id").agg(F.first("runs").alias("runs")), "line-runs")
    shared = shared_buckets(runs.select(F.explode("runs").alias("bucket"), "id"))
    # Most lines meet no other, so only the words of the rest are looked at.
    meeting = small(staged(shared.select("id").distinct(), "meeting-lines"))
    words = long.select("id", "plain").join(meeting, "id").select("id", F.struct(word_bits(F.col("plain")).alias("seen"), word_signs(F.col("plain")).alias("signs")).alias("line"))
    words = staged(words.groupBy("id").agg(F.first("line").alias("line")).select("id", "line.*"), "line-words")
    links = staged(similar(leader_pairs(shared), words, least), "line-links")
    across = staged(pairs_across(shared, connected_components(links), words, may_be_similar(least)), "line-pairs")
    links = links.union(similar(across, words, least))
    groups = staged(connected_components(links), "line-groups")

    grouped = distinct.join(small(groups), "id").select("id", "first", "component")
    near = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("kept")), "component").select("id", "kept")
    exact = distinct.where("rows > 1").join(small(groups), "id", "left_anti").select("id", F.col("first").alias("kept"))
    kept = small(staged(near.union(exact), "lines-kept"))
    return lines.select("id", "doc", "line_no").join(kept, "id").where(F.struct("doc", "line_no") != F.col("kept")).select("doc", "line_no")


def drop_repeated_lines(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``.

    Needs ``doc_id`` and ``text``; adds ``lines`` and ``lines_removed``.  The
    occurrence that stays is the one in the document with the smallest id
    (then text hash), and there the first.  Lines of fewer than five words
    go only if they repeat exactly.  Blank lines stay, and so do all rows: a
    text may become empty, and a null text stays null with no lines.  Rows that repeat an id and a text are one document
    and are treated alike.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("turn"))
    removed = repeated_lines(docs.where("text is not null").select(key.alias("doc"), "text"), least)
    removed = removed.groupBy("doc").agg(F.collect_set("line_no").alias("_removed"))
    removed = small(staged(removed, "lines-removed"))
    lines = F.split("text", "\n")
    none = F.array().cast("array<int>")
    removed = removed.select(F.col("doc.doc_id").alias("_id"), F.col("doc.turn").alias("_turn"), "_removed")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_turn"))
    return (
        docs.drop("lines", "lines_removed")
        .join(removed, same, "left")
        .withColumn("lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
        .withColumn("lines_removed", F.size(F.coalesce("_removed", none)))
        .withColumn(
            "text",
            F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
                F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(F.col("_removed"), i)), "\n")
            ),
        )
        .drop("_id", "_turn", "_removed")
    )
