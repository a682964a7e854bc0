"""Conversations from messages that quote each other.

Mail and forum replies repeat what they answer, marked by ``>`` signs.  The
quoted lines are hashed and joined to the messages that wrote them, which gives every message its parent; following parents gives the threads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyloom.llm.common import small, staged

#: The marks of a quoted line, with the spaces between them.
MARKS = r"^(?:[ \t]*>)+ ?"
#: A line that introduces a quotation, such as "On Monday, Ann wrote:".
INTRODUCTION = r"^.{0,200}\b(?:wrote|writes|schrieb|écrit|escribió) ?:$"


def quote_levels(text: Column) -> Column:
    """The lines of ``text`` as ``(level, line)``; level 0 is unquoted."""
    marks = lambda line: F.regexp_extract(line, MARKS, 0)
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r\n|\n|\r"),
        lambda line: F.struct(
            F.length(F.regexp_replace(marks(line), r"[^>]", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("line"),
        ),
    )


def at_level(lines: Column, level: int) -> Column:
    return F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"])


def passage_hashes(lines: Column) -> Column:
    """Hashes of lines without regard to case and white space; no blanks."""
    plain = F.transform(lines, lambda x: F.trim(F.regexp_replace(F.lower(x), r"\s+", " ")))
    return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.xxhash64(x))


def best_writers(levels: DataFrame, replies: DataFrame) -> DataFrame:
    """``(message_id, parent_id)``: for each of ``replies`` the earlier message
    of ``levels`` that has most of the lines it quotes, the first of several.

    A message has a line quoted at level 1 if it wrote it, and one at level 2
    if it quotes it; it must have written one at least.  Messages are looked
    up by the rarest lines of a quotation first, and by more of them only
    while a message without these could have as many lines.
    """
    own, quoted, deeper = (F.col("_levels")[k] for k in range(3))

    def having(written: Column, quotes: Column) -> Column:
        tagged = lambda lines, deep: F.transform(lines, lambda x: F.struct(x.alias("line"), F.lit(deep).alias("deep")))
        return F.array_sort(F.array_distinct(F.concat(tagged(written, False), tagged(quotes, True))))

    replies = staged(replies.select("message_id", "at", having(quoted, deeper).alias("keys")).withColumn("quote", F.xxhash64("keys")), "threads-quotes")
    lines = replies.groupBy("quote").agg(F.min("at").alias("since"), F.first("keys").alias("keys")).select("quote", "since", F.explode("keys").alias("key"))
    lines = staged(lines, "threads-quoted-lines")
    # Messages with the same lines count as one, the first of them.
    has = levels.where(F.size(own) > 0).select("at", having(own, quoted).alias("keys"))
    has = has.select("at", F.xxhash64("keys").alias("writer"), F.explode("keys").alias("key"))
    has = has.join(small(staged(lines.select("key").distinct(), "threads-keys")), "key", "left_semi")
    has = staged(has.groupBy("key", "writer").agg(F.min("at").alias("first")), "threads-writers")
    uses = has.groupBy("key").agg(F.count("*").alias("writers"), F.min(F.struct("first", "writer")).alias("oldest"))
    of_quote = Window.partitionBy("quote")
    ranked = lines.join(uses, "key").select(
        "quote", "since", "key", "oldest.writer", F.row_number().over(of_quote.orderBy("writers", "key")).alias("rank"), F.count("*").over(of_quote).alias("known")
    )
    ranked = staged(ranked, "threads-ranked")

    # Of the messages with a single line of a quotation, its first writer is enough.
    pairs, open_lines, low, high, best = ranked.where("not key.deep").select("quote", "writer"), ranked, 0, 1, None
    while True:
        looked_up = open_lines.where((F.col("rank") > low) & (F.col("rank") <= high) & (F.col("rank") < F.col("known")))
        pairs = pairs.union(looked_up.select("quote", "key").join(has, "key").select("quote", "writer")).distinct()
        counted = (
            pairs.join(ranked.select("quote", "since", "known", "key"), "quote")
            .join(has, ["key", "writer"])
            .groupBy("quote", "since", "known", "writer")
            .agg(F.count("*").alias("lines"), F.min("first").alias("first"), F.min("key.deep").alias("deep"))
            .where("not deep")
            .groupBy("quote", "since", "known", "lines")
            .agg(F.min("first").alias("first"))
        )
        counted = staged(counted, "threads-counted")
        best = counted if best is None else best.union(counted)
        settled = best.where((F.col("first") < F.col("since")) & (F.col("lines") > F.col("known") - high)).select("quote").distinct()
        open_lines = staged(open_lines.where(F.col("known") > high + 1).join(settled, "quote", "left_anti"), "threads-open")
        if open_lines.isEmpty():
            break
        pairs, low, high = ranked.where("false").select("quote", "writer"), high, 2 * high
    return (
        replies.select("message_id", "at", "quote")
        .join(best.select("quote", "lines", "first"), "quote")
        .where("first < at")
        .groupBy("message_id")
        .agg(F.min(F.struct((-F.col("lines")).alias("fewest"), "first")).alias("top"))
        .select("message_id", F.col("top.first.message_id").alias("parent_id"))
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """``messages(message_id, sent, text)`` with their threads.

    Adds ``own_text`` (without quotes and their introductions), ``parent_id``,
    ``thread_id`` (the message a thread starts from) and ``position`` in it,
    from 0.  The parent is the earliest message whose own lines, and the lines
    it quotes itself, are those that the reply quotes at levels 1 and 2; if
    there is none, the one that has most of these lines, the earliest of several.  A message that quotes nothing known, or
    a null text, starts a thread.  Only earlier messages are parents (by
    ``sent``, then id), so there are no circles.  ``message_id`` should be unique; rows
    that share one get the links of the first.
    """
    added = ["own_text", "parent_id", "thread_id", "position"]
    lines = quote_levels(F.col("text"))
    introduced = F.filter(
        F.transform(lines, lambda x, i: F.struct(x["level"].alias("level"), x["line"].alias("line"), F.get(lines, i + 1)["level"].alias("next"))),
        lambda x: ~((x["level"] == 0) & (F.coalesce(x["next"], F.lit(0)) > 0) & x["line"].rlike(INTRODUCTION)),
    )
    own = at_level(F.col("_lines"), 0)
    parsed = (
        messages.drop(*added)
        .withColumn("_lines", introduced)
        .withColumn("own_text", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
        .withColumn("_levels", F.array(*[passage_hashes(at_level(F.col("_lines"), k)) for k in range(3)]))
        .drop("_lines")
    )
    parsed = staged(parsed, "threads-parsed")
    when = F.struct(F.col("sent"), F.col("message_id"))
    levels = parsed.select("message_id", when.alias("at"), "_levels").dropDuplicates(["message_id"])
    own_lines, quoted, deeper = (F.col("_levels")[k] for k in range(3))

    # Messages with the same lines and quotations can't be told apart: the first stands for all.
    by_context = levels.where(F.size(own_lines) > 0).groupBy(F.xxhash64(own_lines, quoted).alias("key")).agg(F.min("at").alias("first"))
    whole = (
        levels.where(F.size(quoted) > 0)
        .select("message_id", "at", F.xxhash64(quoted, deeper).alias("key"))
        .join(by_context, "key")
        .where("first < at")
        .select("message_id", F.col("first.message_id").alias("whole_id"))
    )
    whole = staged(whole, "threads-whole")
    votes = best_writers(levels, levels.where(F.size(quoted) > 0).join(whole, "message_id", "left_anti")).withColumnRenamed("parent_id", "whole_id")
    parents = staged(whole.union(votes).withColumnRenamed("whole_id", "parent_id"), "threads-parents")

    # Every round doubles how far up a message's link reaches.
    up = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).cast("long").alias("position"))
    while True:
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("above"), F.col("position").alias("more"))
        up = staged(
            up.join(above, "top", "left").select(
                "message_id",
                F.coalesce("above", "top").alias("top"),
                (F.col("position") + F.coalesce("more", F.lit(0))).alias("position"),
                F.col("above").isNotNull().alias("moved"),
            ),
            "threads-tops",
        )
        if up.where("moved").isEmpty():
            break
        up = up.drop("moved")
    links = parents.join(up.drop("moved"), "message_id")
    return (
        parsed.drop("_levels")
        .join(links, "message_id", "left")
        .withColumn("thread_id", F.coalesce("top", "message_id"))
        .withColumn("position", F.coalesce("position", F.lit(0)))
        .select(*[c for c in messages.columns if c not in added], *added)
    )
