"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quoted, one level per mark. A reply's passages at levels
one and two are the own text of the message that it answers and what that one quoted
itself, so the pair of them tells apart messages that repeat a text. Replies that leave
out the second level are linked by the first, and those that quote in part by lines.
Texts are compared by hashes without marks, case and spacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.texts import saved
from dockflow.session import RoundStore

#: Shorter lines, such as greetings, link nothing on their own.
LEAST_CHARS = 12
_MARKS = r"^(\\s*>)+\\s?"
_INTRODUCES = r"(?i)^\\s*(on|am|le|el)\\b.{0,200}\\b(wrote|schrieb|écrit|escribió)\\s*:\\s*$"


def quote_levels(messages: DataFrame) -> DataFrame:
    """``messages`` with ``lines``: each line's quote ``level``, its text and its hash.

    Marks may be spaced (``> > text``). A line that introduces a quotation is left out.
    The hash is null for lines with fewer than ``LEAST_CHARS`` characters.
    """
    lines = F.expr(rf"""
        transform(filter(split(coalesce(text, ''), '\\r?\\n'), l -> NOT l RLIKE '{_INTRODUCES}'), l -> named_struct(
            'level', length(regexp_replace(regexp_extract(l, '{_MARKS}', 0), '[^>]', '')),
            'line', regexp_replace(l, '{_MARKS}', '')))""")
    plain = "lower(trim(regexp_replace(l.line, '\\\\s+', ' ')))"
    return messages.withColumn("lines", lines).withColumn("lines", F.expr(f"""
        transform(lines, l -> named_struct('level', l.level, 'line', l.line,
            'hash', CASE WHEN length({plain}) >= {LEAST_CHARS} THEN xxhash64({plain}) END))"""))


def _passages(parsed: DataFrame) -> DataFrame:
    """``(message_id, key, own, rank)``: what each message wrote and what it quotes.

    ``rank`` is 2 for pairs of passages, 1 for passages and 0 for lines.
    """
    level = lambda n: F.expr(
        f"lower(trim(regexp_replace(array_join(transform(filter(lines, l -> l.level = {n}), l -> l.line), ' '), '\\\\s+', ' ')))")
    texts = parsed.where("message_id IS NOT NULL").select("message_id", "lines", *(level(n).alias(f"t{n}") for n in range(3)))
    found = F.expr(f"""
        concat(flatten(transform(array(struct(true AS own, t0 AS text, t1 AS above), struct(false AS own, t1 AS text, t2 AS above)),
            t -> IF(t.text <> '', array(struct(xxhash64(t.text, t.above, 2) AS key, t.own AS own, 2 AS rank),
                                struct(xxhash64(t.text, 1) AS key, t.own AS own, 1 AS rank)), array()))),
            transform(filter(lines, l -> l.level < 2 AND l.hash IS NOT NULL),
                l -> struct(l.hash AS key, l.level = 0 AS own, 0 AS rank)))""")
    return texts.select("message_id", F.explode(found).alias("f")).select("message_id", "f.*")


def reply_links(parsed: DataFrame) -> DataFrame:
    """``(message_id, reply_to)``: the earlier message that each message quotes best.

    Ids give the order of writing. A pair of passages counts before a passage, and that
    before any number of lines. Of messages that wrote the same, the latest before the
    reply counts. Passages count whatever their length.
    """
    # Ranges of key and message split a text that many messages wrote over several tasks.
    rows = saved(_passages(parsed).repartitionByRange("key", "message_id").withColumn("part", F.spark_partition_id()), "quotations")
    writer = F.when(F.col("own"), F.col("message_id"))
    before = Window.partitionBy("key", "part").orderBy("message_id", "own").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("origin", F.last(writer, ignorenulls=True).over(before)).where("NOT own")
    # The last key of a range may go on in the next ones, which then lack its last writer.
    handed = rows.groupBy("part").agg(F.max(F.struct("key", writer.alias("before"))).alias("h")).select("h.*").where("before IS NOT NULL")
    late = (found.where("origin IS NULL").join(F.broadcast(handed), "key").where("before < message_id")
            .groupBy("message_id", "key", "rank").agg(F.max("before").alias("origin")))
    votes = (found.where("origin IS NOT NULL").select("message_id", "origin", "rank")
             .union(late.select("message_id", "origin", "rank"))
             .groupBy("message_id", "origin").agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("votes")))
    return votes.groupBy("message_id").agg(F.max_by("origin", F.struct("rank", "votes", "origin")).alias("reply_to"))


def threads(messages: DataFrame) -> DataFrame:
    """``(message_id, reply_to, conversation_id, depth, text)``, one row per message.

    ``text`` has the message's own lines. ``conversation_id`` is the message that the
    chain of replies goes back to, and ``depth`` the number of replies from there, so
    ordering by ``conversation_id, depth, message_id`` puts each message after the one
    it answers. Messages without links, text or id start their own conversation; rows
    that repeat an id share its links.
    """
    parsed = quote_levels(messages.select("message_id", "text"))
    links = saved(reply_links(parsed), "replies")
    store = RoundStore(messages.sparkSession, "threads")
    # Every round doubles the distance that a message has looked back.
    above = store.save(links.select(
        "message_id", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("moved")))
    while not above.where("moved").isEmpty():
        higher = above.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        # Messages that have reached their first one stay as they are.
        step = above.where("moved").join(higher, "up", "left").select(
            "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"))
        above = store.save(step.union(above.where("NOT moved")))
    above = above.drop("moved")
    own = F.expr("trim(array_join(transform(filter(lines, l -> l.level = 0), l -> l.line), '\n'))")
    return (parsed.select("message_id", own.alias("text"))
            .join(links, "message_id", "left").join(above, "message_id", "left")
            .select("message_id", "reply_to", F.coalesce("up", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "text"))
