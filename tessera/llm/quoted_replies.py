"""Builds conversations from messages that quote each other.

Passages are parsed by quote level, normalised and hashed, whole and by paragraph and line, and quotes are joined to the
messages that wrote them. Links to the quoted messages make reply trees, and each message keeps only its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_QUOTE = r"^((?:> ?)*)"


def passages(text: Column) -> Column:
    """Runs of lines with the same quote level, as (``level``, ``text``), in order. Level 0 is the writer's own."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _QUOTE, 1), " ", "")).alias("level"),
        F.regexp_replace(x, _QUOTE, "").alias("text"),
    ))

    def runs(own: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(own)), lambda i: (i == 1) | (F.get(own, i - 1)["level"] != F.get(own, i - 2)["level"]))
        return F.transform(F.arrays_zip(starts.alias("at"), F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(own) + 1)).alias("to")), lambda r: F.struct(
            F.get(own, r["at"] - 1)["level"].alias("level"),
            F.array_join(F.transform(F.slice(own, r["at"], r["to"] - r["at"]), lambda x: x["text"]), "\n").alias("text"),
        ))

    return F.flatten(F.transform(F.array(lines), runs))


def passage_hash(text: Column) -> Column:
    """Hash of a passage without regard to case and white space; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def quotable(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``units``: everything in a message that a reply may quote, as (``level``, ``hash``).

    Units are passages, their paragraphs and lines, and pairs of successive lines, which tell what a line answers. A
    pair has the lower level of its two lines.
    """
    def hashed(split):
        return F.filter(F.flatten(F.transform("parts", lambda p: F.transform(split(p["text"]), lambda x: F.struct(
            p["level"].alias("level"), passage_hash(x).alias("hash"))))), lambda u: u["hash"].isNotNull())

    cut = messages.select("message_id", hashed(lambda x: F.split(x, "\n")).alias("lines"),
                          hashed(lambda x: F.array_append(F.split(x, r"\n\s*\n"), x)).alias("blocks"))
    pairs = F.zip_with(F.slice("lines", 1, F.greatest(F.size("lines") - 1, F.lit(0))), F.slice("lines", 2, F.size("lines")), lambda a, b: F.struct(
        F.least(a["level"], b["level"]).alias("level"), F.xxhash64(a["hash"], b["hash"], b["level"] - a["level"]).alias("hash")))
    return cut.select("message_id", F.concat("lines", "blocks", pairs).alias("units"))


def nearest_writers(units: DataFrame) -> DataFrame:
    """``message_id``, ``level`` and ``writer``: for all quoted units the last message before that wrote the same.

    ``units`` has ``message_id``, ``level`` and ``hash``. Rows are sorted by hash and message, so a unit that very many
    messages share is cut into ranges of messages, and each range takes over the last writer of those before it.
    """
    placed = cut_lineage(units.repartitionByRange("hash", "message_id").withColumn("range", F.spark_partition_id()))
    wrote = F.max(F.when(F.col("level") == 0, F.col("message_id")))
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("hash", "range").agg(wrote.alias("last")).select("hash", "range", F.max("last").over(before).alias("earlier"))
    within = Window.partitionBy("hash", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("near", wrote.over(within)).filter("level > 0").join(ranges.filter("earlier is not null"), ["hash", "range"], "left")
    return found.select("message_id", "level", F.coalesce("near", "earlier").alias("writer")).filter("writer is not null").distinct()


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of all replies, from the columns ``message_id`` and ``parts``.

    Every quoted unit proposes the last message before the reply that wrote it. The parent is one at the lowest quote
    level that is found: that which holds most of what the reply quotes, its own quotes included, then the latest. It
    always comes before the reply, so links make no circle.
    """
    known = cut_lineage(quotable(messages))
    writers = nearest_writers(known.select("message_id", F.inline("units")))
    theirs = known.select(F.col("message_id").alias("writer"), F.transform("units", lambda u: F.xxhash64(u["level"], u["hash"])).alias("theirs"))
    quoted = F.transform(F.filter("units", lambda u: u["level"] >= F.col("level")), lambda u: F.xxhash64(u["level"] - F.col("level"), u["hash"]))
    held = writers.join(known, "message_id").withColumn("quoted", quoted).drop("units").join(theirs, "writer").select(
        "message_id", "level", "writer", F.size(F.array_intersect("quoted", "theirs")).alias("held"))
    return held.groupBy("message_id").agg(F.max_by("writer", F.struct(-F.col("level"), "held", "writer")).alias("parent_id"))


def reply_depths(links: DataFrame) -> DataFrame:
    """``message_id``, ``root_id`` and ``depth`` of all replies.

    Each round doubles the reach of every link, and messages that have met their conversation's first one drop out.
    """
    reach = cut_lineage(links.select("message_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth")))
    open_, done = reach, reach.limit(0)
    while True:
        further = reach.select(F.col("message_id").alias("root_id"), F.col("root_id").alias("_up"), F.col("depth").alias("_more"))
        joined = cut_lineage(open_.join(further, "root_id", "left"))
        done = done.unionByName(joined.filter("_up is null").select("message_id", "root_id", "depth"))
        open_ = joined.filter("_up is not null").select("message_id", F.col("_up").alias("root_id"), (F.col("depth") + F.col("_more")).alias("depth"))
        if open_.isEmpty():
            return done
        reach = done.unionByName(open_)


def build_conversations(messages: DataFrame, key: str = "message_id", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message: its conversation, place in it and own words.

    Returns ``conversation_id`` (the first message's key), ``turn`` (replies between them), ``message_id``,
    ``parent_id`` (NULL for a first message), ``role``, ``text`` without quotes and ``formatted``, the turn with its
    role as a heading. Sorted by ``turn`` and ``message_id``, every reply follows what it answers. Keys are whole
    numbers that grow with time; rows with a NULL key are left out, and of rows with equal keys one stays. A NULL
    text is empty, a NULL role ``user``.
    """
    rows = messages.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("bigint").alias("message_id")).agg(
        F.min(F.struct(F.coalesce(role, F.lit("user")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))).alias("m"))
    parsed = cut_lineage(rows.select("message_id", "m.role", passages(F.col("m.text")).alias("parts")))
    links = cut_lineage(reply_links(parsed))
    own = F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["text"]), "\n")
    own = F.regexp_replace(own, r"^\s+|\s+$", "")
    placed = parsed.select("message_id", "role", own.alias("text")).join(links, "message_id", "left").join(reply_depths(links), "message_id", "left")
    return placed.select(
        F.coalesce("root_id", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("turn"),
        "message_id", "parent_id", "role", "text", F.format_string("<|%s|>\n%s", "role", "text").alias("formatted"),
    )
