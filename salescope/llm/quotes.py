"""Rebuild conversations from messages that quote each other.

Replies often carry no reference to what they answer, only its text behind ``>`` marks. Quoted
passages are parsed by nesting level, normalised and hashed, whole and in parts, and joined to the
messages whose own words they repeat. The links order each conversation, and the quotes are dropped from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.outputs import run_folder, write_table

MARKS = r"^[ \t]*((?:>[ \t]?)+)"


def parsed_lines(text: Column) -> Column:
    """Each line's nesting level (0: the writer's own) and its words without the marks."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 1)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(line, MARKS, "").alias("line"))

    return F.transform(F.split(F.regexp_replace(text, r"\r\n?", "\n"), "\n"), parse)


def at_level(lines: Column, level: int) -> Column:
    """The lines of one nesting level, joined."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level),
                                    lambda x: x["line"]), "\n")


def fingerprint(passage: Column) -> Column:
    """Hash that ignores case, punctuation and white space; null for a passage without words."""
    plain = F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.md5(plain))


def parts(lines: Column, level: int) -> Column:
    """``(kind, hash, length)`` of what one nesting level says: each passage without other levels
    in between, and its paragraphs, lines and sentences. Sentences are found in rewrapped text too."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"])
                                    .otherwise("\f")), "\n")
    marked = F.regexp_replace(text, r"(?<=[.!?])(?=\s)|(?<=[。！？])", "\x01")
    plain = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}\n\f\x01]+", "")

    def pieces(plain: Column, kind: int, ends: str) -> Column:
        words = F.transform(F.split(plain, ends), lambda x: F.translate(x, "\n\x01", ""))
        return F.transform(F.filter(words, lambda x: x != ""), lambda x: F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(x).alias("hash"), F.length(x).alias("length")))

    # Inside the lambda the plain text is computed once for all kinds.
    return F.flatten(F.transform(F.array(plain), lambda text: F.concat(*[
        pieces(text, kind, ends) for kind, ends in enumerate(
            ("\f", "\f|\n\x01?\n", "[\f\n]", "[\f\x01]|\n\n"))])))


def link_quotes(messages: DataFrame, key: str = "message_id", text: str = "text",
                scope: str | None = None) -> DataFrame:
    """``(key, parent, root, depth, own_text)`` for every message.

    ``parent`` is the message whose own words the message quotes at the first level. If several
    messages say the same, the quote's own quote (its second level) must be what the parent
    quotes; the one with the smallest key is taken. If no message says the whole quote, its parts
    are looked up, each in the first message that says it, and the parent is the message that
    covers most of the quote, the latest on equal cover. Only messages with a smaller key are
    answered, and only within the same ``scope`` (a thread or mailing list), if one is named.
    ``root`` starts the conversation and ``depth`` counts the replies down to the message, so
    (root, depth, key) is the reading order. A null text is empty; a quote that matches nothing
    starts a conversation. Keys must be unique integers.
    """
    spark = messages.sparkSession
    lines = messages.select(
        F.col(key).cast("long").alias("id"), (F.col(scope) if scope else F.lit(0)).alias("scope"),
        parsed_lines(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("lines"))
    says = [fingerprint(at_level(F.col("lines"), level)) for level in range(3)]
    parsed = write_table(lines.select(
        "id", "scope", F.trim(at_level(F.col("lines"), 0)).alias("own_text"), says[0].alias("says"),
        says[1].alias("quotes"), says[2].alias("quotes_quote"),
        F.array_distinct(F.transform(parts(F.col("lines"), 0), lambda x: x["hash"])).alias("said_parts"),
        F.when(says[1].isNotNull(), parts(F.col("lines"), 1)).alias("quoted_parts")),
        run_folder(spark, "messages"))

    # One original for each distinct (words, quote), so a phrase that everyone uses joins once.
    none = F.lit("")
    original = parsed.where(F.col("says").isNotNull()).groupBy(
        "scope", "says", F.coalesce("quotes", none).alias("context")).agg(F.min("id").alias("parent"))
    any_context = original.groupBy("scope", "says").agg(F.min("parent").alias("first"))
    asks = parsed.select("id", "scope", F.col("quotes").alias("says"),
                         F.coalesce("quotes_quote", none).alias("context"), "quoted_parts")
    found = (asks.join(original, ["scope", "says", "context"], "left")
             .join(any_context, ["scope", "says"], "left"))
    earlier = [F.when(F.col(c) < F.col("id"), F.col(c)) for c in ("parent", "first")]
    whole = write_table(found.select("id", "scope", F.coalesce(*earlier).alias("parent"), F.when(
        F.coalesce(*earlier).isNull(), F.col("quoted_parts")).alias("open")), run_folder(spark, "quotes"))
    links = write_table(whole.join(most_quoted(whole, parsed), "id", "left").select(
        "id", F.coalesce("parent", "most").alias("parent")), run_folder(spark, "replies"))
    return (parsed.join(reply_depths(links), "id").join(links, "id")
            .select(F.col("id").alias(key), "parent", "root", "depth", "own_text"))


def most_quoted(quotes: DataFrame, parsed: DataFrame) -> DataFrame:
    """``(id, most)``: the earlier message that covers most of the parts in ``open``, measured by
    the kind of part that shows the most."""
    first = (parsed.select("id", "scope", F.explode("said_parts").alias("hash"))
             .groupBy("scope", "hash").agg(F.min("id").alias("most")))
    asked = quotes.select("id", "scope", F.inline("open"))
    cover = (asked.join(first, ["scope", "hash"]).where(F.col("most") < F.col("id"))
             .groupBy("id", "most", "kind").agg(F.sum("length").alias("length"))
             .groupBy("id", "most").agg(F.max("length").alias("length")))
    return cover.groupBy("id").agg(F.max_by("most", F.struct("length", "most")).alias("most"))


def reply_depths(links: DataFrame) -> DataFrame:
    """``(id, root, depth)`` from (id, parent). Every turn doubles the distance that is known, so
    a conversation of a thousand replies takes ten turns; messages whose first message is known
    take no part in later turns."""
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "depths")
    start = links.select("id", F.coalesce("parent", "id").alias("up"),
                         F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    write_table(start.where("depth = 0"), f"{folder}/done/turn=0")
    going, turn = write_table(start.where("depth = 1"), f"{folder}/open/0"), 0
    while not going.isEmpty():
        turn += 1
        done = spark.read.parquet(f"{folder}/done").select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
            F.lit(True).alias("known"))
        above = done.union(going.select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
            F.lit(False).alias("known")))
        step = write_table(going.join(above, "up").select(
            "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "known"),
            f"{folder}/step/{turn}")
        write_table(step.where("known").drop("known"), f"{folder}/done/turn={turn}")
        going = write_table(step.where(~F.col("known")).drop("known"), f"{folder}/open/{turn}")
    return spark.read.parquet(f"{folder}/done").select("id", F.col("up").alias("root"), "depth")
