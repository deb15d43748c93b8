"""Linking replies to the messages that they quote.

Messages that answer others often repeat them behind ``>`` signs, one more for
each reply.  Quoted passages are looked up, by a hash of their normalised text,
among what earlier messages of the same thread say in their own words.  This
gives each message the one it answers, and conversations without quotes, in
reply order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast.session import cut_lineage

_QUOTED = re.compile(r"[ \t]{0,3}((?:>[ \t]?)+)(.*)", re.DOTALL)
_ATTRIBUTION = re.compile(r"(?i)\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$")


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their level (1: the message answered).

    A passage is a run of lines of one level.  An attribution ("... wrote:")
    right before a quote belongs to neither.
    """
    own: list[str] = []
    quoted: list[tuple[int, list[str]]] = []
    before = 0
    for line in (text or "").split("\n"):
        match = _QUOTED.fullmatch(line)
        level = match[1].count(">") if match else 0
        if match:
            if not before and own and _ATTRIBUTION.search(own[-1]):
                own.pop()
            if level != before:
                quoted.append((level, []))
            quoted[-1][1].append(match[2])
        else:
            own.append(line)
        before = level
    return "\n".join(own).strip(), [(level, "\n".join(lines)) for level, lines in quoted]


def passage_hashes(text: str) -> list[int]:
    """Hashes of a passage and of each of its paragraphs and lines, without regard to case and white space; the whole comes first.

    Paragraphs are still found when a mail program has wrapped their lines anew.
    """
    parts = [" ".join(part.casefold().split()) for part in (text, *re.split(r"\n[ \t\r]*\n", text), *text.split("\n"))]
    return [xxhash.xxh64_intdigest(p) - (1 << 63) for p in dict.fromkeys(parts) if p]


def _parsed(text: Column) -> Column:
    kind = pa.struct([("body", pa.string()), ("said", pa.list_(pa.int64())), ("quoted", pa.list_(pa.struct([
        ("level", pa.int32()), ("whole", pa.bool_()), ("hash", pa.int64())])))])

    def parse(value: str | None) -> dict:
        body, passages = split_quotes(value)
        return {"body": body, "said": passage_hashes(body), "quoted": [
            {"level": level, "whole": i == 0, "hash": h} for level, passage in passages
            for i, h in enumerate(passage_hashes(passage))]}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([parse(value.as_py()) for value in batch], kind)

    return F.arrow_udf(run, "body string, said array<long>, quoted array<struct<level:int,whole:boolean,hash:long>>") \
        .asNondeterministic()(text)


def link_quotations(df: DataFrame, thread_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """One row per message, without quotes, with the message that it answers.

    Returns ``thread``, ``turn``, ``role``, ``text`` (the message's own words),
    ``reply_to`` (turn of the message answered), ``root`` (turn of the first
    message of its conversation), ``depth`` (replies between the two) and
    ``position`` (from 0; each message comes after the one that it answers).

    A passage belongs to the earliest message that says it in its own words.
    The message answered is the latest earlier author of what is quoted at the
    lowest level; whole passages count before single lines.  Messages that
    quote nothing known start a conversation.  Rows equal in thread, turn, role
    and text count once; if different messages share a turn, links lead to one
    of them and they share a position.  Null threads and turns are kept and linked like values of their
    own; a null text is an empty message; other columns are left out.
    """
    thread = F.struct(F.col(thread_col).alias("id"))  # equal to itself even when the id is null
    order = F.coalesce(F.col(order_col).cast("long"), F.lit(-(1 << 62)))
    messages = df.select(thread.alias("thread"), order.alias("at"), F.col(role_col).cast("string").alias("role"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    messages = cut_lineage(messages.withColumn("parsed", _parsed(F.col("text")))
                           .select("thread", "at", "role", "parsed.*"))
    thread_key = F.xxhash64("thread", F.col("thread.id").isNull())

    authors = (messages.select(thread_key.alias("key"), "at", F.explode("said").alias("hash"))
               .groupBy("key", "hash").agg(F.min("at").alias("author")))
    quotes = messages.select(thread_key.alias("key"), "at", F.inline("quoted"))
    found = quotes.join(authors, ["key", "hash"]).where("author < at")
    answered = found.groupBy("key", "at").agg(
        F.max(F.struct((-F.col("level")).alias("level"), "whole", "author"))["author"].alias("reply_to"))

    turns = messages.select(thread_key.alias("key"), "at").distinct().join(answered, ["key", "at"], "left")
    placed = _positions(_roots(turns))
    shown = lambda c: F.when(F.col(c) > -(1 << 62), F.col(c))
    return (messages.select("thread", thread_key.alias("key"), "at", "role", "body").join(placed, ["key", "at"])
            .select(F.col("thread.id").alias("thread"), shown("at").alias("turn"), "role", F.col("body").alias("text"),
                    shown("reply_to").alias("reply_to"), shown("root").alias("root"), "depth", "position"))


def _roots(turns: DataFrame) -> DataFrame:
    """The first message that replies lead back to; each round doubles the distance looked back.

    Only messages that haven't reached their first message yet take part in a round.
    """
    start = cut_lineage(turns.select("key", "at", "reply_to", F.coalesce("reply_to", "at").alias("root"),
                                     F.col("reply_to").isNotNull().cast("long").alias("depth")))
    done, active = start.where("depth = 0"), start.where("depth > 0")
    while not active.isEmpty():
        known = done.withColumn("final", F.lit(True)).union(active.withColumn("final", F.lit(False)))
        above = known.select("key", F.col("at").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "final")
        moved = cut_lineage(active.join(above, ["key", "root"]).select(
            "key", "at", "reply_to", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "final"))
        done, active = done.union(moved.where("final").drop("final")), moved.where("not final").drop("final")
    return done


def _positions(turns: DataFrame) -> DataFrame:
    """Number the messages of each conversation in turn order.

    Rows are dealt by range, so a very long conversation spreads over many
    tasks; each part is numbered on from the parts before it.
    """
    dealt = cut_lineage(turns.repartitionByRange("key", "root", "at").withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("key", "root", "part").count()
    before = Window.partitionBy("key", "root").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("key", "root", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("key", "root", "part").orderBy("at")) - 1
    return (dealt.withColumn("inside", inside).join(starts, ["key", "root", "part"])
            .select("key", "at", "reply_to", "root", "depth", (F.col("start") + F.col("inside")).alias("position")))
