"""Conversations from quoting: which message answers which, without the quoted text.

A reply quotes passages of the message it answers behind ``>`` marks, and what that one quoted behind more of them.
Normalised passages are hashed, so a quoted passage joins the message that wrote it, however it was wrapped or spaced.
Many messages may have written a common passage; the last one before the reply is meant. A message answers the one
whose passages it quotes at the lowest level, and chains of answers make conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import settled

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
_INTRODUCTION = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\b.*:\s*$", re.IGNORECASE)
#: Messages in a stretch of time that one task searches for the writers of a common passage.
SLICE_MESSAGES = 50_000
PARSED = "own_passages array<long>, quoted array<struct<level:int,passage:long>>, parts array<string>, belongs array<long>"
#: Stands in ``belongs`` for a part that is no quotation.
OWN = 0


@dataclass
class Message:
    """Hashes of a message's own passages, level and hash of each quoted one, and its text in parts.

    ``belongs`` names the quoted passage that each part goes with, or :data:`OWN`.
    """

    own_passages: list[int]
    quoted: list[tuple[int, int]]
    parts: list[str]
    belongs: list[int]


def parse(text: str | None) -> Message:
    """Split a message into passages: runs of lines of one quote level without an empty line.

    A line that introduces a quotation ("... wrote:") is no passage; it goes with the quotation, as quoted empty lines do.
    """
    raw = (text or "").split("\n")
    lines = []
    for line in raw:
        marks = _QUOTE.match(line)
        lines.append((marks[1].count(">"), line[marks.end():]) if marks else (0, line))
    kept = [i for i, (level, line) in enumerate(lines)
            if level or not _INTRODUCTION.search(line) or not next((x for x, t in lines[i + 1 :] if t.strip()), 0)]
    passages: list[tuple[int, list[int]]] = []
    level_before, empty = -1, True
    for i in kept:
        level, line = lines[i]
        if line.strip():
            if level_before != level or empty:
                passages.append((level, []))
            passages[-1][1].append(i)
        level_before, empty = level, not line.strip()
    hashed = [(level, _hash(" ".join(lines[i][1] for i in at))) for level, at in passages]
    quotation = {i: h for (level, at), (_, h) in zip(passages, hashed, strict=True) if level for i in at}
    own = {i for i in kept if not lines[i][0]}
    belongs, next_quotation = [OWN] * len(lines), quotation[max(quotation)] if quotation else OWN
    for i in reversed(range(len(lines))):
        if i not in own:
            belongs[i] = next_quotation = quotation.get(i, next_quotation)
    parts = [(b, "\n".join(line for _, line in group)) for b, group in groupby(zip(belongs, raw, strict=True), key=itemgetter(0))]
    return Message([h for level, h in hashed if not level], [(level, h) for level, h in hashed if level],
                   [part for _, part in parts], [b for b, _ in parts])


def _hash(passage: str) -> int:
    """A signed 64-bit hash of a passage in lower case, with single spaces."""
    number = xxhash.xxh64_intdigest(" ".join(passage.lower().split()).encode("utf-8", "replace"))
    return number - (1 << 64) if number >> 63 else number


def _parsed(text: Column) -> Column:
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [parse(t) for t in batch]
            yield pd.DataFrame({
                "own_passages": [r.own_passages for r in rows],
                "quoted": [[{"level": level, "passage": h} for level, h in r.quoted] for r in rows],
                "parts": [r.parts for r in rows], "belongs": [r.belongs for r in rows]})

    return F.pandas_udf(compute, PARSED)(text)


def _without(*columns: str) -> Column:
    """The text left of ``parts``, which belong to passages, when those of ``linked`` quotations go."""
    def compute(parts: pd.Series, belongs: pd.Series, linked: pd.Series) -> pd.Series:
        out = []
        for texts, passages, gone in zip(parts, belongs, linked, strict=True):
            gone = frozenset(() if gone is None else gone)
            left = "\n".join(text for text, passage in zip(texts, passages, strict=True) if passage not in gone)
            out.append(re.sub(r"\n{3,}", "\n\n", left).strip())
        return pd.Series(out, dtype=object)

    return F.pandas_udf(compute, "string")(*columns)


def _sources(known: DataFrame) -> DataFrame:
    """``message_id``, ``level``, ``passage`` and ``writer`` of each quoted passage that an earlier message wrote.

    ``writer`` is ``sent`` and ``message_id`` of the last one before. Messages are cut into slices of time, so that no
    passage, however common, is searched in one task: the writer is found in the message's own slice or else carried
    over from the slices before, of which each passage has one row.
    """
    slices = 1 + known.count() // SLICE_MESSAGES
    placed = settled(known.select(F.struct("sent", "message_id").alias("at"), "own_passages", "quoted")
                     .repartitionByRange(slices, "at").withColumn("slice", F.spark_partition_id()))
    nobody = F.lit(None).cast("struct<sent:long,message_id:long>")
    wrote = placed.select("slice", "at", F.lit(None).cast("int").alias("level"), F.explode("own_passages").alias("passage"),
                          F.col("at").alias("writer"))
    asks = placed.select("slice", "at", F.explode("quoted").alias("q")).select("slice", "at", "q.*", nobody.alias("writer"))
    events = wrote.distinct().unionByName(asks.distinct())
    # A message comes after its own questions, so it never answers itself.
    so_far = Window.partitionBy("passage", "slice").orderBy("at", F.col("level").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = events.withColumn("near", F.max("writer").over(so_far)).where("level IS NOT NULL")
    before = Window.partitionBy("passage").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("passage", "slice").agg(F.max("writer").alias("last"))
               .select("passage", "slice", F.max("last").over(before).alias("carried")))
    return (near.join(carried, ["passage", "slice"])
            .select(F.col("at.message_id").alias("message_id"), "level", "passage", F.coalesce("near", "carried").alias("writer"))
            .where("writer IS NOT NULL"))


def conversations(messages: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id``, ``conversation_id``, ``depth`` and ``text`` of every message.

    ``messages`` has ``message_id`` and ``sent`` (longs) and ``text``. ``conversation_id`` is the id of the first
    message of the chain and ``depth`` the number of answers from there, so ordering by both puts answers below what
    they answer, and a row stays small however long its conversation is.
    ``text`` is free of quotations; marked lines that no earlier message wrote, such as code, stay. A quoted passage belongs to the last earlier message that wrote it. Only earlier
    messages are answered, so there are no circles. Messages that quote nothing known start a conversation; so do messages without
    ``sent``, and those without an id have a null one. Repeated rows stay repeated.
    """
    parsed = settled(messages.select("message_id", "sent", _parsed(F.col("text")).alias("p")).select("message_id", "sent", "p.*"))
    known = parsed.where("message_id IS NOT NULL AND sent IS NOT NULL")
    links = (
        _sources(known)
        .groupBy("message_id", "writer").agg(F.min("level").alias("level"), F.count("*").alias("n"), F.collect_set("passage").alias("linked"))
        .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "n", "writer")).alias("best"),
                                   F.flatten(F.collect_list("linked")).alias("linked"))  # no more than the message quotes
        .select("message_id", F.col("best.writer.message_id").alias("parent_id"), "linked")
    )
    links = settled(links)
    # Chains of answers: each round joins a chain to the one above it, which doubles its length. Whole ones rest.
    chains = links.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.lit(False).alias("whole"))
    while True:
        upper = chains.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"),
                              F.col("whole").alias("ends"))
        grown = settled(chains.where("NOT whole").join(upper, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("whole")))
        chains = chains.where("whole").unionByName(grown)
        if grown.where("NOT whole").isEmpty():
            break
    return (
        parsed.join(links, "message_id", "left").join(chains, "message_id", "left")
        .select("message_id", "parent_id", F.coalesce("top", "message_id").alias("conversation_id"),
                F.coalesce("depth", F.lit(0)).alias("depth"), _without("parts", "belongs", "linked").alias("text"))
    )
