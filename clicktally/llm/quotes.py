"""Rebuild conversations from messages that quote one another.

Quoted lines start with one ``>`` for each level.  The passages of a message at
each level are normalised and hashed, and looked up among the hashed texts of
earlier messages.  Following these links gives each message its conversation and its
place in it, with the quotes taken out.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.batches import ranked, store, text_function

LINE_BREAK = re.compile(r"\r\n|\r|\n")
QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
PARSED = ("struct<own: string, written: array<bigint>, whole: array<struct<rank: int, passage: bigint>>, "
          "rest: array<struct<rank: int, passage: bigint>>>")
_RANKED = pa.list_(pa.struct([("rank", pa.int32()), ("passage", pa.int64())]))
PARSED_TYPE = pa.struct([("own", pa.string()), ("written", pa.list_(pa.int64())), ("whole", _RANKED), ("rest", _RANKED)])


def quote_levels(text: str) -> dict[int, list[str]]:
    """The lines of a text without their quote marks, by quote level (0: not quoted)."""
    levels: dict[int, list[str]] = {}
    for line in LINE_BREAK.split(text):
        marks = QUOTE_MARKS.match(line).group()
        rest = line[len(marks):]
        levels.setdefault(marks.count(">"), []).append(rest.removeprefix(" ") if marks else rest)
    return levels


def _digests(lines: list[str]) -> tuple[int, list[int]] | None:
    """Hashes of all lines as one passage and of each single line, blank ones left out."""
    normal = [n for n in (" ".join(line.split()).lower() for line in lines) if n]
    if not normal:
        return None
    whole, *single = map(_digest, (" ".join(normal), *normal))
    return whole, single


def _digest(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text), "big", signed=True)


def _passages(levels: list[tuple[int, tuple[int, list[int]]]]) -> tuple[list[list[int]], list[list[int]]]:
    """Hashes of the text at the first level, alone and with what it quotes: of the whole text, and of its lines.

    Each is a list of groups, and the groups that tell most come first.
    """
    (level, (whole, lines)), *deeper = levels
    chain = [whole]
    for below, (text, _) in deeper:
        chain.append(_digest(f"{chain[-1]} {below - level} {text}"))
    quoted = [(below - level, *digests) for below, digests in deeper[:1]]
    return ([[passage] for passage in chain[:0:-1]] + [[_digest(f"{whole} {gap} {x}") for gap, _, single in quoted for x in single], [whole]],
            [[_digest(f"{x} {gap} {text}") for gap, text, _ in quoted for x in lines], lines])


def _parse(text: str | None) -> dict:
    levels = quote_levels(text or "")
    own = "\n".join(levels.get(0, [])).strip(" ")
    found = [(level, d) for level, d in ((level, _digests(lines)) for level, lines in sorted(levels.items())) if d]
    written = {x for part in _passages(found) for group in part for x in group} if found and not found[0][0] else ()
    found = [f for f in found if f[0]]
    parts = [part for i in range(len(found)) for part in _passages(found[i:])]
    whole, rest = parts[:1], parts[1:]
    ranked = [[{"rank": rank, "passage": x} for rank, group in enumerate(g for part in side for g in part) for x in group]
              for side in (whole, rest)]
    return {"own": own, "written": list(written), "whole": ranked[0], "rest": ranked[1]}


def parse_messages() -> Column:
    """A message's own text, the hashes of what it wrote, and those of what it quotes with their rank, best first.

    ``whole`` has the whole text at the lowest quote level, ``rest`` its lines and the deeper levels.
    """
    return text_function(lambda texts: pa.array([_parse(t) for t in texts.to_pylist()], PARSED_TYPE), PARSED)("text")


def link_replies(parsed: DataFrame) -> DataFrame:
    """The message that each message answers: ``message_id``, ``reply_to``.

    ``parsed`` has one row per message: ``list`` (where quotes can come from),
    ``message_id``, ``sent`` (its order in time), ``written``, ``whole`` and
    ``rest``.  Of the earlier messages that a message quotes, it answers the
    one at the lowest quote level; there whole texts count before single lines.
    Of several messages that wrote the same, the one that itself quotes what
    the deeper levels hold is the source, and else the latest.

    The whole text at the lowest level settles most messages, so only the
    others look up their remaining passages.
    """
    parsed = parsed.where("sent is not null")
    written = parsed.select("list", "sent", "message_id", F.explode("written").alias("passage"))
    settled = store(_latest_sources(parsed.select("list", "sent", "message_id", F.inline("whole")), written))
    rest = store(parsed.where(F.size("rest") > 0).join(settled, "message_id", "left_anti").select(
        "list", "sent", "message_id", F.inline("rest")))
    asked = written.join(rest.select("list", "passage").distinct(), ["list", "passage"], "left_semi")
    return settled.unionByName(_latest_sources(rest, asked))


def _latest_sources(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """For each message that quotes, the latest earlier writer of its best known passage."""
    writer = F.struct("sent", "message_id")
    rows = quoted.withColumn("writer", F.lit(None).cast("struct<sent: {}, message_id: {}>".format(
        *(dict(written.dtypes)[c] for c in ("sent", "message_id"))))).unionByName(
        written.withColumns({"rank": F.lit(None).cast("int"), "writer": writer}))
    # Messages sent at the same time do not quote each other.
    order = Window.partitionBy("list", "passage").orderBy("sent", F.col("rank").isNull(), "message_id")
    source = F.last("writer", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("source", source).where("rank is not null and source is not null")
    return found.groupBy("message_id").agg(F.max_by("source.message_id", F.struct(-F.col("rank"), "source")).alias("reply_to"))


def trace_roots(replies: DataFrame) -> DataFrame:
    """Follow ``reply_to`` to its end: ``message_id``, ``root`` and ``depth``, for all messages that answer one.

    Each round doubles the distance that every message looks back.
    """
    paths = store(replies.select("message_id", F.col("reply_to").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended")))
    while not paths.where("not ended").isEmpty():
        ahead = paths.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("further"), F.col("ended").alias("at_end"))
        moved = paths.where("not ended").join(ahead, "root", "left").select(
            "message_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            F.coalesce("at_end", F.lit(True)).alias("ended"))
        paths = store(paths.where("ended").unionByName(moved))
    return paths.drop("ended")


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message in its conversation, with its own words only.

    ``messages`` has ``list_id``, ``message_id``, ``sent`` and ``text``.
    Returns ``conversation_id`` (the first message), ``position`` (from 0, in
    order of reply depth and time), ``depth``, ``message_id``, ``reply_to`` and
    ``text``.  Messages that quote no known one start a conversation.  Of rows
    with the same ``message_id`` the earliest counts; rows without one are left
    out.
    """
    parsed = store(messages.where("message_id is not null").select(
        F.xxhash64("list_id").alias("list"), "message_id", "sent", F.xxhash64("list_id", "text").alias("version"),
        parse_messages().alias("parsed")).select("list", "message_id", "sent", "version", "parsed.*"))

    def earliest(*columns: str) -> DataFrame:
        row = F.min_by(F.struct(*columns), F.struct("sent", "version"))
        return parsed.groupBy("message_id").agg(row.alias("row")).select("message_id", "row.*")

    replies = store(link_replies(earliest("list", "sent", "written", "whole", "rest")))
    threads = earliest("sent").join(replies, "message_id", "left").join(trace_roots(replies), "message_id", "left")
    rows = ranked(threads.select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "message_id",
        "reply_to"), "conversation_id", "depth", "sent", "message_id")
    starts = rows.groupBy("conversation_id").agg(F.min("rank").alias("first"))
    placed = rows.join(starts, "conversation_id").withColumn("position", F.col("rank") - F.col("first"))
    return placed.join(earliest("own"), "message_id").select(
        "conversation_id", "position", "depth", "message_id", "reply_to", F.col("own").alias("text"))
