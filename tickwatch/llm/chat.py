"""Conversations for training, from trees of replies.

Messages point to the message they answer, so a thread with several answers
to one message is a tree. Each path from its root to a leaf is a conversation.
Self-joins find the paths: first, runs of single answers are drawn together by
doubling the distance that each message looks back; then the runs, which are
far fewer than the messages, are followed from each leaf to the root.

A path is written with marks around its turns. Marks that occur inside a text
get a backslash, as do backslashes, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept

OPEN, CLOSE = "<turn ", "</turn>\n"
TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn ", "<\\turn ").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def write_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (start, end) of the texts to learn from."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        name = role.replace("%", "%25").replace(">", "%3E").replace("<", "%3C")
        head, body = f"{OPEN}{name}>", escape(text)
        if role == learn:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += (head, body, CLOSE)
        size += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`write_turns` was given."""
    plain = lambda name: name.replace("%3C", "<").replace("%3E", ">").replace("%25", "%")
    return [(plain(role), unescape(text)) for role, text in TURN.findall(formatted)]


def runs_of_replies(messages: DataFrame) -> DataFrame:
    """``id``, ``head`` and ``depth``: each message's run and its place there, from 0.

    A run starts at a root or at one of several answers. Each round doubles how
    far back a message has looked, so a run of n messages takes log2(n) rounds.
    """
    links = messages.select("id", "parent")
    known = links.select(F.col("id").alias("parent"))
    single = links.filter("parent is not null").groupBy("parent").agg(F.count("*").alias("answers")).join(known, "parent")
    # Messages without a parent stay out of the join, where they would all meet in one task.
    answers = links.filter("parent is not null").join(single, "parent", "left")
    back = answers.select("id", F.when(F.col("answers") == 1, F.col("parent")).alias("back"))
    back = back.unionByName(links.filter("parent is null").select("id", F.col("parent").alias("back")))
    # "back" is the furthest message seen so far; a head sees only itself.
    back = kept(back.select("id", F.coalesce("back", "id").alias("back"), F.when(F.col("back").isNull(), 0).otherwise(1).cast("long").alias("depth")))
    for _ in range(messages.count().bit_length() + 1):
        step = back.select(F.col("id").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        moved = kept(back.join(step, "back").select("id", F.col("next").alias("back"), (F.col("depth") + F.col("more")).alias("depth"), "more"))
        back = moved.select("id", "back", "depth")
        if moved.filter("more > 0").isEmpty():
            break
    # Only in a circle of answers is there still something further back.
    return moved.filter("more = 0").select("id", F.col("back").alias("head"), "depth")


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Every root-to-leaf path: ``leaf``, ``id`` of each message on it, and ``place`` to order them by.

    ``messages`` has ``id``, ``parent`` (null or unknown for a root), ``tree``
    and ``score``. With ``best``, only the paths of each tree with the highest
    mean score stay; ties go to the smaller leaf. Messages that answer each
    other in a circle have no root and are on no path.
    """
    runs = kept(runs_of_replies(messages))
    placed = messages.join(runs, "id").select("id", "parent", "tree", "score", "head", "depth")
    heads = placed.filter("id = head").select("head", F.col("parent").alias("up"))
    above = runs.select(F.col("id").alias("up"), F.col("head").alias("above"))
    heads = kept(heads.filter("up is not null").join(above, "up").select("head", "above"))
    leaves = placed.select("id", "head").join(messages.select(F.col("parent").alias("id")).distinct(), "id", "left_anti")

    # Follow the runs upwards; "level" counts from the leaf.
    front = kept(leaves.select(F.col("id").alias("leaf"), "head"))
    found, level = front.withColumn("level", F.lit(0)), 0
    while not (front := kept(front.join(heads, "head").select("leaf", F.col("above").alias("head")))).isEmpty():
        level += 1
        found = found.union(front.withColumn("level", F.lit(level)))
    paths = found.join(placed, "head").select("leaf", "tree", "id", "score", F.struct(-F.col("level"), F.col("depth")).alias("place"))
    if best is None:
        return paths.select("leaf", "id", "place")
    ranked = paths.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    order = Window.partitionBy("tree").orderBy(F.desc_nulls_last("mean"), "leaf")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select("leaf")
    return paths.join(ranked, "leaf").select("leaf", "id", "place")


def format_paths(messages: DataFrame, best: int | None = None, learn: str = "assistant") -> DataFrame:
    """One row per path: ``tree``, ``leaf``, ``formatted`` and ``loss_spans``, the texts of role ``learn``.

    ``messages`` also has ``role`` and ``text``; null counts as empty. A path
    becomes one text, so a task holds at least one whole path.
    """
    turns = reply_paths(messages, best).join(messages.select("id", "tree", "role", "text"), "id")
    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = turns.groupBy("leaf").agg(F.first("tree").alias("tree"), F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                some = batch.slice(i, 100)
                done = [write_turns([(t["role"], t["text"]) for t in turns], learn) for turns in some.column("turns").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
                yield pa.RecordBatch.from_arrays(
                    [some.column("tree"), some.column("leaf"), pa.array([f for f, _ in done], pa.string()), pa.array(spans, SPANS)],
                    ["tree", "leaf", "formatted", "loss_spans"],
                )

    return paths.select("tree", "leaf", "turns").mapInArrow(write, "tree long, leaf long, formatted string, loss_spans array<struct<start:long, end:long>>")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Turns in a row (``conv_id``, ``turn``, ``role``, ``text``) as messages that answer each other.

    Rows of equal turn follow in the order of role and text; none is dropped.
    Rows without a conversation id form one conversation.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = kept(conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("id")))
    return rows.select(
        F.col("conv_id").cast("long").alias("tree"), "id", F.lag("id").over(in_order).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what was read.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line end, text,
    line end of each turn; ``loss_chars`` and ``loss_sha256`` of all text to
    learn from; ``formatted_chars``.
    """
    formatted = format_paths(as_replies(conversations))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], read_turns(row["formatted"])
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                rows.append((row["tree"], len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), _sha(loss), len(text)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], DIGESTS)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
