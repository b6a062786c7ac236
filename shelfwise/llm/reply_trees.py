"""Training conversations from trees of replies.

1. *Climb.* Every message looks up the message it answers, then the one two above,
   four above and so on, each time by joining the table of what was found so far with
   itself. After a number of joins that follows the logarithm of the longest thread,
   every message knows its root, its depth and the scores on its way.
2. *Choose.* A leaf stands for a branch, the path from the root to it. The branches of
   a tree are ranked by their mean score.
3. *Walk.* The chosen leaves collect the messages above them by the tables of step 1,
   the longest leaps first, so each message of a path turns up once.
4. *Format.* A path becomes one text with marked turns. Marks inside the messages are
   escaped so that they can't be taken for real ones and come back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_columns, store
from shelfwise.operators.ranking import top_k_per_group

TURN_START, TURN_END, LINE_IN_ROLE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
LEARNED_ROLE = "assistant"
#: Characters of finished conversations that a task passes on at a time.
BATCH_CHARACTERS = 1 << 20

_MARK, _ESCAPED_MARK = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without any ``<|``: each gets a backslash between its characters, or one more."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn with its marks, and the place in it where the text starts."""
    head = TURN_START + escape(role).replace("\n", LINE_IN_ROLE) + "\n"
    return head + escape(text) + TURN_END, len(head)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`format_turn` made a conversation of."""
    turns = []
    for turn in formatted.split(TURN_START)[1:]:
        role, text = turn[: -len(TURN_END)].split("\n", 1)
        turns.append((unescape(role.replace(LINE_IN_ROLE, "\n")), unescape(text)))
    return turns


def _climb(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Per message its ``root``, ``steps`` (messages from the root to it) and ``total`` score; and the leaps.

    Leap ``k`` has, for each message with 2^k or more above it, the one 2^k ``up``.
    """
    messages = links.count()
    above = F.col("up").isNotNull()
    state = store(links.select("id", "up", F.when(~above, F.col("id")).alias("root"), F.lit(1).cast("long").alias("steps"), "total"), "threads")
    leaps = []
    # A chain that is still open after as many steps as there are messages runs in a circle.
    while 1 << len(leaps) <= messages and not state.where(above).isEmpty():
        leaps.append(state.where(above).select("id", "up"))
        higher = state.select(F.col("id").alias("up"), *[F.col(name).alias(f"up_{name}") for name in ("up", "root", "steps", "total")])
        climbed = state.where(above).join(higher, "up").select(
            "id", F.col("up_up").alias("up"), F.col("up_root").alias("root"), (F.col("steps") + F.col("up_steps")).alias("steps"), (F.col("total") + F.col("up_total")).alias("total")
        )
        state = store(state.where(~above).union(climbed), "threads")
    return state.where(~above).drop("up"), leaps


def choose_paths(links: DataFrame, best: int = 1) -> DataFrame:
    """The messages on the ``best`` branches of every tree.

    ``links`` has one row per message: ``id`` (of any type, unique), ``up`` (the id of
    the message it answers, or null) and ``score``. Returns ``path`` (the id of the
    branch's last message), ``tree`` (that of its first), ``rank`` from 1, ``id`` and
    ``place`` from 0. Branches with the same mean score go by ``path``; a null score
    counts as 0. Messages that answer each other in a circle are on no branch.
    """
    links = links.select("id", "up", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    found, leaps = _climb(links)
    leaves = found.join(links.where("up is not null").select(F.col("up").alias("id")).distinct(), "id", "left_anti")
    ranked = top_k_per_group(leaves, ["root"], [(F.col("total") / F.col("steps")).desc(), F.col("id")], best)
    paths = ranked.select(F.col("id").alias("path"), F.col("root").alias("tree"), "rank", "id", (F.col("steps") - 1).alias("place"))
    for k in reversed(range(len(leaps))):
        here = F.struct("id", "place")
        there = F.struct(F.col("up").alias("id"), (F.col("place") - (1 << k)).alias("place"))
        both = F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("one")
        paths = paths.join(leaps[k], "id", "left").select("path", "tree", "rank", both).select("path", "tree", "rank", "one.*")
    return paths


def _format(names: list[str]):
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the turns of each path; a path starts where ``place`` is 0."""
        heads, texts, learned, turns, held = [], [], [], [], 0

        def finished() -> pa.RecordBatch:
            columns = [pa.concat_arrays(column) for column in zip(*heads)]
            return pa.record_batch([*columns, pa.array(texts, pa.string()), pa.array(learned, spans)], [*names, "text", "learned"])

        for batch in batches:
            for row, place in enumerate(batch.column("place").to_pylist()):
                if place == 0:
                    if turns:
                        texts.append("".join(turns))
                        held += length
                    if held > BATCH_CHARACTERS:
                        yield finished()
                        heads, texts, learned, held = [], [], [], 0
                    heads.append([batch.column(name).slice(row, 1) for name in names])
                    learned.append([])
                    turns, length = [], 0
                role, text = batch.column("role")[row].as_py(), batch.column("text")[row].as_py()
                turn, start = format_turn(role, text)
                if role == LEARNED_ROLE:
                    learned[-1].append({"start": length + start, "end": length + len(turn) - len(TURN_END)})
                turns.append(turn)
                length += len(turn)
        if turns:
            texts.append("".join(turns))
            yield finished()

    return conversations


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per chosen path: ``path``, ``tree``, ``rank``, ``text`` and ``learned``.

    ``learned`` has the spans of ``text``, in characters, that a model learns to write:
    what the assistant says, without marks. Null roles and texts count as empty. A
    conversation is one cell, so it has to fit into a task's memory.
    """
    filled = messages.select("id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    names = ["path", "tree", "rank"]
    kept = ", ".join(f"{name} {paths.schema[name].dataType.simpleString()}" for name in names)
    rows = paths.join(filled, "id").repartition("path").sortWithinPartitions("path", "place").select(*names, "place", "role", "text")
    return rows.mapInArrow(_format(names), f"{kept}, text string, learned array<struct<start: long, end: long>>")


def format_reply_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of every reply tree, each as one conversation (see :func:`format_paths`).

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. A message whose parent is null or not in the table
    starts a tree. Rows that share a ``message_id`` are one message, the first by the
    other columns; rows without one are left out.
    """
    fields = ["parent_id", "role", "text", "score"]
    unique = messages.where("message_id is not null").groupBy(F.col("message_id").alias("id")).agg(F.min(F.struct(*fields)).alias("row"))
    unique = store(unique.select("id", *[F.col(f"row.{name}").alias(name) for name in fields]), "messages")
    parents = unique.select(F.col("id").alias("up"))
    links = unique.select("id", F.col("parent_id").alias("parent"), "score").join(parents, F.col("parent") == F.col("up"), "left").select("id", "up", "score")
    return format_paths(choose_paths(links, best), unique)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations kept as rows (``conv_id``, ``turn``, ``role``, ``text``), each a tree with one branch.

    Each turn answers the one before it. Turns go by ``turn``, a null first, and equal
    ones by role and text; repeated rows are turns of their own. Returns ``conv_id``,
    ``text`` and ``learned`` (see :func:`format_paths`). Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = turns.select("conv_id", F.row_number().over(order).alias("number"), "role", "text")
    name = lambda number: F.struct("conv_id", number.alias("number"))
    messages = store(messages.select(name(F.col("number")).alias("id"), "role", "text"), "messages")
    number = F.col("id.number")
    up = F.when(number > 1, F.struct(F.col("id.conv_id").alias("conv_id"), (number - 1).alias("number")))
    links = messages.select("id", up.alias("up"), F.lit(0.0).alias("score"))
    return format_paths(choose_paths(links), messages).select("path.conv_id", "text", "learned")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in range(len(batch)):
            text = batch.column("text")[row].as_py()
            turns = parse_turns(text)
            learned = "".join(unescape(text[span["start"] : span["end"]]) for span in batch.column("learned")[row].as_py())
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.record_batch({"conv_id": batch.column("conv_id")} | {name: [row[i] for row in rows] for i, name in enumerate(names)})


def report_conversations(turns: DataFrame) -> DataFrame:
    """Write the conversations in ``turns`` as training texts and report what the files hold.

    Per conversation, all read back from its formatted text: ``n_turns``,
    ``turns_sha256`` (of role, line end, text, line end per turn), ``loss_chars`` and
    ``loss_sha256`` (of the assistant's texts, one after another) and
    ``formatted_chars``.
    """
    files = store(format_conversations(turns), "chat-texts")
    return files.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def read_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turns in the ``conversations`` table."""
    return read_columns(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text")
