"""The trie of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns. A node is
known by its smallest conversation and its depth, so no text moves: each turn is hashed
where it is read, and a beginning is the combination of its turns' hashes.

Subtree totals are computed by time-forward processing. Nodes are sorted by reverse
level order, deepest first, and every node sends its totals to its parent through a
priority queue that spills to disk. The parent comes later in the order and takes them
out again. This runs in many shards at once:

1. A subtree with at most ``SHARD_ROWS`` conversation turns lies in one shard.
2. The nodes above are few. Subtrees of at most ``SHARD_ROWS * GROWTH`` turns now form
   the shards, in which only nodes above the first shards' roots are left. The roots'
   totals are added up per parent before they get there.
3. This goes on until the root is reached, which takes a few passes for any input.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import store

SHARD_ROWS = 10_000
GROWTH = 1_000
#: Messages that a queue holds in memory before it spills a sorted run.
QUEUE_ROWS = 1 << 20
#: Characters of conversation ids that are hashed as one piece.
PIECE_CHARACTERS = 1 << 20

BEGINNING = ["depth", "low", "high"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """Totals on their way to parents, handed out in the order of the parents' ids.

    Full buffers are sorted and move to a temporary file without a name, which the
    system removes when the task ends, however it ends.
    """

    def __init__(self, width: int, rows: int = QUEUE_ROWS):
        self.width, self.rows = width, rows
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.buffer: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def _sorted_buffer(self) -> tuple[np.ndarray, np.ndarray]:
        ids, totals = (np.concatenate(parts) for parts in zip(*self.buffer))
        self.buffer, self.held = [], 0
        return add_by_id(ids, totals)

    def push(self, ids: np.ndarray, totals: np.ndarray) -> None:
        self.buffer.append((ids, totals))
        self.held += len(ids)
        if self.held >= self.rows:
            self.runs.append(tuple(map(_spill, self._sorted_buffer())))

    def pop(self, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out all ids up to ``last``, each once with the sum of its totals."""
        if self.buffer:
            self.runs.append(self._sorted_buffer())
        taken = [(np.empty(0, dtype=np.int64), np.empty((0, self.width), dtype=np.int64))]
        for number, (ids, totals) in enumerate(self.runs):
            end = np.searchsorted(ids, last, side="right")
            taken.append((ids[:end], totals[:end]))
            self.runs[number] = ids[end:], totals[end:]
        return add_by_id(*(np.concatenate(parts) for parts in zip(*taken)))


def _spill(values: np.ndarray) -> np.ndarray:
    folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    with tempfile.TemporaryFile(dir=folder) as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


def add_by_id(ids: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id once, ascending, with the sum of its rows."""
    if not len(ids):
        return ids, totals
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[starts], np.add.reduceat(totals[order], starts, axis=0)


def _time_forward(queue_rows: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Complete the totals of nodes that come deepest first, and by id within a level."""
        level, arriving, leaving = None, None, SpillingQueue(len(TOTALS), queue_rows)
        for batch in batches:
            if not len(batch):
                continue
            ids, depths, parents = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("conv_id", "depth", "parent_conv_id"))
            totals = np.stack([batch.column(name).to_numpy() for name in TOTALS], axis=1)
            inside = ~batch.column("is_shard_root").to_numpy(zero_copy_only=False)
            edges = np.append(np.flatnonzero(np.append(True, depths[1:] != depths[:-1])), len(depths)).tolist()
            for start, end in zip(edges[:-1], edges[1:]):
                if depths[start] != level:
                    # Whatever was sent from this level is for the next one up.
                    level, arriving, leaving = depths[start], leaving, SpillingQueue(len(TOTALS), queue_rows)
                receivers, sums = arriving.pop(ids[end - 1])
                totals[start + np.searchsorted(ids[start:end], receivers)] += sums
                rows = slice(start, end)
                totals[rows, 1] += totals[rows, 0] == 0
                sent = totals[rows][inside[rows]]
                sent[:, 0] = 1
                leaving.push(parents[rows][inside[rows]].astype(np.int64), sent)
            done = dict(zip(TOTALS, totals.T))
            yield pa.record_batch([done.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return settle


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined conversation ids of sorted rows, in pieces; ``first`` orders the pieces of a beginning."""
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in BEGINNING])
        new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        ids = batch.column("conv_id").to_pylist()
        starts = np.flatnonzero(new).tolist()
        lists = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.record_batch({name: key[starts] for name, key in zip(BEGINNING, keys)} | {"first": [ids[a] for a in starts], "ids": lists})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, hashed = None, None
    for batch in batches:
        done = []
        for *now, ids in zip(*(batch.column(name).to_pylist() for name in [*BEGINNING, "ids"])):
            if now == key:
                hashed.update(f",{ids}".encode())
                continue
            if key is not None:
                done.append((*key, hashed.hexdigest()))
            key, hashed = now, sha256(ids.encode())
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), [*BEGINNING, "ends_sha256"])
    if key is not None:
        yield pa.record_batch([pa.array([value]) for value in (*key, hashed.hexdigest())], [*BEGINNING, "ends_sha256"])


def _beginnings(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    Its key is ``depth``, ``low`` and ``high``; that of the beginning one turn shorter
    has ``up_low`` and ``up_high``. ``rest`` counts the beginnings from it to the whole
    conversation, and ``characters`` those of its last text.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), text, role).alias("two"), F.length(text).alias("characters")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("length", F.count("*").over(Window.partitionBy("conv_id")))
    placed = placed.withColumns({name: F.xxhash64("depth", name) for name in ("one", "two")})
    steps = placed.withColumns({"low": F.bit_xor("one").over(so_far), "high": F.bit_xor("two").over(so_far)}).select(
        "conv_id", "depth", "low", "high", F.col("low").bitwiseXOR(F.col("one")).alias("up_low"), F.col("high").bitwiseXOR(F.col("two")).alias("up_high"),
        (F.col("length") - F.col("depth") + 1).alias("rest"), "characters",
    )
    lengths = hashed.groupBy("conv_id").agg(F.count("*").alias("length")).unionByName(
        members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length"))
    )
    zero = F.lit(0).cast("long")
    roots = lengths.groupBy("conv_id").agg(F.max("length").alias("length")).select(
        "conv_id", zero.alias("depth"), zero.alias("low"), zero.alias("high"), zero.alias("up_low"), zero.alias("up_high"), (F.col("length") + 1).alias("rest"), F.lit(0).alias("characters")
    )
    return steps.union(roots)


def build_trie(turns: DataFrame, members: DataFrame | None = None, shard_rows: int = SHARD_ROWS, growth: int = GROWTH, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """All nodes of the trie of conversation beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn``, a
    null first. Null roles and texts count as empty, repeated rows are turns of their
    own, rows without a ``conv_id`` are left out, and other columns are ignored.
    ``members`` may name further conversations in its column ``conv_id``, such as ones
    without turns.

    Per node: ``conv_id``, the smallest conversation that begins so, and ``depth``, the
    number of turns, which together are its key; ``parent_conv_id``; ``n_convs``, the
    conversations that begin so; ``n_children``; ``n_leaves`` of its subtree;
    ``saved_tokens``, the characters that its subtree stores once instead of once per
    conversation; ``ends_sha256`` of the comma-joined ids of the conversations that end
    here. Without any conversation there are no nodes.
    """
    if members is None:
        members = turns.select("conv_id").limit(0)
    steps = store(_beginnings(turns, members), "beginnings")
    found = steps.groupBy(BEGINNING).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("rest").alias("weight"),
        F.first("up_low").alias("up_low"), F.first("up_high").alias("up_high"), F.first("characters").alias("characters"),
    )
    found = store(found, "trie-nodes")
    above = found.select(
        (F.col("depth") + 1).alias("depth"), F.col("low").alias("up_low"), F.col("high").alias("up_high"), F.col("conv_id").alias("parent_conv_id"), F.col("weight").alias("parent_weight")
    )
    ends = steps.where("rest = 1").select(*BEGINNING, "conv_id")
    ends = ends.repartitionByRange(*BEGINNING, "conv_id").sortWithinPartitions(*BEGINNING, "conv_id").mapInArrow(_id_lists, "depth long, low long, high long, first long, ids string")
    ends = ends.repartition(*BEGINNING).sortWithinPartitions(*BEGINNING, "first").mapInArrow(_hash_lists, "depth long, low long, high long, ends_sha256 string")
    nodes = found.join(above, ["depth", "up_low", "up_high"], "left").join(ends, BEGINNING, "left").select(
        *BEGINNING, "conv_id", "parent_conv_id", "n_convs", "weight", "parent_weight",
        ((F.col("n_convs") - 1) * F.col("characters")).alias("own"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
    nodes = store(nodes, "trie-nodes")
    heaviest = nodes.agg(F.max("weight")).first()[0] or 0

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, "ends_sha256", "is_shard_root"]
    schema = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, is_shard_root boolean"
    settled, least, most = None, 0, shard_rows
    while True:
        # A conversation runs through one shard root of this pass at most.
        is_root = (F.col("weight") <= most) & (F.col("parent_weight").isNull() | (F.col("parent_weight") > most))
        roots = nodes.where(is_root).select(*BEGINNING, F.col("conv_id").alias("root"))
        shards = steps.select(*BEGINNING, "conv_id").join(roots, BEGINNING).select("conv_id", "root", F.col("depth").alias("root_depth"))
        here = nodes.where((F.col("weight") > least) & (F.col("weight") <= most)).join(shards, "conv_id")
        sums = {name: F.lit(0).cast("long") for name in TOTALS}
        if settled is not None:
            arrived = settled.where("is_shard_root").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
            )
            here = here.join(arrived, ["conv_id", "depth"], "left")
            sums = {name: F.coalesce(name, F.lit(0)) for name in TOTALS}
        here = here.withColumns(sums | {"saved_tokens": sums["saved_tokens"] + F.col("own"), "is_shard_root": (F.col("conv_id") == F.col("root")) & (F.col("depth") == F.col("root_depth"))})
        dealt = here.repartition("root", "root_depth").sortWithinPartitions(F.desc("depth"), "conv_id").select(*columns)
        done = store(dealt.mapInArrow(_time_forward(queue_rows), schema), "trie-totals")
        settled = done if settled is None else settled.union(done)
        if heaviest <= most:
            return settled.drop("is_shard_root")
        least, most = most, most * growth
