"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, floor(4096 x), so sums and distances are exact and a
rerun gives the same codebooks. Each part position has a codebook of its own, learned
by Lloyd's rounds over parts that stay where they live:

1. The first assignment deals all parts by (position, entry, salt) and writes them as
   blocks. The salt spreads an entry that holds a large share of all parts.
2. An entry's owners add up the members they hold, and the entry moves to their mean.
3. In the next assignment only parts that change their entry are shuffled, and only
   those are written, as a further set of blocks. A block is never rewritten: whether
   a part still lives in it follows from the codebooks since the block was written.

What reaches Spark's driver are the codebooks and one sum per entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_columns, store
from shelfwise.session import new_scratch_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Components at or above this size would leave the range in which distances are exact.
LARGEST = 1 << 16
SALTS = 16
#: Vector components that a task takes up at a time.
CHUNK = 1 << 20

BLOCK = "position int, entry int, salt int, members array<int>"


class Codebooks(NamedTuple):
    """``entries`` has the axes part position, entry, component within the part."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components in order, in decimal and joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column, width: int | None = None, parts: int = PARTS) -> Column:
    """Whether a vector has only finite components, and as many as are wanted."""
    size = F.size(vector)
    fits = size == width if width else (size > 0) & (size % parts == 0)
    return vector.isNotNull() & fits & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _to_whole(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() >= LARGEST * SCALE:
        raise ValueError(f"vector components of {LARGEST} or more can't be coded exactly")
    return scaled.astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors, the last column, in whole numbers."""
    rows = max(1, CHUNK // width)
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part, _to_whole(part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's nearest entry, the lower number in a tie, and its squared distance."""
    top = max(np.abs(members).max(initial=0), np.abs(entries).max(initial=0))
    # Products in floating point are exact as long as every sum stays below 2^53.
    kind = np.float64 if 4 * int(top) ** 2 * max(1, members.shape[1]) < 2**53 else np.int64
    x, y = members.astype(kind), entries.astype(kind)
    distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(x)), found].astype(np.int64)


def _blocks(position: int, found: np.ndarray, members: np.ndarray, salt: int) -> pa.RecordBatch:
    """Members as one block per entry."""
    order = np.argsort(found, kind="stable")
    entries, starts = np.unique(found[order], return_index=True)
    offsets = np.append(starts, len(found)) * members.shape[1]
    count = len(entries)
    return pa.record_batch(
        {
            "position": np.full(count, position, dtype=np.int32),
            "entry": entries.astype(np.int32),
            "salt": np.full(count, salt, dtype=np.int32),
            "members": pa.ListArray.from_arrays(offsets.astype(np.int32), members[order].astype(np.int32).ravel()),
        }
    )


def _first_deal(codebooks: Codebooks):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for _, vectors in _chunks(batches, codebooks.width):
            salt += 1
            for position, members in enumerate(np.split(vectors, len(codebooks.entries), axis=1)):
                found, _ = nearest(members, codebooks.entries[position])
                yield _blocks(position, found, members, salt % SALTS)

    return deal


def _residents(batches: Iterator[pa.RecordBatch], history: list[Codebooks]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Position, entry and present members of every block.

    A block written in turn ``t`` still holds the parts that all of ``history[t:]``
    assign to its entry; the others have moved on.
    """
    for batch in batches:
        places = zip(*(batch.column(name).to_pylist() for name in ("turn", "position", "entry")))
        for row, (turn, position, entry) in enumerate(places):
            members = batch.column("members")[row].values.to_numpy().reshape(-1, history[0].entries.shape[2])
            for codebooks in history[turn:]:
                members = members[nearest(members, codebooks.entries[position])[0] == entry]
            yield position, entry, members


def _sums(history: list[Codebooks]):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(history[0].entries)
        counts = np.zeros(totals.shape[:2], dtype=np.int64)
        for position, entry, members in _residents(batches, history):
            totals[position, entry] += members.sum(axis=0, dtype=np.int64)
            counts[position, entry] += len(members)
        positions, entries = np.nonzero(counts)
        for position, entry in zip(positions.tolist(), entries.tolist()):
            yield pa.record_batch(
                {
                    "position": pa.array([position], pa.int32()),
                    "entry": pa.array([entry], pa.int32()),
                    "members": pa.array([counts[position, entry]]),
                    "totals": pa.array([totals[position, entry].tolist()], pa.list_(pa.int64())),
                }
            )

    return add_up


def _movers(history: list[Codebooks], following: Codebooks):
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for position, entry, members in _residents(batches, history):
            found, _ = nearest(members, following.entries[position])
            away = found != entry
            if away.any():
                salt += 1
                yield _blocks(position, found[away], members[away], salt % SALTS)

    return move


def _means(blocks: DataFrame, history: list[Codebooks]) -> Codebooks:
    """Codebooks whose entries are the means of their present members; unused ones stay."""
    entries = history[-1].entries.copy()
    sums = blocks.mapInArrow(_sums(history), "position int, entry int, members long, totals array<long>")
    totals = F.array(*[F.sum(F.col("totals")[i]) for i in range(entries.shape[2])])
    for row in sums.groupBy("position", "entry").agg(F.sum("members").alias("members"), totals.alias("totals")).collect():
        entries[row["position"], row["entry"]] = np.array(row["totals"], dtype=np.int64) // row["members"]
    return Codebooks(entries)


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Codebooks | None:
    """Codebooks for the ``parts`` equal consecutive parts of all vectors.

    They start as the parts of the ``entries`` vectors with the smallest ids. In each
    round every part goes to its nearest entry, and every entry to the floor of its
    parts' mean. Vectors that are null, hold a null or a component that isn't finite,
    or differ in length from the usable one with the smallest id are left out. Repeated
    vectors count each time. Returns None if no vector is usable; with fewer vectors
    than ``entries`` the codebooks are smaller.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
    lead = rows.where(_usable(F.col("vector"), parts=parts)).orderBy("id", "vector").select(F.size("vector")).first()
    if lead is None:
        return None
    rows = rows.where(_usable(F.col("vector"), lead[0]))
    start = _to_whole(np.array([row["vector"] for row in rows.orderBy("id", "vector").limit(entries).collect()]))
    history = [Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy())]
    path = new_scratch_path(spark, "vector-parts")

    def keep(blocks: DataFrame, turn: int) -> DataFrame:
        """Deal blocks to their owners, write them, and read all that have been written."""
        blocks.repartition("position", "entry", "salt").write.parquet(f"{path}/turn={turn}")
        return spark.read.schema(f"{BLOCK}, turn int").parquet(path)

    resident = keep(rows.select("vector").mapInArrow(_first_deal(history[0]), BLOCK), 1)
    for turn in range(1, rounds + 1):
        following = _means(resident, history)
        if turn < rounds:
            resident = keep(resident.mapInArrow(_movers(history, following), BLOCK), turn + 1)
        history.append(following)
    return history[-1]


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """Replace each vector by its ``code`` and the ``error`` of the code.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance
    between the vector and what the code stands for. Other columns stay, except for
    ones of these two names. Vectors that
    :func:`learn_codebooks` leaves out have no row.
    """
    others = [name for name in vectors.columns if name not in (vector_col, "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _chunks(batches, codebooks.width):
            codes = np.empty((len(whole), len(codebooks.entries)), dtype=np.uint8)
            errors = np.zeros(len(whole), dtype=np.int64)
            for position, members in enumerate(np.split(whole, codes.shape[1], axis=1)):
                codes[:, position], distances = nearest(members, codebooks.entries[position])
                errors += distances
            columns = [batch.column(i) for i in range(len(others))]
            yield pa.record_batch([*columns, pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors)], [*others, "code", "error"])

    kept = "".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}, " for name in others)
    rows = vectors.where(_usable(F.col(vector_col), codebooks.width)).select(*[F.col(f"`{name}`") for name in others], vector_col)
    return rows.mapInArrow(encode, f"{kept}code string, error long")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the total error of each label's vectors."""
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "label", "embedding")
    codebooks = learn_codebooks(vectors)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = store(encode_vectors(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256")
    )
