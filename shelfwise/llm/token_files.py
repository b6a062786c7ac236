"""Token-id files: Parquet tables with one list of ids per document.

Documents are range-partitioned by ``doc_id``, or by an order of the caller's, and encoded in that order. Ids are
dictionary-encoded (two bytes each for a vocabulary of 50,000), the other
columns delta-encoded where they are numbers; row groups and pages have set
sizes, and Parquet's page indexes let a reader fetch a range of documents, or
only the columns beside the ids.

Encoding works piece by piece. A text is cut where a byte-level tokenizer always
starts a new pre-token: before white space that follows a visible character,
between a letter and punctuation, and after a line break between two such
characters. Tokens that the tokenizer finds in a text before it splits it, such as
``<|endoftext|>``, stay whole. Each Python worker keeps the ids of pieces it has seen, and only new
pieces go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.tables import read_columns
from shelfwise.llm.words import BORDERS, SPACE, TextBlock, hash_spans, text_blocks
from shelfwise.session import new_scratch_path

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Size of the table of known pieces, a power of two; it is filled to three quarters.
PIECE_SLOTS = 1 << 21

#: First bytes of characters that are never white space, by the character's length.
_VISIBLE = np.zeros((4, 256), dtype=bool)
_VISIBLE[1, 0x21:0x7F] = True
_VISIBLE[2, 0xC3:0xE0] = True
_VISIBLE[3, [0xE0, *range(0xE4, 0xEE)]] = True
_LETTER = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])
_SPACE, _MARK = 1, 2
_KINDS = np.where(SPACE, _SPACE, np.where(BORDERS & _VISIBLE[1], _MARK, 0)).astype(np.uint8)


def piece_starts(block: TextBlock, added_tokens: tuple[bytes, ...] = ()) -> np.ndarray:
    """Where the pieces of a block's texts start; a piece runs up to the next start.

    No piece starts inside one of the ``added_tokens`` or next to it, as these may
    depend on the characters around them.
    """
    data = block.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    kinds = _KINDS[data]
    kinds[:1] = 0
    spaces = np.flatnonzero(kinds == _SPACE)
    before = data[spaces - 1]
    # The character before may have up to three bytes.
    visible = _VISIBLE[1][before]
    longer = np.flatnonzero(before >= 0x80)
    second, third = data[spaces[longer] - 2], data[np.maximum(spaces[longer] - 3, 0)]
    visible[longer] = _VISIBLE[2][second] | (second >= 0x80) & (second < 0xC0) & _VISIBLE[3][third]
    spaces = spaces[visible]
    cut[spaces] = True
    breaks = spaces[data[spaces] == 0x0A] + 1
    breaks = breaks[breaks < len(data)]
    cut[breaks[_VISIBLE[1][data[breaks]]]] = True
    marks = np.flatnonzero(kinds == _MARK)
    cut[marks[_LETTER[data[marks - 1]]]] = True
    text = data.tobytes() if added_tokens else b""
    for token in added_tokens:
        at = text.find(token)
        while at >= 0:
            cut[at : at + len(token) + 1] = False
            at = text.find(token, at + 1)
    cut[block.offsets] = True
    return np.flatnonzero(cut[:-1])


class PieceEncoder:
    """Token ids of text pieces, remembered in a hash table of fixed size."""

    def __init__(self, tokenizer_json: str, slots: int = PIECE_SLOTS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added_tokens = tuple(token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values() if token.content)
        self.clear(slots)

    def clear(self, slots: int) -> None:
        """Forget all pieces and make room for three quarters of ``slots``."""
        self.capacity = slots * 3 // 4
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.numbers = np.zeros(slots, dtype=np.int32)
        self.count, self.used = 0, 0
        self.bounds = np.zeros(self.capacity + 1, dtype=np.int64)
        self.ids = np.zeros(4 * self.capacity, dtype=np.int32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per hash its slot, and whether the slot holds it or is free."""
        mask = np.uint64(len(self.keys) - 1)
        slots = (hashes & mask).astype(np.int64)
        held = self.keys[slots]
        open_rows = np.flatnonzero((held != hashes) & (held != 0))
        while len(open_rows):
            slots[open_rows] = (slots[open_rows] + 1) & int(mask)
            held[open_rows] = self.keys[slots[open_rows]]
            now = held[open_rows]
            open_rows = open_rows[(now != hashes[open_rows]) & (now != 0)]
        return slots, held == hashes

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [piece.ids for piece in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(total, len(self.ids)), dtype=np.int32)])
        self.ids[self.used : self.used + total] = np.fromiter((i for ids in encoded for i in ids), dtype=np.int32, count=total)
        numbers = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.bounds[self.count + 1 : self.count + 1 + len(hashes)] = self.used + np.cumsum(lengths)
        self.count += len(hashes)
        self.used += total
        rows = np.arange(len(hashes))
        while len(rows):
            slots, _ = self._find(hashes[rows])
            self.keys[slots] = hashes[rows]
            placed = self.keys[slots] == hashes[rows]
            self.numbers[slots[placed]] = numbers[rows[placed]]
            rows = rows[~placed]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and the number of ids of each text."""
        rows = len(block.offsets) - 1
        if not len(block.data):
            return np.empty(0, dtype=np.int32), np.zeros(rows, dtype=np.int64)
        starts = piece_starts(block, self.added_tokens)
        ends = np.append(starts[1:], len(block.data))
        hashes = hash_spans(block.data, starts, ends) | np.uint64(1)
        slots, known = self._find(hashes)
        if not known.all():
            new, first = np.unique(hashes[~known], return_index=True)
            if self.count + len(new) > self.capacity:
                new, at = np.unique(hashes, return_index=True)
                self.clear(max(len(self.keys), 1 << (2 * len(new)).bit_length()))
            else:
                at = np.flatnonzero(~known)[first]
            text = block.data.tobytes()
            self._learn(new, [text[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            slots, _ = self._find(hashes)
        numbers = self.numbers[slots]
        begins, lengths = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(begins - before[:-1], lengths) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, block.offsets)])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def _encode(tokenizer_json, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, shard, position = _encoder(tokenizer_json.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = len(block.offsets) - 1
                ids, counts = encoder.encode(block)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                bounds = np.concatenate([[0], ends + np.arange(1, rows + 1)])
                columns = {name: batch.column(name).slice(block.first, rows) for name in batch.schema.names if name != "text"}
                yield pa.record_batch(
                    columns
                    | {
                        "shard": np.full(rows, shard, dtype=np.int32),
                        "start_in_shard": position + bounds[:-1],
                        "n_tokens": counts + 1,
                        "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)),
                    }
                )
                position += int(bounds[-1])

    return encode


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    metadata: tuple[str, ...] = (),
    order: tuple[str, ...] = ("doc_id",),
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode every whole text and write the ids to ``path``, in ascending order of the columns in ``order``.

    Each file row has ``doc_id``, the columns named in ``metadata``, ``shard``
    (the number of its range of documents), ``start_in_shard``, ``n_tokens`` and
    ``ids``, which end with ``end_id``. A null text counts as empty and has the
    end id alone. Rows with equal values in ``order`` are ordered by text; nulls
    come first. Other columns of the input are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = documents.sparkSession.sparkContext.broadcast(file.read())
    columns = ["doc_id", *metadata, "text"]
    rows = documents.withColumn("doc_id", F.col("doc_id").cast("long")).select(*dict.fromkeys([*columns, *order]))
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.select(*columns[:-1]).schema)
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .select(*columns)
        .mapInArrow(_encode(tokenizer_json, end_id), f"{kept}, shard int, start_in_shard long, n_tokens long, ids array<int>")
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def add_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``start`` to rows of token files: how many ids all documents before have.

    ``rows`` needs ``shard`` and ``start_in_shard``, which it loses. Columns that
    aren't needed, the ids above all, are best dropped before.
    """
    by_shard = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(by_shard), F.lit(0)).alias("base")
    )
    return rows.join(bases, "shard").withColumn("start", F.col("base") + F.col("start_in_shard")).drop("shard", "base", "start_in_shard")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A worker that encoded texts before still holds its pieces.
    _encoder.cache_clear()
    for batch in batches:
        pa.default_memory_pool().release_unused()
        ids = batch.column("ids")
        data, bounds = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B"), (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
        sums = [crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        rest = {name: batch.column(name) for name in batch.schema.names if name != "ids"}
        yield pa.record_batch(rest | {"ids_crc32": pa.array(sums, pa.int64())})


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the ``documents`` table, and report per document what its files hold.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_scratch_path(spark, "token-ids")
    write_token_files(read_columns(spark, tables_dir, "documents", "doc_id", "text"), path, tokenizer_file)
    return report_token_files(spark.read.parquet(path))


def report_token_files(files: DataFrame) -> DataFrame:
    """Per document of token files: ``doc_id``, ``start``, ``n_tokens``, and ``ids_crc32`` of its ids as ``<u4``."""
    sums = files.select("doc_id", "shard", "start_in_shard", "n_tokens", "ids").mapInArrow(
        _checksums, "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long"
    )
    return add_starts(sums, files).select("doc_id", "start", "n_tokens", "ids_crc32")
