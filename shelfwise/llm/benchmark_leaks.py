"""Documents that hold passages of benchmark items, in whatever order.

1. *Seeds.* Runs of five words of the benchmark are marked in a bitmap of fixed
   size, which is broadcast. One pass over the documents keeps the stretches of
   text whose runs hit the bitmap, mostly nothing. An exact join of the runs then
   pairs documents with the items that they may hold.
2. *Tiling.* For each pair the longest common stretch is marked on both sides,
   then the longest one in what is left, and so on down to five words (greedy
   string tiling). Common stretches are found by their rolling hashes
   (Karp-Rabin). As tiles may lie in any order, a reordered passage is covered as
   well as a plain copy.
3. *Threshold.* A document leaks an item if tiles cover at least half its words.

Words are compared in lower case and without ASCII punctuation.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_columns, store
from shelfwise.llm.words import BORDERS, find_words, hash_runs, hash_spans, run_starts, text_blocks

SEED_WORDS = 5
LEAST_COVERAGE = 0.5
BITMAP_BITS = 26


def _word_blocks(column: pa.Array) -> Iterator[tuple]:
    """Per block its first row, its word hashes, and the seed that starts at each word that has one."""
    for block in text_blocks(pc.utf8_lower(column)):
        words = find_words(block, BORDERS)
        hashes = hash_spans(block.data, words.starts, words.ends)
        starts = np.flatnonzero(run_starts(words.bounds, SEED_WORDS))
        yield block.first, words.bounds, hashes, starts, hash_runs(hashes, SEED_WORDS)[starts] if len(starts) else hashes[:0]


def _bits(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _hits(bitmap: Broadcast | None):
    """Texts with seeds in the bitmap, or all texts without one.

    ``words`` has the hashes of the stretches that those seeds cover, with a
    zero after each stretch.
    """

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, bounds, hashes, starts, seeds in _word_blocks(batch.column("text")):
                if bitmap is not None:
                    bits = _bits(seeds)
                    found = (bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
                    starts, seeds = starts[found], seeds[found]
                cuts = np.searchsorted(starts, bounds)
                rows = np.flatnonzero(np.diff(cuts))
                stretches = []
                for row in rows:
                    own = starts[cuts[row] : cuts[row + 1]]
                    breaks = np.flatnonzero(np.diff(own) > SEED_WORDS)
                    opens, closes = own[np.append(0, breaks + 1)], own[np.append(breaks, -1)] + SEED_WORDS
                    stretches.append(np.concatenate([part for a, b in zip(opens, closes) for part in (hashes[a:b], [np.uint64(0)])]).view(np.int64))
                yield pa.record_batch(
                    {
                        "row": pa.array(number + np.arange(len(rows)), pa.int64()),
                        "id": batch.column("id").take(pa.array(first + rows)),
                        "words": pa.array(stretches, pa.list_(pa.int64())),
                        "seeds": pa.array([seeds[cuts[row] : cuts[row + 1]].view(np.int64) for row in rows], pa.list_(pa.int64())),
                    }
                )
                number += len(rows)

    return hits


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """One bit per hash value, set for the seeds of all items; its size is fixed."""
    cells = items.select(F.explode("seeds").alias("seed")).select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("cell"))
    parts = cells.groupBy(F.shiftright("cell", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("cell").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    bitmap = np.zeros((1 << BITMAP_BITS - 15, 1 << 12), dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


class _Runs:
    """Rolling hashes of a word sequence's runs, and which of its words no tile covers yet.

    A prefix sum of ``word * FACTOR ** place`` gives the hash of any run as a
    difference, whatever its length.
    """

    FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        scale, unscale = (np.cumprod(np.r_[np.uint64(1), np.full(len(values), factor, dtype=np.uint64)], dtype=np.uint64)
                          for factor in (self.FACTOR, pow(self.FACTOR, -1, 1 << 64)))
        self.sums = np.r_[np.uint64(0), np.cumsum(values * scale[:-1], dtype=np.uint64)]
        self.unscale = unscale
        self.free = np.ones(len(values), dtype=bool)

    def open(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``length`` unmarked words."""
        marked = np.r_[0, np.cumsum(~self.free)]
        starts = np.flatnonzero(marked[length:] == marked[: len(marked) - length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.unscale[starts]


def _longest(text: _Runs, item: _Runs, least: int, most: int) -> int:
    """Length of the longest common run of unmarked words, or less than ``least``."""
    # A common run holds common runs of every smaller length.
    while least <= most:
        middle = (least + most + 1) // 2
        if np.isin(item.open(middle)[1], text.open(middle)[1]).any():
            least = middle + 1
        else:
            most = middle - 1
    return most


def tile(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles of two word sequences, as start in the text, start in the item, and length.

    Always takes the longest common stretch of unmarked words, the first one
    among equals, until none has ``least`` words. Stretches of one length are
    taken in one go, so the work follows the number of different lengths.
    """
    tiles, length = [], min(len(text), len(item))
    text, item = _Runs(text), _Runs(item)
    while (length := _longest(text, item, least, length)) >= least:
        places: dict[int, deque[int]] = {}
        for start, run in zip(*(side.tolist() for side in item.open(length))):
            places.setdefault(run, deque()).append(start)
        for at, run in zip(*(side.tolist() for side in text.open(length))):
            starts = places.get(run)
            if not starts or not text.free[at : at + length].all():
                continue
            # A place that a tile has reached never opens again.
            while starts and not item.free[starts[0] : starts[0] + length].all():
                starts.popleft()
            if starts:
                start = starts.popleft()
                text.free[at : at + length] = item.free[start : start + length] = False
                tiles.append((at, start, length))
        length -= 1
    return tiles


def _coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, items = (batch.column(name) for name in ("words", "item_words"))
        tiles, covered = [], []
        for text, item in zip(texts, items):
            text, item = (side.values.to_numpy().view(np.uint64) for side in (text, item))
            found = tile(text, item[:-1])
            tiles.append(len(found))
            covered.append(sum(length for _, _, length in found))
        sizes = batch.column("item_size").to_numpy()
        yield pa.record_batch(
            {"doc_id": batch.column("id"), "item_id": batch.column("item_id"), "tiles": pa.array(tiles, pa.int64()), "coverage": np.array(covered) / sizes}
        )


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of documents and the benchmark items whose words they mostly hold.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words under
    tiles, at least ``least_coverage``) and ``tiles`` (their number), one row per
    pair. Null and empty texts match nothing, nor do items of fewer than five
    words. Of rows that share both ids the best covered pair counts. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    schema = "row long, id long, words array<long>, seeds array<long>"
    items = store(benchmark.select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(_hits(None), schema), "benchmark-seeds")
    bitmap = spark.sparkContext.broadcast(seed_bitmap(items))
    hits = store(documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_hits(bitmap), schema), "seed-hits")
    size = (F.size("words") - 1).alias("item_size")
    seeds = items.select(F.col("row").alias("item"), size, F.explode("seeds").alias("seed"))
    pairs = (
        hits.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(seeds, "seed")
        .groupBy("row", "item", "item_size")
        .agg(F.count("*").alias("shared"))
        # Each place of the item that has a shared seed adds five covered words at most.
        .where(F.col("shared") * SEED_WORDS >= F.col("item_size") * least_coverage)
    )
    sides = pairs.join(hits.select("row", "id", "words"), "row").join(
        items.select(F.col("row").alias("item"), F.col("id").alias("item_id"), F.col("words").alias("item_words")), "item"
    )
    covered = sides.select("id", "item_id", "words", "item_words", "item_size").mapInArrow(
        _coverage, "doc_id long, item_id long, tiles long, coverage double"
    )
    return covered.where(F.col("coverage") >= least_coverage).groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.max_by("tiles", "coverage").alias("tiles")
    )


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    leaking = store(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaking")
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaked items of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(
        read_columns(spark, tables_dir, "documents", "doc_id", "text"), read_columns(spark, tables_dir, "benchmark", "item_id", "text")
    )
