"""Top-k recommendation lists and their table shapes.

Scores come from products of factor blocks: the blocks of items pass by every
block of users, which keeps its k best items per user so far. Items whose vectors
are too short to reach a user's k-th best score are passed over, which loses nothing.
No user x item pair becomes a row, a user's k best are written once, and what a task
holds depends on the block sizes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.factorization import FactorModel

USERS_PER_BLOCK = 1 << 14
ITEMS_PER_BLOCK = 1 << 13
#: Users scored at a time, so that their scores stay in a core's cache.
USERS_AT_ONCE = 1 << 7
#: Items whose k-th best score bounds that of all at the start.
FIRST_ITEMS = 1 << 10


def _block(col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col).cast("long")), F.lit(blocks)).cast("int")


def _in_blocks(factors: DataFrame, blocks: int) -> DataFrame:
    """Factor rows dealt to blocks by a hash of the id; one row per block."""
    entry = F.struct(F.col("id").cast("long").alias("id"), F.col("features").cast("array<float>").alias("features"))
    return factors.groupBy(_block("id", blocks).alias("block")).agg(F.collect_list(entry).alias("entries"))


class _Best:
    """The k best items so far of each user in a block."""

    def __init__(self, users: np.ndarray, vectors: np.ndarray, k: int) -> None:
        order = np.argsort(users)
        self.users, self.vectors, self.k = users[order], vectors[order], k
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.worst = np.full(len(users), -np.inf, np.float32)   # a user's k-th best score
        self.owners, self.items, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        self.ranks = self.owners

    def _reach(self, lengths: np.ndarray) -> np.ndarray:
        """How many items, longest first, can still enter each user's list.

        No score exceeds the product of the two lengths; the margin is for rounding.
        """
        least = self.worst / np.maximum(self.lengths, np.float32(1e-30)) * np.float32(1 - 1e-4)
        return np.searchsorted(-lengths, -least, side="right")

    def meet(self, items: np.ndarray, vectors: np.ndarray, seen: tuple[np.ndarray, np.ndarray] | None) -> None:
        found = [(self.owners, self.items, self.scores)]
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        items, vectors, lengths = items[order], vectors[order], lengths[order]
        by_id = np.argsort(items)
        users = columns = np.empty(0, np.int64)
        if seen:
            # Rated pairs as positions in the two blocks.
            users, columns = np.searchsorted(self.users, seen[0]), by_id[np.searchsorted(items, seen[1], sorter=by_id)]
        # Users who need about as many items are scored together, and those without a taste on their own.
        reach, tasteless = self._reach(lengths), self.lengths == 0
        turn = np.lexsort((reach, tasteless))
        place = np.empty_like(turn)
        place[turn] = np.arange(len(turn))
        by_place = np.argsort(place[users], kind="stable")
        users, columns = place[users][by_place], columns[by_place]
        rated = np.bincount(users, minlength=len(turn))
        split = len(turn) - int(tasteless.sum())
        starts = [*range(0, split, USERS_AT_ONCE), *range(split, len(turn), USERS_AT_ONCE), len(turn)]
        for start, end in zip(starts[:-1], starts[1:]):
            group = turn[start:end]
            if start >= split:
                # All items score alike, so the first k by id that the user hasn't rated are enough.
                chosen = by_id[: self.k + int(rated[start:end].max())]
            else:
                chosen = np.arange(reach[group].max())
            if len(chosen):
                pairs = slice(*np.searchsorted(users, [start, end]))
                rows, places, scores = self._good(group, items, vectors, chosen, users[pairs] - start, columns[pairs])
                found.append((group[rows], items[chosen[places]], scores))
        self._keep(found)

    def _good(self, group: np.ndarray, items: np.ndarray, vectors: np.ndarray, chosen: np.ndarray,
              users: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``group`` and ``chosen``, and scores, of the pairs that may be among the best."""
        # Filled up to whole words of eight flags.
        width = -(-len(chosen) // 8) * 8
        scores = np.full((len(group), width), -np.inf, np.float32)
        np.matmul(self.vectors[group], vectors[chosen].T, out=scores[:, : len(chosen)])
        if len(users):
            where = np.full(len(items), -1)
            where[chosen] = np.arange(len(chosen))
            columns = where[columns]
            scores[users[columns >= 0], columns[columns >= 0]] = -np.inf
        worst = self.worst[group]
        some = scores[:, : max(FIRST_ITEMS, self.k)]
        if some.shape[1] >= self.k and np.isneginf(worst).any():
            # The k-th best of some items is a bound for the k-th best of all.
            worst = np.maximum(worst, np.partition(some, -self.k, axis=1)[:, -self.k])
        good = scores >= worst[:, None]
        words = np.flatnonzero(good.view(np.uint64))
        crowded = np.bincount(words // (width // 8), minlength=len(group)) > 4 * self.k
        if crowded.any():
            # Of many items with a user's k-th best score, the first k by id are enough.
            equal = scores[crowded, : len(chosen)] == worst[crowded, None]
            by_id = np.argsort(items[chosen])
            late = np.zeros_like(equal)
            late[:, by_id] = np.cumsum(equal[:, by_id], axis=1, dtype=np.int32) > self.k
            good[crowded, : len(chosen)] &= ~(equal & late)
            words = np.flatnonzero(good.view(np.uint64))
        cells = (words[:, None] * 8 + np.arange(8)).ravel()
        cells = cells[good.ravel()[cells]]
        reached = scores.ravel()[cells]
        cells, reached = cells[reached > -np.inf], reached[reached > -np.inf]
        return cells // width, cells % width, reached

    def _keep(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        owners, items, scores = (np.concatenate(side) for side in zip(*found))
        order = np.lexsort((items, -scores, owners))
        owners = owners[order]
        ranks = np.arange(len(owners)) - np.searchsorted(owners, owners) + 1
        kept = ranks <= self.k
        self.owners, self.items, self.scores, self.ranks = owners[kept], items[order][kept], scores[order][kept], ranks[kept]
        full = self.ranks == self.k
        self.worst[self.owners[full]] = self.scores[full]

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch({"user": self.users[self.owners], "rank": self.ranks.astype(np.int32),
                                "item": self.items, "score": self.scores})


def _stream_best(k: int, normalise: bool):
    def factors(entries: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
        rows = entries[row].values
        ids, features = rows.field("id").to_numpy(), rows.field("features")
        vectors = features.flatten().to_numpy().reshape(len(ids), -1)
        if normalise:
            vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
        return ids, vectors

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block of users: its own row, then each block of items after the pairs to leave out."""
        block, best, seen = None, None, None
        for batch in batches:
            places = zip(batch.column("users_block").to_pylist(), batch.column("items_block").to_pylist())
            for row, (here, items_block) in enumerate(places):
                if here != block:
                    if best:
                        yield best.rows()
                    block, best, seen = here, None, None
                if items_block < 0:
                    best = _Best(*factors(batch.column("entries"), row), k)
                elif batch.column("seen")[row].is_valid:
                    pairs = batch.column("seen")[row].values
                    seen = pairs.field("user").to_numpy(), pairs.field("item").to_numpy()
                elif best:
                    best.meet(*factors(batch.column("entries"), row), seen)
                    seen = None
        if best:
            yield best.rows()

    return stream


def top_items(users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None = None,
              normalise: bool = False, users_per_block: int = USERS_PER_BLOCK,
              items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The k best items of every user: ``user``, ``rank`` from 1, ``item``, ``score``.

    ``users`` and ``items`` are factor tables (``id``, ``features``). Pairs in
    ``seen`` (``user``, ``item``, each once, of ids that have factors) are never
    listed. ``normalise`` scores by cosine and not by product. Equal scores go
    by item id.
    """
    n_users, n_items = (max(1, -(-side.count() // size)) for side, size in ((users, users_per_block), (items, items_per_block)))
    none = F.lit(None).cast("array<struct<user: bigint, item: bigint>>").alias("seen")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_users - 1))).alias("users_block")
    rows = _in_blocks(users, n_users).select(F.col("block").alias("users_block"), F.lit(-1).alias("items_block"), "entries", none).union(
        _in_blocks(items, n_items).select(everywhere, F.col("block").alias("items_block"), "entries", none))
    if seen is not None:
        pair = F.struct(F.col("user").cast("long").alias("user"), F.col("item").cast("long").alias("item"))
        grouped = seen.groupBy(_block("user", n_users).alias("users_block"), _block("item", n_items).alias("items_block"))
        rows = rows.unionByName(grouped.agg(F.collect_list(pair).alias("seen")), allowMissingColumns=True)
    # Spark would merge these small partitions, but each is much work.
    dealt = rows.repartition(2 * n_users, "users_block").sortWithinPartitions("users_block", "items_block", F.col("seen").isNull())
    return dealt.mapInArrow(_stream_best(k, normalise), "user long, rank int, item long, score float")


def _label(ranked: DataFrame, dictionary: DataFrame, label: str, idx_col: str, out: str, user_col: str) -> DataFrame:
    lookup = dictionary.select(F.col(idx_col).cast("long").alias("item"), F.col(label).alias(out))
    return ranked.join(lookup, "item").select(F.col("user").cast("int").alias(user_col), "rank", out, "score")


def recommend_ranked(model: FactorModel, dictionary: DataFrame, k: int = 10,
                     user_col: str = "user_id", label: str = "label", idx_col: str = "idx",
                     out: str = "isbn") -> DataFrame:
    """For every trained user, the k best-scoring trained items, one row per rank.

    Columns: ``user_col``, ``rank`` (1-based), ``out`` (the item label),
    ``score``. Already-rated items may appear.
    """
    return _label(top_items(model.user_factors, model.item_factors, k), dictionary, label, idx_col, out, user_col)


def recommend_unseen(model: FactorModel, train: DataFrame, dictionary: DataFrame, k: int = 10,
                     user_col: str = "user_id", item_col: str = "item_idx",
                     label: str = "label", idx_col: str = "idx", out: str = "isbn", **blocks: int) -> DataFrame:
    """Each user's k best-scoring items among those not rated in ``train``.

    A user who rated all items but a few has as many rows as are left.
    """
    seen = train.select(F.col(user_col).alias("user"), F.col(item_col).alias("item")).distinct()
    ranked = top_items(model.user_factors, model.item_factors, k, seen, **blocks)
    return _label(ranked, dictionary, label, idx_col, out, user_col)


def nest(ranked: DataFrame, user_col: str = "user_id", item: str = "isbn",
         score: str = "score", list_col: str = "recommendations") -> DataFrame:
    """One row per user with the ranked items as an array of (item, score).

    Each group holds at most k rows, so collecting it is bounded.
    """
    ordered = F.sort_array(F.collect_list(F.struct("rank", item, score)))
    return (ranked.groupBy(user_col).agg(ordered.alias("_l"))
            .select(user_col, F.transform("_l", lambda s: F.struct(
                s[item].alias(item), s[score].alias(score))).alias(list_col)))


def to_wide(nested: DataFrame, k: int = 10, user_col: str = "user_id",
            list_col: str = "recommendations", item: str = "isbn",
            prefix: str = "recommendation") -> DataFrame:
    """Spread each ranked list over k columns, dropping scores.

    A pure projection (no shuffle): column i holds the item at position i,
    NULL where the list is shorter, so a short list never shifts columns.
    """
    items = F.col(f"{list_col}.{item}")
    return nested.select(user_col, *[F.get(items, i).alias(f"{prefix}{i + 1}") for i in range(k)])


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k.

    A row-number filter lets Spark insert a partial per-group limit before
    the shuffle, so a huge group only ships k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
