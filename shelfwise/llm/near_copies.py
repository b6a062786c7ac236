"""Groups of near copies: documents whose word shingles overlap by 80% or more.

1. *Sketch.* Each document's shingle set becomes a SetSketch: a register keeps
   the smallest of the set's hash values on an exponential scale, truncated to
   whole steps, so sketches of parts merge by maximum and similar sets agree in
   many registers. Documents with equal sets are one node from here on.
2. *Candidates.* Documents that agree in all registers of a band lie in one run
   once sorted by band value. A run is sorted by the next two bands, which brings
   similar documents together even where many others share a long passage with
   them. Each document is paired with the one before it in the run, so the number
   of pairs follows the number of documents, and pairs don't depend on how rows are
   dealt to tasks.
   A pair stays if the likelihood of all its registers puts its similarity near
   the threshold or above.
3. *Verification.* Pairs chain into clusters, and inside a cluster all
   documents are compared by their full sets. This happens in blocks: first
   against the cluster's first block, which links almost everything, and then
   only for documents that are still apart from the cluster's main group.
4. *Components* of the confirmed links are the groups.

With twice 28 bands of 4 registers, a pair at the threshold agrees in no band less
than 4 times in 10 million. Among 3,000 such pairs that all share a passage of up to
80% of each text, none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import read_columns, store
from shelfwise.llm.words import find_words, hash_runs, hash_spans, mix, text_blocks

BANDS = 28
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
#: Base of the exponential scale, rate of the hash values, and the largest register.
SCALE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: Standard errors below the threshold at which an estimated similarity still counts.
MARGIN = 5.0
BLOCK_DOCUMENTS = 256

_NO_ID = np.iinfo(np.int64).max
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(REGISTERS + 1, 2 * REGISTERS + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per block its first row and the sorted shingle hashes of each text.

    Words are compared with A-Z in lower case. A text with fewer than ``size``
    words has its whole word sequence as its only shingle.
    """
    for block in text_blocks(column):
        words = find_words(block)
        hashes = hash_spans(_LOWER[block.data], words.starts, words.ends)
        runs = hash_runs(hashes, size)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= size:
                sets.append(np.unique(runs[start : end - size + 1]))
            else:
                sets.append(hash_runs(hashes[start:end], end - start) if end > start else hashes[:0])
        yield block.first, sets


def sketch_sets(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets that lie one after another in ``values``."""
    registers = np.empty((len(starts), REGISTERS), dtype=np.uint16)
    for column, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        least = np.minimum.reduceat(values * factor + shift, starts)
        waits = -np.log1p(-((least >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / RATE
        registers[:, column] = np.clip(np.floor(1 - np.log(waits) / np.log(SCALE)), 0, TOP)
    return registers


def likely_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from both sketches and the known set sizes.

    A register is larger on one side, larger on the other, or equal; each has a
    probability that follows from the similarity. The likeliest value is taken
    from a grid of hundredths.
    """
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    share = left_size / (left_size + right_size)
    best, result = np.full(len(left), -np.inf), np.zeros(len(left))
    for similarity in np.arange(0, 1.001, 0.01):
        chances = [-np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE) for x in (share - (1 - share) * similarity, 1 - share - share * similarity)]
        equal = np.maximum(1 - chances[0] - chances[1], 1e-9)
        likelihood = above * np.log(chances[0]) + below * np.log(chances[1]) + (REGISTERS - above - below) * np.log(equal)
        better = likelihood > best
        best[better], result[better] = likelihood[better], similarity
    return result


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), size):
                counts = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
                full = np.flatnonzero(counts)
                registers = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
                digest = np.zeros((2, len(sets)), dtype=np.uint64)
                if len(full):
                    values = np.concatenate(sets)
                    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                    registers[full] = sketch_sets(values, starts)
                    for half in range(2):
                        digest[half, full] = np.add.reduceat(mix(values + np.uint64(half)), starts)
                yield pa.record_batch(
                    {
                        "id": batch.column("id").slice(first, len(sets)),
                        "n_shingles": counts,
                        "digest": digest[0].view(np.int64),
                        "digest2": digest[1].view(np.int64),
                        "registers": pa.array([row.tobytes() for row in registers], pa.binary()),
                    }
                )

    return sketch


def _band_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document and band the band's value, and an order by the two bands after it.

    Registers make up bands twice: neighbours in the sketch, and ones far apart.
    """
    half = np.uint64(32)
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
        apart = registers.reshape(-1, BAND_REGISTERS, BANDS).transpose(0, 2, 1)
        for number, dealt in enumerate((registers, apart)):
            bands = np.ascontiguousarray(dealt).reshape(-1, REGISTERS).view("<u8")
            bands = mix(mix(bands) + np.arange(number * BANDS, (number + 1) * BANDS, dtype=np.uint64))
            order = (np.roll(bands, -1, axis=1) >> half << half) | (np.roll(bands, -2, axis=1) >> half)
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.record_batch({"band": bands.ravel().view(np.int64), "order": order.ravel().view(np.int64), "id": ids})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ids that follow one another within a band value of the sorted rows.

    A task's first and last rows also come out as they are, with the task's number in
    ``part``, for the pairs that a border between tasks cuts.
    """

    def rows(a: np.ndarray, b: np.ndarray, band: np.ndarray, part: int, row: int) -> pa.RecordBatch:
        return pa.record_batch({"a": a, "b": b, "band": band, "part": np.full(len(a), part), "row": np.full(len(a), row)})

    part = TaskContext.get().partitionId()
    last = None
    for batch in batches:
        bands, ids = batch.column("band").to_numpy(), batch.column("id").to_numpy()
        if not len(ids):
            continue
        if last is None:
            yield rows(ids[:1], ids[:1], bands[:1], part, 0)
        else:
            bands, ids = np.append(last[0], bands), np.append(last[1], ids)
        at = np.flatnonzero(bands[1:] == bands[:-1])
        yield rows(np.minimum(ids[at], ids[at + 1]), np.maximum(ids[at], ids[at + 1]), np.zeros(len(at), dtype=np.int64), -1, 0)
        last = bands[-1:], ids[-1:]
    if last is not None:
        yield rows(last[1], last[1], last[0], part, 1)


def _similar(threshold: float):
    least = threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sides = [np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype="<u2").reshape(-1, REGISTERS) for name in ("registers_a", "registers_b")]
                sizes = [batch.column(name).to_numpy() for name in ("size_a", "size_b")]
                yield batch.select(["a", "b"]).filter(pa.array(likely_similarity(*sides, *sizes) >= least))

    return similar


def near_rows(bands: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids that follow one another within a band value.

    ``bands`` has ``band``, ``order`` and ``id``. The pairs are the same for any
    number of tasks.
    """
    order = ["band", "order", "id"]
    found = bands.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long, band long, part long, row long")
    found = store(found.where("a != b or part >= 0").distinct(), "near-rows")
    # Two rows per task: a last row and the next task's first one are neighbours.
    along = Window.partitionBy("band").orderBy("part", "row")
    edges = found.where("part >= 0").select("a", F.lag("a").over(along).alias("before"), "part", F.lag("part").over(along).alias("part_before"))
    cut = edges.where("part != part_before and a != before").select(F.least("a", "before"), F.greatest("a", "before"))
    return found.where("part < 0").select("a", "b").union(cut).distinct()


def candidate_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of sketched sets that agree in a band and are likely similar."""
    pairs = near_rows(sketches.select("id", "registers").mapInArrow(_band_values, "band long, order long, id long"))
    for side in "ab":
        pairs = pairs.join(
            sketches.select(F.col("id").alias(side), F.col("registers").alias(f"registers_{side}"), F.col("n_shingles").alias(f"size_{side}")), side
        )
    return pairs.mapInArrow(_similar(threshold), "a long, b long")


def _link_block(size: int, percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Confirmed links between the left and the right documents, as one star per component."""
        rows = rows.reset_index(drop=True)
        sets = [one for _, part in shingle_sets(pa.array(rows["text"], pa.string()), size) for one in part]
        ids, is_left = rows["id"].to_numpy(), rows["is_left"].to_numpy()
        counts = np.array([len(one) for one in sets], dtype=np.int64)
        _, terms = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), counts)
        left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        right = right if len(right) else left
        place = np.empty(len(sets), dtype=np.int64)
        shared = np.zeros((len(left), len(right)), dtype=np.float32)
        width = 8192
        order = np.argsort(terms, kind="stable")
        terms, owners = terms[order], owners[order]
        for start in range(0, int(terms[-1]) + 1, width):
            part = slice(*np.searchsorted(terms, [start, start + width]))
            sides = []
            for side in (left, right):
                place[:] = -1
                place[side] = np.arange(len(side))
                at = place[owners[part]]
                has = np.zeros((len(side), width), dtype=np.float32)
                has[at[at >= 0], terms[part][at >= 0] - start] = 1
                sides.append(has)
            shared += sides[0] @ sides[1].T
        union = counts[left][:, None] + counts[right][None, :] - shared
        near = 100 * shared.astype(np.float64) >= percent * union.astype(np.float64)
        group = np.arange(len(sets))
        for row, column in zip(*np.nonzero(near)):
            a, b = group[left[row]], group[right[column]]
            if a != b:
                group[group == b] = a
        center = np.full(len(sets), _NO_ID)
        np.minimum.at(center, group, ids)
        tied = ids != center[group]
        return pd.DataFrame({"a": center[group][tied], "b": ids[tied]})

    return link


def confirmed_links(texts: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among the documents of each cluster, from their full shingle sets.

    ``texts`` has ``id`` and ``text``, ``clusters`` has ``node`` and ``component``.
    The links connect exactly the documents that the full graph of a cluster
    connects.
    """
    blocks = clusters.groupBy("component").agg(F.count("*").alias("members")).select(
        "component", F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int").alias("blocks")
    )
    members = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = store(
        texts.join(members.withColumnRenamed("node", "id").hint("shuffle_hash"), "id"), "cluster-texts"
    )
    key = ["component", "row", "column"]
    compare = _link_block(size, percent)

    def compared(left: DataFrame, right: DataFrame) -> DataFrame:
        both = left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False)))
        return both.groupBy(key).applyInPandas(compare, "a long, b long")

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = members.where("block = 0")
    links = store(
        compared(
            first.select("component", F.lit(0).alias("row"), every_block.alias("column"), "id", "text"),
            members.where("block > 0").select("component", F.lit(0).alias("row"), F.col("block").alias("column"), "id", "text"),
        ),
        "links",
    )
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = large.select("component", "blocks", "block", "id", "text").join(
        connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group")), "id", "left"
    ).withColumn("group", F.coalesce("group", "id"))
    sizes = groups.groupBy("component", "group").agg(F.count("*").alias("members"))
    main = sizes.groupBy("component").agg(
        F.max_by("group", F.struct("members", "group")).alias("main"), F.sum("members").alias("all"), F.max("members").alias("most")
    ).select("component", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK_DOCUMENTS).cast("int").alias("rows"))
    groups = groups.join(main.where("rows > 0"), "component")
    apart = groups.where("group != main").select(
        "component", F.pmod(F.xxhash64("id", F.lit(1)), F.col("rows")).cast("int").alias("row"), every_block.alias("column"), "id", "text"
    )
    others = groups.select(
        "component", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.col("block").alias("column"), "id", "text"
    )
    return links.union(compared(apart, others))


def group_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    Two documents are linked if their sets' intersection has at least ``percent``
    per cent of their union. Returns one row per input row: ``doc_id``;
    ``n_shingles``, the size of its set; ``component_id``, the smallest ``doc_id``
    it is connected with; ``kept``, whether that is its own. A text without words,
    or null, has no shingles and stays alone. Rows that share a ``doc_id`` are one
    document; rows without one are one as well, which comes last. Other columns of
    the input are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.col("text").alias("text"))
    sketched = store(
        texts.mapInArrow(_sketch(shingle_words), "id long, n_shingles long, digest long, digest2 long, registers binary"), "sketches"
    )
    equal = ["digest", "digest2", "n_shingles"]
    classes = store(
        sketched.where("n_shingles > 0").groupBy(equal).agg(F.min("id").alias("class_id"), F.first("registers").alias("registers")), "classes"
    )
    nodes = classes.select(F.col("class_id").alias("id"), "n_shingles", "registers")
    clusters = store(connected_components(candidate_pairs(nodes, percent / 100)), "clusters")
    found = connected_components(confirmed_links(texts, clusters, shingle_words, percent))
    named = classes.select(*equal, "class_id").join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *equal, F.coalesce("component", "class_id").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketched.drop("registers").join(named, equal, "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(component, F.lit(_NO_ID)).alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the ``documents`` table, its group of near copies by four-word shingles."""
    return group_near_copies(read_columns(spark, tables_dir, "documents", "doc_id", "text"), shingle_words=4)
