"""Document quality by co-training two classifiers that see different things.

The *content* view sees what a text is written with: hashed runs of three bytes.
The *metadata* view sees what is known about a page without reading it: source,
language, length, and counts such as lines, words and the share of capitals, each
in bins. Both start from the same labelled documents. In every round both views
score all unlabelled documents, each labels those that it is surest about in the
whole corpus, and the other view learns from them. At the end both are calibrated on
labelled documents that neither has seen, and a document's score joins their log-odds.

Texts are read and turned into features in tasks. What the driver trains on are rows
of features, ``LABELLED`` labelled ones and ``PASSED_ON`` per view and round at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import held_out, read_columns, store
from shelfwise.llm.words import BORDERS, SPACE, TextBlock, find_words, hash_spans, text_blocks

LABELLED = 4000
ROUNDS = 3
#: Unlabelled documents that a view passes on per round, and their largest share in all, dealt by class as in the labels.
PASSED_ON = 500
LARGEST_SHARE = 0.1
CONTENT_BITS = 11
BINS = 12
NAME_BUCKETS = 64
#: Score from which a document is kept.
THRESHOLD = 0.5

_CAPITAL = np.array([65 <= byte <= 90 for byte in range(256)])
_DIGIT = np.array([48 <= byte <= 57 for byte in range(256)])


class View(NamedTuple):
    """Logistic weights with the offset last, and the slope and offset that calibrate its log-odds."""

    weights: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)


class Classifier(NamedTuple):
    content: View
    metadata: View
    cuts: np.ndarray


def content_features(block: TextBlock) -> np.ndarray:
    """Per text the square roots of its counts of hashed byte triples, scaled to length one."""
    rows, size = len(block.offsets) - 1, 1 << CONTENT_BITS
    data = block.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros((rows, size), dtype=np.float32)
    codes = ((data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA6B ^ data[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - CONTENT_BITS)
    owners = np.repeat(np.arange(rows), np.diff(block.offsets))
    whole = owners[:-2] == owners[2:]
    counts = np.bincount(owners[:-2][whole] * size + codes[whole], minlength=rows * size).reshape(rows, size)
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1)


def page_figures(block: TextBlock) -> np.ndarray:
    """Per text: bytes, words, lines, and shares of capitals, digits, marks, spaces and different words."""
    rows = len(block.offsets) - 1
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
    words = find_words(block)
    hashes = hash_spans(block.data, words.starts, words.ends)
    n_words = np.diff(words.bounds)
    different = np.fromiter((len(np.unique(hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])), dtype=np.int64, count=rows)
    size = np.diff(block.offsets)
    n_lines = count(block.data == 0x0A) + 1
    shares = [count(flags[block.data]) / np.maximum(size, 1) for flags in (_CAPITAL, _DIGIT, BORDERS & ~SPACE, SPACE)]
    return np.stack([size, n_words, n_lines, n_words / n_lines, *shares, different / np.maximum(n_words, 1)], axis=1)


def _name_buckets(names: pa.Array) -> np.ndarray:
    hashes = [hash_spans(block.data, block.offsets[:-1], block.offsets[1:]) for block in text_blocks(names)]
    return (np.concatenate(hashes) % np.uint64(NAME_BUCKETS)).astype(np.int64) if hashes else np.empty(0, dtype=np.int64)


def metadata_features(figures: np.ndarray, names: list[np.ndarray], cuts: np.ndarray) -> np.ndarray:
    """One column per bin of each figure and per bucket of each name; 1 where a document falls."""
    width = len(cuts) * BINS
    features = np.zeros((len(figures), width + NAME_BUCKETS * len(names)), dtype=np.float32)
    rows = np.arange(len(figures))
    for number, own in enumerate(cuts):
        features[rows, number * BINS + np.searchsorted(own, figures[:, number], side="right")] = 1
    for number, buckets in enumerate(names):
        features[rows, width + number * NAME_BUCKETS + buckets] = 1
    return features


def log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features @ weights[:-1] + weights[-1]).astype(np.float64)


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic weights by accelerated gradient steps."""
    weights = np.zeros(features.shape[1] + 1, dtype=np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps if len(labels) else 0):
        ahead = weights + 0.9 * speed
        error = (1 / (1 + np.exp(-log_odds(features, ahead))) - labels).astype(np.float32) / len(labels)
        speed = 0.9 * speed - rate * (np.append(error @ features, error.sum()) + decay * ahead)
        weights = weights + speed
    return weights


#: Documents that a view passes on: their features in both views, and their labels.
Passed = tuple[list[np.ndarray], np.ndarray]


def co_train(views: list[np.ndarray], labels: np.ndarray, surest: Callable[[list[np.ndarray], float], list[Passed]], rounds: int = ROUNDS) -> list[np.ndarray]:
    """The weights of two views after exchanging confident labels.

    ``views`` has each view's features of the labelled documents. ``surest`` gets both
    views' weights and the share of label 1, and returns what each view passes on.
    """
    share = labels.mean() if len(labels) else 0.0
    learned = [([features], [labels]) for features in views]
    for turn in range(rounds + 1):
        weights = [fit_logistic(np.concatenate(features), np.concatenate(known)) for features, known in learned]
        if turn == rounds or not 0 < share < 1:
            break
        for view, (features, found) in enumerate(surest(weights, share)):
            learned[1 - view][0].append(features[1 - view])
            learned[1 - view][1].append(found)
    return weights


def _calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a view's log-odds into honest ones."""
    if not 0 < labels.sum() < len(labels):
        return 1.0, 0.0
    scale = max(float(np.abs(odds).mean()), 1e-6)
    slope, offset = fit_logistic((odds[:, None] / scale).astype(np.float32), labels, rate=0.5).tolist()
    return slope / scale, offset


def _views(batch: pa.RecordBatch, cuts: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per block of texts its first row, and the features of both views."""
    names = [_name_buckets(batch.column(name)) for name in ("source", "lang")]
    for block in text_blocks(batch.column("text")):
        rows = slice(block.first, block.first + len(block.offsets) - 1)
        yield block.first, [content_features(block), metadata_features(page_figures(block), [own[rows] for own in names], cuts)]


def _bin_edges(documents: DataFrame) -> np.ndarray:
    """For each figure of a page the edges between bins that hold about as many of all documents."""

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield pa.record_batch(list(page_figures(block).T), columns)

    columns = [f"figure{number}" for number in range(9)]
    rows = documents.select("text").mapInArrow(figures, ", ".join(f"{name} double" for name in columns))
    edges = rows.approxQuantile(columns, [place / BINS for place in range(1, BINS)], 0.002)
    return np.array([own or [0.0] * (BINS - 1) for own in edges])


def _features_of(documents: DataFrame, chosen: DataFrame, cuts: np.ndarray) -> tuple[pa.Table, list[np.ndarray]]:
    """The rows of ``chosen`` in the order of their ``doc_id``, and both views' features of their texts."""
    others = [name for name in chosen.columns if name != "doc_id"]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, views in _views(batch, cuts):
                part = batch.select(["doc_id", *others]).slice(first, len(views[0]))
                yield pa.record_batch([*part.columns, *[pa.array([row.tobytes() for row in view], pa.binary()) for view in views]], [*part.schema.names, "content", "metadata"])

    kept = "".join(f"{field.name} {field.dataType.simpleString()}, " for field in chosen.select("doc_id", *others).schema)
    # The bound on the rows of ``chosen`` bounds the broadcast.
    rows = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", *others, "text", "source", "lang")
    table = rows.mapInArrow(features, f"{kept}content binary, metadata binary").toArrow().sort_by("doc_id")
    widths = 1 << CONTENT_BITS, len(cuts) * BINS + 2 * NAME_BUCKETS
    return table, [np.frombuffer(b"".join(table[name].to_pylist()), dtype=np.float32).reshape(-1, width) for name, width in zip(("content", "metadata"), widths)]


def _surest_in(documents: DataFrame, labels: DataFrame, cuts: np.ndarray) -> Callable[[list[np.ndarray], float], list[Passed]]:
    """What each view is surest about among all documents that are neither labelled nor held out."""
    spark = documents.sparkSession
    passed: list[set[int]] = [set(), set()]

    def surest(weights: list[np.ndarray], share: float) -> list[Passed]:
        def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, views in _views(batch, cuts):
                    both = [log_odds(features, own) for features, own in zip(views, weights)]
                    yield pa.record_batch([batch.column("doc_id").slice(first, len(both[0])), *both], ["doc_id", "content", "metadata"])

        scored = documents.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "source", "lang").mapInArrow(odds, "doc_id long, content double, metadata double")
        scored = store(scored.join(labels.select("doc_id"), "doc_id", "left_anti"), "log-odds")
        amount = min(PASSED_ON, round(LARGEST_SHARE * scored.count()))
        good = round(share * amount)
        rows = []
        for view, name in enumerate(("content", "metadata")):
            for label, wanted, order in ((1, good, F.desc(name)), (0, amount - good, F.asc(name))):
                first = [row["doc_id"] for row in scored.orderBy(order, "doc_id").limit(wanted + len(passed[view])).select("doc_id").collect()]
                new = [doc_id for doc_id in dict.fromkeys(first) if doc_id not in passed[view]][:wanted]
                passed[view].update(new)
                rows += [(doc_id, view, label) for doc_id in new]
        table, features = _features_of(documents, spark.createDataFrame(rows, "doc_id long, view int, label int"), cuts)
        views, found = table["view"].to_numpy(), table["label"].to_numpy().astype(np.float64)
        return [([own[views == view] for own in features], found[views == view]) for view in (0, 1)]

    return surest


def fit_quality(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Co-train on documents that aren't held out; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    The labelled documents are the first ``LABELLED`` by a hash of their id. Every
    fifth of them only serves for calibration. Without labels every document gets a
    score of one half.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    cuts = _bin_edges(documents)
    sample, views = _features_of(documents, known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED), cuts)
    quality = sample["quality"].to_numpy().astype(np.float64)
    spared = np.arange(len(quality)) % 5 == 4
    weights = co_train([view[~spared] for view in views], quality[~spared], _surest_in(documents, labels, cuts))
    found = [View(own, _calibrate(log_odds(view[spared], own), quality[spared])) for view, own in zip(views, weights)]
    return Classifier(*found, cuts)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_quality(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Per document ``doc_id``, ``score`` (0 to 1, higher is better), ``kept``, and each view's own score.

    Null counts as an empty text. Repeated rows are scored one by one; columns
    other than ``doc_id``, ``text``, ``source`` and ``lang`` are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = model.value
        for batch in batches:
            for first, views in _views(batch, classifier.cuts):
                odds = [
                    view.calibration[0] * log_odds(features, view.weights) + view.calibration[1]
                    for view, features in zip((classifier.content, classifier.metadata), views)
                ]
                joint = _chance((odds[0] + odds[1]) / 2)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, len(joint)),
                        "score": joint,
                        "kept": joint >= THRESHOLD,
                        "content_score": _chance(odds[0]),
                        "metadata_score": _chance(odds[1]),
                    }
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    return rows.mapInArrow(score, "doc_id long, score double, kept boolean, content_score double, metadata_score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every text of the ``documents`` table, learned from the ``labels`` table."""
    documents = read_columns(spark, tables_dir, "documents", "doc_id", "text", "source", "lang")
    return score_quality(documents, fit_quality(documents, read_columns(spark, tables_dir, "labels", "doc_id", "quality")))
