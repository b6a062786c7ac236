"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter triple is bound into one
vector by shifting the second letter's vector by one place, the third's by two,
and multiplying all three. A document's profile bundles (adds up) the vectors of
its triples, a language's profile bundles those of its documents, each scaled to
length one. A text has the language whose profile is nearest by cosine, after
what all languages have in common is taken out of both.

Everything but letters counts as one border between words, which has a vector
like a letter's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import held_out, read_columns
from shelfwise.llm.words import TextBlock, mix, text_blocks

DIMENSIONS = 1024
UNKNOWN = "und"
#: Letter triples whose vectors are held at a time.
TRIPLES_AT_ONCE = 4096
#: Labelled documents that a language's profile is learned from, at most. Up to 1000, Spark
#: picks them in every task before it shuffles, so a frequent language isn't gathered.
SAMPLE_PER_LANGUAGE = 1000

_CODE_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point that is a letter, as itself; 0 for all others."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(0x110000)], dtype=np.uint32)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vector of each letter, always the same for a code point."""
    words = mix(codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def letter_triples(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples of a block's lower-case texts as numbers, and the text of each."""
    begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")
    letters = _letters()[codes]
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    # A border stands before and after each text, and at most one between two words.
    borders = np.stack([begins[:-1], begins[1:]], axis=1).ravel()
    letters, rows = np.insert(letters, borders, 0), np.insert(rows, borders, np.repeat(np.arange(len(begins) - 1), 2))
    kept = np.append(True, (letters[1:] != 0) | (letters[:-1] != 0) | (rows[1:] != rows[:-1]))
    letters, rows = letters[kept].astype(np.int64), rows[kept]
    if len(letters) < 3:
        return letters[:0], rows[:0]
    triples = letters[:-2] << 2 * _CODE_BITS | letters[1:-1] << _CODE_BITS | letters[2:]
    whole = (rows[:-2] == rows[2:]) & (triples != 0)
    return triples[whole], rows[:-2][whole]


def bind(triples: np.ndarray) -> np.ndarray:
    """The vectors of letter triples."""
    mask = (1 << _CODE_BITS) - 1
    codes, places = np.unique(np.stack([triples >> 2 * _CODE_BITS, triples >> _CODE_BITS & mask, triples & mask]), return_inverse=True)
    first, second, third = places.reshape(3, -1)
    vectors = letter_vectors(codes)
    return vectors[first] * np.roll(vectors, 1, axis=1)[second] * np.roll(vectors, 2, axis=1)[third]


def profiles(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Per block its first row and the profile of each text, scaled to length one; zero without letters."""
    for block in text_blocks(pc.utf8_lower(column)):
        count = len(block.offsets) - 1
        triples, rows = letter_triples(block)
        known, places = np.unique(triples, return_inverse=True)
        bundles = np.zeros((count, DIMENSIONS), dtype=np.float32)
        order = np.argsort(places, kind="stable")
        places, rows = places[order], rows[order]
        for start in range(0, len(known), TRIPLES_AT_ONCE):
            part = slice(*np.searchsorted(places, [start, start + TRIPLES_AT_ONCE]))
            vectors = bind(known[start : start + TRIPLES_AT_ONCE]).astype(np.float32)
            counts = np.bincount(rows[part] * len(vectors) + places[part] - start, minlength=count * len(vectors))
            bundles += counts.reshape(count, -1).astype(np.float32) @ vectors
        lengths = np.linalg.norm(bundles, axis=1, keepdims=True)
        yield block.first, bundles / np.maximum(lengths, 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sum of profiles per language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names, places = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        for first, found in profiles(batch.column("text")):
            own = places[first : first + len(found)]
            for place in np.unique(own):
                name = str(names[place])
                sums[name] = sums.get(name, 0) + found[own == place].sum(axis=0, dtype=np.float64)
    yield _sums(list(sums), list(sums.values()))


def _sums(names: list, vectors: list) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.array(names, pa.string()), "profile": pa.array([v.tobytes() for v in vectors], pa.binary())})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, name = np.zeros(DIMENSIONS), None
    for batch in batches:
        for name, vector in zip(batch.column("lang").to_pylist(), batch.column("profile").to_pylist()):
            total += np.frombuffer(vector)
    yield _sums([name], [total])


def language_profiles(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of labelled documents in order, and their profiles of length one.

    Needs ``doc_id``, ``text`` and ``lang``; rows without an id or a language are
    left out. A language is learned from the ``SAMPLE_PER_LANGUAGE`` documents that
    come first by a hash of their id. The result has one vector per language.
    """
    schema = "lang string, profile binary"
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        documents.where("lang is not null and doc_id is not null").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("doc_id").distinct()
    )
    # Its size is bounded by the number of languages.
    labelled = documents.where("lang is not null").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    rows = sorted(labelled.mapInArrow(_bundle, schema).groupBy("lang").applyInArrow(_merge, schema).collect())
    found = np.array([np.frombuffer(row.profile) for row in rows]).reshape(len(rows), DIMENSIONS)
    return [row.lang for row in rows], found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def identify_languages(documents: DataFrame, languages: list[str], known: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``doc_id`` and ``held_out`` of each document.

    ``score`` is the cosine with the language's profile, 0 to 1. A text that is
    null or has no letter gets ``und`` and 0, and so does every text if no
    language was learned. Repeated rows are judged one by one.
    """
    common = known.mean(axis=0) if len(known) > 1 else np.zeros(DIMENSIONS)
    apart = known - common
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
    names = np.array([*languages, UNKNOWN], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in profiles(batch.column("text")):
                best = np.full(len(found), len(names) - 1)
                scores = np.zeros(len(found))
                if len(known):
                    lettered = found.any(axis=1)
                    best[lettered] = ((found[lettered] - common) @ apart.T).argmax(axis=1)
                    scores[lettered] = np.clip((found[lettered] * known[best[lettered]]).sum(axis=1), 0, 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, len(found)),
                        "held_out": batch.column("held_out").slice(first, len(found)),
                        "lang_pred": pa.array(names[best], pa.string()),
                        "score": scores,
                    }
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table, learned from those not held out."""
    documents = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return identify_languages(documents, *language_profiles(documents.where(~held_out(F.col("doc_id")))))
