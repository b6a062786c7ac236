"""From raw documents to token-id files, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` that returns a DataFrame.
It is written as Parquet and read back as the next one's ``docs``. All but the last
return the columns of the ``documents`` table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.benchmark_leaks import drop_leaking
from shelfwise.llm.curriculum import mix_sources, order_by_time
from shelfwise.llm.near_copies import group_near_copies
from shelfwise.llm.tables import add_stored_place, read_columns, store
from shelfwise.llm.token_files import report_token_files, write_token_files
from shelfwise.llm.toxicity import fit_toxicity, is_toxic, score_toxicity
from shelfwise.session import new_scratch_path


def _with_others_packed(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *read: str) -> DataFrame:
    """Apply a stage to the columns that it reads; the others travel in one column, where none that it adds can clash with them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in read]
    done = stage(docs.select(*read, F.struct(F.lit(0), *others).alias("others")))
    return done.select(*[name if name in read else F.col(f"others.`{name}`") for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that reach the toxicity threshold of their language."""
    network, thresholds = fit_toxicity(docs, read_columns(spark, tables_dir, "labels", "doc_id", "toxic"))
    return _with_others_packed(docs, lambda rows: score_toxicity(rows, network).where(~is_toxic(thresholds)), "text", "lang")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows that share a ``doc_id`` go or stay together, each different text once. Rows
    without one can't be looked up and all stay.
    """
    kept = group_near_copies(docs).where("kept").select("doc_id")
    named = docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id is null")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold most words of a benchmark item."""
    return drop_leaking(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix of sources asks, in order of training.

    A document that the mix takes twice has two rows.
    """
    return _with_others_packed(docs, lambda rows: order_by_time(mix_sources(rows)), "doc_id", "source", "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token-id files in the stored order of ``docs`` and report what they hold, one row per document row."""
    path = new_scratch_path(spark, "token-ids")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(add_stored_place(docs, "_place"), path, tokenizer_file, metadata=("lang", "source"), order=("_place",))
    return report_token_files(spark.read.parquet(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_curriculum),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is kept in the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
