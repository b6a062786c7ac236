"""Groups of equal documents, found by radix partitioning from the first byte on.

Documents are split by successive digits of their normalised text, as an MSD
radix sort does, and each group again by the next digit, until it has one
member or its text has ended. Members of an ended group are equal byte by byte;
no digest decides. The text's length is the first digit of all, and the byte
digits grow from 64 bytes sixteenfold each time, so the number of passes follows
the logarithm of the longest text.

Only groups with two or more members go on to the next pass, and only their rest
of the text is kept. Counting a group adds up inside each task first, so a group
with a third of all documents sends one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_columns, store

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"

_NO_ID = (1 << 63) - 1


def without_white_space(text: Column) -> Column:
    """The text after deleting every character of ``[\\x20\\x09-\\x0D]``."""
    return reduce(lambda left, char: F.replace(left, F.lit(char)), WHITE_SPACE, text)


def group_exact_copies(documents: DataFrame) -> DataFrame:
    """Find documents whose texts are equal apart from white space.

    Returns one row per input row: ``doc_id``; ``keep_id``, the ``doc_id`` of the
    copy that stays (most characters in the original text, then smallest id);
    ``group_size``; ``kept``; ``text_sha256`` of the normalised text. Null counts
    as an empty text. Rows that share a ``doc_id`` stay rows of their own, and
    one of them at least stays; rows without a ``doc_id`` give way to others.
    Other columns of the input are ignored.
    """
    normal = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.coalesce("text", F.lit("")).alias("original"),
    ).select("id", F.char_length("original").alias("chars"), without_white_space(F.col("original")).alias("normal"))
    rows = normal.select(
        "id", "chars", F.sha2("normal", 256).alias("text_sha256"), F.octet_length("normal").alias("left"),
        F.lit(0).cast("long").alias("group"), F.col("normal").cast("binary").alias("rest"),
    )
    width, finished = FIRST_DIGIT_BYTES, []
    while True:
        digit = ["group", "left", "digit"]
        rows = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = (
            rows.groupBy(digit)
            .agg(F.count("*").alias("group_size"), F.max(F.struct("chars", (-F.col("id")).alias("id"))).alias("best"))
            .where("group_size > 1")
            .select(*digit, "group_size", (-F.col("best.id")).alias("keep_id"), F.monotonically_increasing_id().alias("next"))
        )
        is_open = F.col("group_size").isNotNull() & (F.col("left") > width)
        parted = store(
            rows.join(store(groups, "copy-groups").hint("merge"), digit, "left").select(
                "id", "chars", "text_sha256", "group_size", "keep_id", is_open.alias("open"),
                (F.col("left") - width).alias("left"), F.col("next").alias("group"),
                F.when(is_open, F.substring(F.col("rest"), width + 1, (1 << 31) - 1 - width)).alias("rest"),
            ),
            "copies",
        )
        finished.append(parted.where("not open"))
        rows = parted.where("open").select("id", "chars", "text_sha256", "left", "group", "rest")
        if rows.isEmpty():
            break
        width *= DIGIT_GROWTH
    keep_id = F.coalesce("keep_id", "id")
    return reduce(DataFrame.unionByName, finished).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        F.nullif(keep_id, F.lit(_NO_ID)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("id") == keep_id).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the ``documents`` table, its group of equal texts and the copy that stays."""
    return group_exact_copies(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
