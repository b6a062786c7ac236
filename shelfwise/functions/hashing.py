"""Seeded, order-independent split buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(user: Column | str, item: Column | str, seed: int = 42,
                 buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a (user, item) pair.

    The text '<seed>:<user>:<item>' is hashed with MD5; its first eight hex
    digits, read as an unsigned integer, are reduced modulo ``buckets``. All
    rows of a pair get the same bucket on any partitioning.
    """
    user = F.col(user) if isinstance(user, str) else user
    item = F.col(item) if isinstance(item, str) else item
    key = F.concat_ws(":", F.lit(str(seed)), user.cast("string"), item.cast("string"))
    head = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")
