"""Repeatable train/test assignment by a hash of the row key.

A row is a test row when the first 8 hex digits of ``md5("<seed>:<key>")``, read as
an unsigned 32-bit number, fall below ``test_share * 2^32`` (429496730 for 10%).
The assignment depends only on the key and the seed: rows sharing a key land on
the same side, and partitioning or row order never changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE = 0.1


def key_hash(key: Column | str, seed: int | str = SEED) -> Column:
    """Unsigned 32-bit hash of ``"<seed>:<key>"`` (key in decimal) from its md5."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def test_threshold(share: float = TEST_SHARE) -> int:
    return int(-(-share * 2**32 // 1))  # ceil(share * 2^32); 429496730 for 10%


def is_test(key: Column | str, seed: int | str = SEED, share: float = TEST_SHARE) -> Column:
    """True for test rows, False for training rows, NULL when the key is NULL."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNotNull(), key_hash(k, seed) < F.lit(test_threshold(share)))


def mark_split(df: DataFrame, key: str, seed: int | str = SEED, share: float = TEST_SHARE) -> DataFrame:
    """Rows with a non-NULL key and an ``is_test`` flag."""
    return df.where(F.col(key).isNotNull()).withColumn("is_test", is_test(key, seed, share))
