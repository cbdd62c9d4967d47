"""Table profiling: counts, key checks, value frequencies, histograms and column statistics.

Every profile is a grouped aggregate or one wide aggregate, so Spark combines
partial results map-side before any shuffle; a hot value or key costs no more
than a cold one. Wide-to-long reshaping uses ``unpivot`` so one pass serves all
columns. Only per-column results (never rows) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("num_rows"))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Rows against distinct keys (NULL counted as one key), NULL keys and repeated keys."""
    per_key = df.groupBy(F.col(_q(key)).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).alias("num_distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("num_null_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("num_repeated_keys"),
    ).select(
        F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
        "num_distinct_keys", "num_null_keys", "num_repeated_keys",
        (F.col("num_distinct_keys") == F.coalesce("num_rows", F.lit(0))).alias("is_unique"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value with its share of the non-NULL rows, most frequent first."""
    counts = df.where(F.col(_q(column)).isNotNull()).groupBy(_q(column)).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).collect()[0][0] or 0  # one number reaches the driver
    share = (F.col("count") / F.lit(total)) if total else F.lit(None).cast("double")
    return counts.withColumn("share", share).orderBy(F.desc("count"), F.asc(_q(column)))


def describe_nominal(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-NULL count, distinct values, most frequent value and its count.

    Ties for the top value go to the smallest value in code-point order. A column
    with no values reports 0, 0, NULL, NULL.
    """
    spark = df.sparkSession
    long = df.select(*[F.col(_q(c)).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column", "value"
    )
    per_value = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = per_value.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("top_pair"),
    )
    order = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "pos int, column string")
    return (
        order.join(summary, "column", "left")
        .select(
            "column",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
            F.col("top_pair.value").alias("top"),
            (-F.col("top_pair.neg_n")).cast("bigint").alias("freq"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, simple type name, non-NULL count and row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = counts.unpivot(["__rows"], [f"c{i}" for i in range(len(fields))], "slot", "non_null")
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f"c{i}", f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, slot string, column string, data_type string",
    )
    return (
        meta.join(stacked, "slot")
        .select("position", "column", "data_type", F.col("non_null").cast("bigint"), F.col("__rows").alias("num_rows"))
        .orderBy("position")
    )


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width bin counts between the column's min and max; the last bin is closed.

    Empty bins are kept. When min equals max, bin 0 holds every row and all bins
    have lower = upper = min.
    """
    spark = df.sparkSession
    values = df.select(F.col(_q(column)).cast("double").alias("y")).where(F.col("y").isNotNull())
    lo, hi = values.agg(F.min("y"), F.max("y")).collect()[0]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("y") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def data_profile(df: DataFrame) -> DataFrame:
    """Per column: type, NULLs, distinct non-NULL values; min, max, mean, sample stddev for numbers."""
    fields = df.schema.fields
    spark = df.sparkSession
    numeric = set(numeric_columns(df))
    stats = []
    for i, f in enumerate(fields):
        c = F.col(_q(f.name))
        stats.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if f.name in numeric:
            d = c.cast("double")
            stats += [F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}"), F.avg(d).alias(f"m{i}"),
                      F.stddev_samp(d).alias(f"s{i}")]
    wide = df.agg(*stats).collect()[0].asDict()
    long = df.select(*[F.col(_q(f.name)).cast("string").alias(f.name) for f in fields]).unpivot(
        [], [f.name for f in fields], "column", "value"
    )
    distinct = (
        long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.lit(1).alias("one"))
        .groupBy("column").agg(F.count(F.lit(1)).alias("num_distinct"))
    )
    rows = []
    for i, f in enumerate(fields):
        num = f.name in numeric
        rows.append((
            i, f.name, f.dataType.simpleString(), int(wide[f"n{i}"]),
            wide.get(f"lo{i}") if num else None, wide.get(f"hi{i}") if num else None,
            wide.get(f"m{i}") if num else None, wide.get(f"s{i}") if num else None,
        ))
    meta = spark.createDataFrame(
        rows, "pos int, column string, data_type string, num_nulls bigint, min_value double, "
              "max_value double, mean double, stddev double",
    )
    return (
        meta.join(distinct, "column", "left")
        .select("column", "data_type", "num_nulls", F.coalesce("num_distinct", F.lit(0)).cast("bigint").alias("num_distinct"),
                "min_value", "max_value", "mean", "stddev", "pos")
        .orderBy("pos").drop("pos")
    )


def approx_profile(df: DataFrame, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: exact rows and NULLs, approximate distinct count and quartiles.

    One pass with sketches: HyperLogLog++ (relative error ``rsd``) for distinct
    counts and a quantile summary with rank error ``1 / accuracy`` for quartiles.
    """
    cols = numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = F.col(_q(c)).cast("double")
        aggs += [
            F.count_if(F.col(_q(c)).isNull()).alias(f"n{i}"),
            F.approx_count_distinct(F.col(_q(c)), rsd).alias(f"d{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column"),
            F.col("__rows").alias("num_rows"),
            F.col(f"n{i}").cast("bigint").alias("num_nulls"),
            F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
            F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*per_column)))


def approx_group_quantiles(df: DataFrame, group: str, value: str, quantiles: list[float],
                           names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value`` (NULL values left out)."""
    rows = df.where(F.col(_q(value)).isNotNull())
    q = F.percentile_approx(F.col(_q(value)).cast("double"), quantiles, accuracy)
    agg = rows.groupBy(_q(group)).agg(F.count(F.lit(1)).alias("num_rows"), q.alias("__q"))
    return agg.select(_q(group), "num_rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same for the same seed and input.

    Each row gets a pseudo-random key from a hash of the seed and the row's values,
    and the ``n`` smallest keys are kept (a per-partition top-n, then a merge of
    those, never a full sort). Copies of one row share a key, so any tie is between
    identical rows and the result does not depend on partitioning.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(_q(c)) for c in df.columns])
    return df.withColumn("__k", key).orderBy("__k").limit(n).drop("__k")


def preview(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in a repeatable order."""
    return df.orderBy(*order).limit(n)
