"""Feature encodings learned from training rows and applied as SQL stages.

One-hot levels become stock indexer and encoder stages that give sparse vectors, one per
feature, whatever the number of levels; scaling statistics become an ``SQLTransformer``. So
a whole model (encoding, scaling, estimator, output clean-up) is one ``PipelineModel`` that
saves and loads without custom code. Only the levels and the per-column statistics reach
the driver, never rows.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Start of the names of columns that the encoder stages add.
ENCODED = "__level"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def learn_levels(train: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values of each column among training rows, sorted by code point."""
    if not columns:
        return {}
    long = train.select(*[F.col(quote_ident(c)).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "feature", "level"
    )
    distinct = long.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(F.lit(1).alias("one"))
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in distinct.select("feature", "level").collect():
        levels[row.feature].append(row.level)
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_columns(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(feature, level, column name) per encoded level.

    Names are ``<feature>_<level>``; a level whose name equals an earlier one when
    case is ignored (Spark resolves names case-insensitively) gets ``__2``, ``__3``...
    """
    out, seen = [], set()
    for feature, values in levels.items():
        for v in values:
            name, k = f"{feature}_{v}", 1
            while name.lower() in seen:
                k += 1
                name = f"{feature}_{v}__{k}"
            seen.add(name.lower())
            out.append((feature, v, name))
    return out


def one_hot_stages(spark: SparkSession, levels: dict[str, list[str]]) -> tuple[list[Transformer], list[str]]:
    """Stages that add a sparse 0/1 vector per feature, and the vectors' names; NULL or unseen values give zeros.

    Each feature's index column ``__level<i>`` is its number of levels where the value is NULL or unseen.
    """
    known = [c for c, values in levels.items() if values]
    if not known:
        return [], []
    index, vectors = [f"{ENCODED}{i}" for i in range(len(known))], [f"{ENCODED}s{i}" for i in range(len(known))]
    indexers = [StringIndexerModel.from_labels(levels[c], inputCol=c, outputCol=f"{i}i", handleInvalid="keep") for c, i in zip(known, index)]
    # Without the level names, of which the encoder would take no empty one.
    plain = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(f'{i}i' for i in index)}), {', '.join(f'{i}i + 0D AS {i}' for i in index)} FROM __THIS__")
    sizes = spark.createDataFrame([tuple(float(len(levels[c])) for c in known)], index)
    return [*indexers, plain, OneHotEncoder(inputCols=index, outputCols=vectors).fit(sizes)], vectors


def one_hot_long(df: DataFrame, train: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per row of ``df`` and level seen in ``train``: key, feature, level and its 0/1 ``flag``.

    NULL and unseen values have flag 0 at every level. The levels of a feature travel as
    one array, as wide as the columns they stand for, and never reach the driver.
    """

    def long(rows: DataFrame) -> DataFrame:
        texts = [F.col(quote_ident(c)).cast("string").alias(c) for c in columns]
        return rows.select(*key, *texts).unpivot(key, columns, "feature", "value")

    levels = long(train).groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("levels"))
    paired = long(df).join(levels, "feature").select(*key, "feature", "value", F.explode("levels").alias("level"))
    return paired.select(*key, "feature", "level", F.col("value").eqNullSafe(F.col("level")).cast("int").alias("flag"))


def learn_scaling(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (deviation 0 or undefined becomes 1)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(quote_ident(c)).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    stats = {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        stats[c] = (0.0 if m is None else float(m), 1.0 if not s else float(s))
    return stats


def scaling_stage(stats: dict[str, tuple[float, float]], suffix: str = "") -> SQLTransformer:
    """Replaces (or adds, with ``suffix``) each column by (x - mean) / deviation."""
    exprs = []
    for c, (m, s) in stats.items():
        exprs.append(f"(CAST({quote_ident(c)} AS DOUBLE) - ({m!r})) / ({s!r}) AS {quote_ident(c + suffix)}")
    if suffix:
        select = ", ".join(["*"] + exprs)
    else:
        select = "* EXCEPT (" + ", ".join(quote_ident(c) for c in stats) + "), " + ", ".join(exprs)
    return SQLTransformer(statement=f"SELECT {select} FROM __THIS__")


def scale_long(df: DataFrame, key: list[str], stats: dict[str, tuple[float, float]]) -> DataFrame:
    """One row per input row and feature: the standardised value (NULL stays NULL)."""
    cols = list(stats)
    scaled = df.select(
        *key,
        *[((F.col(quote_ident(c)).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in stats.items()],
    )
    return scaled.unpivot(key, cols, "feature", "value")
