"""Model fitting with ``pyspark.ml`` estimators, as whole ``PipelineModel``s.

Objectives and how they map to Spark's estimators (n training rows):

* least squares with intercept: with every level of a category kept, many coefficient
  sets fit equally well. The one with the smallest sum of squares counts, so each
  category's effects sum to 0 and a missing category means an average one. One pass over
  the rows gathers means and covariances; the driver solves for them from their eigenvectors.
  Beyond ``MOST_CORRELATED`` features, where that matrix gets too large, L-BFGS finds a fit
  and its level effects are centred.
* ridge, ``sum (y - b - w.x)^2 + alpha * |w|^2``: Spark scales the label by its
  population deviation before applying the penalty, so ``regParam`` is
  ``alpha * std_pop(y) / n`` with ``standardization=False``.
* logistic, ``sum logloss + 1/2 |w|^2``: ``regParam = 1 / n``, solved by L-BFGS to a
  tight tolerance (every pass is one distributed aggregation).
* ridge classifier: ridge on labels -1/+1, class 1 when the score is above 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import fresh_dir
from lakeloom.models.encoding import (
    ENCODED,
    learn_levels,
    learn_scaling,
    one_hot_columns,
    one_hot_stages,
    quote_ident,
    quote_text,
    scaling_stage,
)

FEATURES = "__features"
#: Features up to which least squares works on their correlation matrix (Spark's own limit for normal equations).
MOST_CORRELATED = 4096
#: Numbers that a task multiplies at a time.
MOST_NUMBERS = 1 << 22


@dataclass
class FittedModel:
    """A fitted pipeline with what is needed to describe, save and compare it."""

    name: str
    model: PipelineModel
    numeric: list[str]
    categorical: list[str]
    feature_names: list[str]
    params: dict[str, str] = field(default_factory=dict)
    kind: str = "regression"  # regression or classification
    one_hot: list[tuple[str, str, str]] = field(default_factory=list)  # (feature, level, column name)
    weights: list[float] = field(default_factory=list)  # the intercept, then one weight per feature
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)  # mean and deviation of standardised numbers

    def transform(self, df: DataFrame) -> DataFrame:
        return score(self.model, df)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted (or reloaded) model; classifiers give ``probability`` of class 1 and a 0/1 ``prediction``.

    Outputs are NULL for rows with a NULL numeric feature.
    """
    out = model.transform(df)
    if "__probability" in out.columns:
        p = F.when(F.col("__probability").isNotNull(), vector_to_array(F.col("__probability"))[1])
        out = out.withColumn("probability", p).withColumn("prediction", (p > 0.5).cast("int"))
    return out.drop(*[c for c in out.columns if c in ("__probability", "__raw", "__class", FEATURES) or c.startswith(ENCODED)])


def without_summary(model, spark: SparkSession):
    """A copy of a fitted model without its training summary.

    The summary holds the training session; keeping it inside a model that is
    shipped to tasks would tie scoring to that session object. A model read back
    from storage carries no summary.
    """
    path = fresh_dir(spark, "fitted-stage")
    model.write().overwrite().save(path)
    return type(model).load(path)


def feature_stages(spark: SparkSession, numeric: list[str], levels: dict[str, list[str]]) -> list[Transformer]:
    """Stages from raw columns to one vector: the numbers, then a 0/1 place per level."""
    encoders, vectors = one_hot_stages(spark, levels)
    return [*encoders, VectorAssembler(inputCols=[*numeric, *vectors], outputCol=FEATURES, handleInvalid="keep")]


def linear_sql(numeric: list[str], one_hot: list[tuple[str, str, str]], weights: list[float]) -> str:
    """The intercept plus all weighted features as SQL; a NULL number gives NULL, a NULL or unseen level adds nothing."""
    terms = [f"({weights[0]!r}D)"] + [f"({w!r}D) * CAST({quote_ident(c)} AS DOUBLE)" for c, w in zip(numeric, weights[1:])]
    effects: dict[str, list[str]] = {}
    for (feature, level, _), w in zip(one_hot, weights[1 + len(numeric) :]):
        effects.setdefault(feature, []).append(f"WHEN {quote_text(level)} THEN ({w!r}D)")
    terms += [f"CASE {quote_ident(c)} {' '.join(whens)} ELSE 0D END" for c, whens in effects.items()]
    return " + ".join(terms)


def moments(rows: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, means, and covariances of all numbers in the vector and number ``columns``, in one pass over ``rows``.

    Each partition adds up products of its rows, a bounded number of rows at a time, and
    Spark adds the partitions' sums line by line. Values count from those of a first row,
    so that large numbers that vary little keep their digits.
    """
    both = VectorAssembler(inputCols=columns, outputCol="__both").transform(rows).select("__both")
    first = both.first()
    if first is None:
        raise ValueError("there are no complete rows to fit a model on")
    start = np.nan_to_num(first[0].toArray())
    width = len(start)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            numbers = batch.column("x").flatten().to_numpy().reshape(-1, width)
            for part in np.array_split(numbers, 1 + numbers.size // MOST_NUMBERS):
                part = np.column_stack([np.ones(len(part)), part - start])
                total += part.T @ part
        if total[0, 0]:
            lines = [total[i, i:] for i in range(width + 1)]
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(width + 1), pa.int32()), "sums": pa.array(lines, pa.list_(pa.float64()))})

    def add_lines(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": parts["line"].iloc[:1], "sums": [np.sum(parts["sums"].tolist(), axis=0)]})

    sums = both.select(vector_to_array("__both").alias("x")).mapInArrow(add_up, "line int, sums array<double>")
    total = np.zeros((width + 1, width + 1))
    for row in sums.groupBy("line").applyInPandas(add_lines, "line int, sums array<double>").collect():
        total[row.line, row.line :] = total[row.line :, row.line] = row.sums
    n, shift = int(total[0, 0]), total[0, 1:] / total[0, 0]
    return n, start + shift, (total[1:, 1:] - n * np.outer(shift, shift)) / max(n - 1, 1)


def smallest_least_squares(rows: DataFrame, target: str) -> list[float]:
    """Intercept and weights of the least-squares fit of ``target`` on the vectors ``FEATURES``, with the smallest sum of squared weights.

    Rows are read once, for their ``moments``. Eigenvectors of the correlation matrix with
    eigenvalue 0 are the combinations of features that no row varies in; the part of the
    solution along them is taken out again on the features' own scale.
    """
    count, mean, covariance = moments(rows, [FEATURES, target])
    if count < 2:
        return [float(mean[-1]), *np.zeros(len(mean) - 1).tolist()]
    deviation = np.sqrt(np.maximum(np.diag(covariance), 0))
    scales = np.where(deviation > 0, deviation, 1.0)
    matrix = np.nan_to_num(covariance / np.outer(scales, scales))
    varies = deviation[:-1] > 0
    scale = scales[:-1]
    own = matrix[:-1, :-1] * np.outer(varies, varies)
    values, vectors = np.linalg.eigh(own)
    real = values > 1e-10 * max(len(values), 1)
    solution = vectors[:, real] @ ((vectors[:, real].T @ (matrix[:-1, -1] * varies)) / values[real]) * deviation[-1] / scale
    if not real.all():
        free = np.linalg.qr(vectors[:, ~real] / scale[:, None])[0]
        solution = solution - free @ (free.T @ solution)
    return [float(mean[-1] - mean[:-1] @ solution), *solution.tolist()]


def _centred_stage(levels: dict[str, list[str]], numbers: int, weights: list[float]) -> SQLTransformer:
    """Adds each category's mean effect where its value is NULL or unseen, as if all effects summed to 0."""
    terms, at = ["prediction"], numbers
    for i, values in enumerate(v for v in levels.values() if v):
        terms.append(f"CASE WHEN {ENCODED}{i} = {len(values)} THEN ({float(np.mean(weights[at : at + len(values)]))!r}D) ELSE 0D END")
        at += len(values)
    return SQLTransformer(statement=f"SELECT * EXCEPT (prediction), {' + '.join(terms)} AS prediction FROM __THIS__")


def _null_prediction_stage(numeric: list[str], columns: list[str]) -> SQLTransformer:
    """NULL outputs when any numeric input is NULL (the assembler keeps them as NaN)."""
    missing = " OR ".join(f"{quote_ident(c)} IS NULL" for c in numeric) or "false"
    sel = ", ".join(f"CASE WHEN {missing} THEN NULL ELSE {quote_ident(c)} END AS {quote_ident(c)}" for c in columns)
    keep = "* EXCEPT (" + ", ".join(quote_ident(c) for c in columns) + ")"
    return SQLTransformer(statement=f"SELECT {keep}, {sel} FROM __THIS__")


def label_std_pop(train: DataFrame, label: str) -> tuple[float, int]:
    row = train.agg(F.stddev_pop(F.col(label).cast("double")).alias("s"), F.count(F.lit(1)).alias("n")).collect()[0]
    return float(row.s or 0.0), int(row.n)


def fit_regression(train: DataFrame, label: str, numeric: list[str], categorical: list[str], name: str,
                   alpha: float = 0.0, log_label: bool = False) -> FittedModel:
    """Least squares (``alpha`` 0) or ridge on numbers plus one-hot levels learned from ``train``.

    With ``log_label`` the fit is to ln(label) and the model predicts exp of the fit.
    """
    levels = learn_levels(train, categorical)
    one_hot = one_hot_columns(levels)
    names = [*numeric, *[n for _, _, n in one_hot]]
    y = F.log(F.col(label).cast("double")) if log_label else F.col(label).cast("double")
    fit_rows = train.withColumn("__target", y)
    stages = feature_stages(train.sparkSession, numeric, levels)
    vectors = PipelineModel(stages).transform(fit_rows)
    reg, solver = 0.0, "correlations"
    if alpha == 0.0 and len(names) <= MOST_CORRELATED:
        weights = smallest_least_squares(vectors.select(FEATURES, "__target"), "__target")
        stages = [SQLTransformer(statement=f"SELECT *, {linear_sql(numeric, one_hot, weights)} AS prediction FROM __THIS__")]
    else:
        if alpha > 0:
            std, n = label_std_pop(fit_rows, "__target")
            reg = alpha * std / n if n else 0.0
        solver = "normal" if len(names) <= MOST_CORRELATED else "l-bfgs"
        lr = LinearRegression(featuresCol=FEATURES, labelCol="__target", predictionCol="prediction", solver=solver, maxIter=1000, tol=1e-9,
                              regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True)
        fitted = without_summary(lr.fit(vectors), train.sparkSession)
        weights = [float(fitted.intercept), *fitted.coefficients.toArray().tolist()]
        stages.append(fitted)
        if alpha == 0.0:
            stages.append(_centred_stage(levels, len(numeric), weights[1:]))
    if log_label:
        stages.append(SQLTransformer(statement="SELECT * EXCEPT (prediction), exp(prediction) AS prediction FROM __THIS__"))
    stages.append(_null_prediction_stage(numeric, ["prediction"]))
    params = {"solver": solver, "alpha": repr(alpha), "regParam": repr(reg), "log_label": str(log_label),
              "features": ",".join(names)}
    return FittedModel(name, PipelineModel(stages), list(numeric), list(categorical), names, params, "regression", one_hot, weights)


def fit_logistic(train: DataFrame, label: str, numeric: list[str], categorical: list[str], name: str,
                 scaled: bool = False, c: float = 1.0, scaling_rows: DataFrame | None = None) -> FittedModel:
    """Binary logistic regression minimising ``c * sum logloss + 1/2 |w|^2``, intercept unpenalised.

    With ``scaled`` the numeric features are standardised inside the model, with the
    statistics of ``scaling_rows`` (by default the rows it is fitted on). Outputs ``probability`` (of class 1) and ``prediction`` (0/1).
    """
    levels = learn_levels(train, categorical)
    one_hot = one_hot_columns(levels)
    names = [*numeric, *[n for _, _, n in one_hot]]
    scaling = learn_scaling(train if scaling_rows is None else scaling_rows, numeric) if scaled and numeric else {}
    stages: list[Transformer] = [scaling_stage(scaling)] if scaling else []
    stages += feature_stages(train.sparkSession, numeric, levels)
    n = train.count()
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=1.0 / (c * n) if n else 0.0,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=500,
                            tol=1e-9, probabilityCol="__probability", rawPredictionCol="__raw",
                            predictionCol="__class", family="binomial")
    prepared = Pipeline(stages=stages).fit(train)
    fitted = without_summary(lr.fit(prepared.transform(train.withColumn(label, F.col(label).cast("double")))), train.sparkSession)
    model = PipelineModel(stages=list(prepared.stages) + [fitted, _null_prediction_stage(numeric, ["__probability"])])
    params = {"C": repr(c), "regParam": repr(1.0 / (c * n) if n else 0.0), "scaled": str(scaled),
              "features": ",".join(names)}
    weights = [float(fitted.intercept), *fitted.coefficients.toArray().tolist()]
    return FittedModel(name, model, list(numeric), list(categorical), names, params, "classification", one_hot, weights, scaling)


def fit_ridge_classifier(train: DataFrame, label: str, numeric: list[str], categorical: list[str], name: str,
                         alpha: float = 0.9) -> FittedModel:
    """Ridge regression on labels -1/+1; ``prediction`` is 1 when the score is above 0."""
    signed = train.withColumn("__signed", F.col(label).cast("double") * 2 - 1)
    reg = fit_regression(signed, "__signed", numeric, categorical, name, alpha=alpha)
    out = SQLTransformer(statement=(
        "SELECT * EXCEPT (prediction), prediction AS score, "
        "CAST(CASE WHEN prediction IS NULL THEN NULL WHEN prediction > 0 THEN 1 ELSE 0 END AS INT) AS prediction, "
        "CAST(NULL AS DOUBLE) AS probability FROM __THIS__"
    ))
    model = PipelineModel(stages=list(reg.model.stages) + [out])
    return FittedModel(name, model, reg.numeric, reg.categorical, reg.feature_names, reg.params, "classification", reg.one_hot, reg.weights)


def coefficients(fitted: FittedModel) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the intercept, then one per feature column."""
    return list(zip(["intercept", *fitted.feature_names], fitted.weights))
