"""Model jobs for both tracks: fit and compare runs, coefficients, batch scoring, evaluation, promotion.

Training rows come from the feature tables (derived from bronze text) with a
non-NULL key, split by the key hash (about 10% test). Each job persists its split
while it fits several models over it and releases it afterwards.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.layers import churn_features, laptop_features
from lakeloom.models import encoding, fitting, search
from lakeloom.models.store import ModelRegistry, RunLog, load_model, save_model
from lakeloom.operators import metrics
from lakeloom.operators.split import is_test, mark_split
from lakeloom.plans import churn, laptop
from lakeloom.session import fresh_dir
from lakeloom.sources.lakehouse import Lakehouse

LAPTOP_RUNS = ["numeric", "all_features", "log_price", "ridge"]
CHURN_RUNS = ["categorical", "all_features", "scaled", "ridge_classifier"]
RIDGE_ALPHA = 0.9


@dataclass
class Split:
    every: DataFrame  # all feature rows with is_test, which is NULL without a key; persisted

    @property
    def rows(self) -> DataFrame:
        """Every feature row with a non-NULL key."""
        return self.every.where(F.col("is_test").isNotNull())

    def usable(self, cols: list[str], extra=None) -> DataFrame:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        if extra is not None:
            cond = cond & extra
        return self.rows.where(cond)

    def release(self) -> None:
        self.every.unpersist()


def laptop_split(spark: SparkSession, tables_dir: str) -> Split:
    """Laptop feature rows flagged by the key-hash split, persisted for several fits and for scoring."""
    rows = laptop_features(spark, tables_dir).withColumn("is_test", is_test(laptop.KEY))
    return Split(rows.persist(StorageLevel.MEMORY_AND_DISK))


def churn_split(spark: SparkSession, tables_dir: str) -> Split:
    """Churn feature rows flagged by the key-hash split, persisted for several fits and for scoring."""
    rows = churn_features(spark, tables_dir).withColumn("is_test", is_test(churn.KEY))
    return Split(rows.persist(StorageLevel.MEMORY_AND_DISK))


def laptop_one_hot_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every laptop category feature as 0/1 flags, one row per listing and level seen in training rows."""
    rows = mark_split(laptop_features(spark, tables_dir), laptop.KEY)
    return encoding.one_hot_long(rows, rows.where(~F.col("is_test")), [laptop.KEY, "is_test"], list(laptop.CATEGORICAL_FEATURES))


def churn_standard_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric churn feature centred and scaled by its mean and deviation over training rows."""
    rows = mark_split(churn_features(spark, tables_dir), churn.KEY)
    stats = encoding.learn_scaling(rows.where(~F.col("is_test")), list(churn.NUMERIC_FEATURES))
    return encoding.scale_long(rows, [churn.KEY, "is_test"], stats)


def _laptop_run_spec(run: str) -> tuple[list[str], list[str]]:
    if run == "numeric":
        return list(laptop.NUMERIC_FEATURES), []
    return list(laptop.NUMERIC_FEATURES), list(laptop.CATEGORICAL_FEATURES)


def fit_laptop_run(split: Split, run: str) -> tuple[fitting.FittedModel, DataFrame, DataFrame]:
    """(model, training rows, test rows) of one laptop run."""
    numeric, categorical = _laptop_run_spec(run)
    usable = split.usable(numeric + categorical + [laptop.LABEL], F.col(laptop.LABEL) > 0)
    train, test = usable.where(~F.col("is_test")), usable.where(F.col("is_test"))
    if run == "log_price":
        model = fitting.fit_regression(train, laptop.LABEL, numeric, categorical, run, log_label=True)
    elif run == "ridge":
        model = fitting.fit_regression(train, laptop.LABEL, numeric, categorical, run, alpha=RIDGE_ALPHA)
    else:
        model = fitting.fit_regression(train, laptop.LABEL, numeric, categorical, run)
    return model, train, test


def _churn_inputs(split: Split) -> DataFrame:
    cols = list(churn.NUMERIC_FEATURES) + list(churn.CATEGORICAL_FEATURES)
    return split.usable(cols, F.col(churn.LABEL).isin(0, 1))


def fit_churn_run(split: Split, run: str) -> tuple[fitting.FittedModel, DataFrame, DataFrame]:
    """(model, training rows, test rows) of one churn run."""
    usable = _churn_inputs(split)
    train, test = usable.where(~F.col("is_test")), usable.where(F.col("is_test"))
    numeric, categorical = list(churn.NUMERIC_FEATURES), list(churn.CATEGORICAL_FEATURES)
    if run == "categorical":
        model = fitting.fit_logistic(train, churn.LABEL, [], categorical, run)
    elif run == "all_features":
        model = fitting.fit_logistic(train, churn.LABEL, numeric, categorical, run)
    elif run == "scaled":
        model = fitting.fit_logistic(train, churn.LABEL, numeric, categorical, run, scaled=True,
                                     scaling_rows=split.rows.where(~F.col("is_test")))
    else:
        model = fitting.fit_ridge_classifier(train, churn.LABEL, numeric, categorical, run, alpha=RIDGE_ALPHA)
    return model, train, test


def _signature(model: fitting.FittedModel, df: DataFrame) -> list[tuple[str, str]]:
    types = dict(df.dtypes)
    return [(c, types[c]) for c in model.numeric + model.categorical]


def _compare(spark: SparkSession, split: Split, track: str, run_names: list[str]) -> DataFrame:
    """Fit, save, log and evaluate each run; one result row per run."""
    home = fresh_dir(spark, f"{track}_runs")
    log = RunLog(spark, home, f"{track}_experiment")
    rows = []
    for run in run_names:
        started = dt.datetime.now(dt.timezone.utc)
        if track == "laptop":
            model, train, test = fit_laptop_run(split, run)
            scored = model.transform(test)
            m = metrics.regression_metrics(scored, laptop.LABEL, "prediction").collect()[0]
            vals = {"rmse": m.rmse, "mse": m.mse, "r2": m.r2, "mae": m.mae}
        else:
            model, train, test = fit_churn_run(split, run)
            scored = model.transform(test)
            c = metrics.confusion_metrics(scored, churn.LABEL, "prediction").collect()[0]
            auc = None
            if run != "ridge_classifier":
                auc = metrics.roc_auc(scored, churn.LABEL, "probability").collect()[0].auc
            vals = {"f1": c.f1, "accuracy": c.accuracy, "roc_auc": auc}
        n_train, n_test = train.count(), test.count()
        vals["num_dropped_rows"] = float(split.rows.count() - n_train - n_test)
        path = save_model(spark, model.model, f"{home}/{run}", _signature(model, train))
        log.log(run, model.params, {k: v for k, v in vals.items() if v is not None}, path, started)
        rows.append((run, n_train, n_test, vals))
    if track == "laptop":
        out = [(r, a, b, v["rmse"], v["mse"], v["r2"], v["mae"]) for r, a, b, v in rows]
        return spark.createDataFrame(out, "run_name string, num_train_rows bigint, num_test_rows bigint, "
                                          "rmse double, mse double, r2 double, mae double")
    out = [(r, a, b, v["f1"], v["accuracy"], v["roc_auc"]) for r, a, b, v in rows]
    return spark.createDataFrame(out, "run_name string, num_train_rows bigint, num_test_rows bigint, "
                                      "f1 double, accuracy double, roc_auc double")


def laptop_linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric-only, all-feature, log-price and ridge price models on one split, with hold-out metrics."""
    split = laptop_split(spark, tables_dir)
    try:
        return small_result(_compare(spark, split, "laptop", LAPTOP_RUNS))
    finally:
        split.release()


def churn_logistic_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical-only, all-feature, scaled logistic and ridge classifier runs, with hold-out metrics."""
    split = churn_split(spark, tables_dir)
    try:
        return small_result(_compare(spark, split, "churn", CHURN_RUNS))
    finally:
        split.release()


def small_result(df: DataFrame) -> DataFrame:
    """A result of a few rows per run or trial, detached from the released inputs."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def laptop_ridge_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights of the ridge price model on the six numeric features."""
    split = laptop_split(spark, tables_dir)
    try:
        numeric = list(laptop.NUMERIC_FEATURES)
        usable = split.usable(numeric + [laptop.LABEL], F.col(laptop.LABEL) > 0)
        model = fitting.fit_regression(usable.where(~F.col("is_test")), laptop.LABEL, numeric, [], "ridge_numeric",
                                       alpha=RIDGE_ALPHA)
        return spark.createDataFrame(fitting.coefficients(model), "term string, coefficient double")
    finally:
        split.release()


def churn_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the standardised all-feature churn logistic regression at its optimum."""
    split = churn_split(spark, tables_dir)
    try:
        model, _, _ = fit_churn_run(split, "scaled")
        return spark.createDataFrame(fitting.coefficients(model), "term string, coefficient double")
    finally:
        split.release()


# -- batch scoring -----------------------------------------------------------------

def store_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    lake = Lakehouse.fresh(spark, name)
    lake.create_layers()
    return lake.overwrite(df, "gold", name)


def laptop_predictions(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Every laptop feature row scored by the saved all-feature model, reloaded from storage."""
    split = laptop_split(spark, tables_dir)
    try:
        model, train, _ = fit_laptop_run(split, "all_features")
        home = fresh_dir(spark, "laptop_model")
        path = save_model(spark, model.model, home, _signature(model, train))
        reloaded = load_model(path)
        scored = fitting.score(reloaded, split.every)
        cols = ["laptop_ID", F.col("Price_euros").alias("Price_euros"), "is_test", "prediction"] + (extra or [])
        return store_result(spark, scored.select(*cols), "laptop_predictions")
    finally:
        split.release()


def churn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every churn feature row scored by the saved all-feature logistic model, reloaded from storage."""
    split = churn_split(spark, tables_dir)
    try:
        model, train, _ = fit_churn_run(split, "all_features")
        home = fresh_dir(spark, "churn_model")
        path = save_model(spark, model.model, home, _signature(model, train))
        reloaded = load_model(path)
        scored = fitting.score(reloaded, split.every)
        out = scored.select("CustomerId", "Exited", "is_test", "probability", F.col("prediction").cast("int"))
        return store_result(spark, out, "churn_predictions")
    finally:
        split.release()


def laptop_batch_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every laptop feature row scored by the saved all-feature price model, stored."""
    return laptop_predictions(spark, tables_dir)


def churn_batch_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every churn feature row scored by the saved all-feature logistic model: probability and class."""
    return churn_predictions(spark, tables_dir)


def _churn_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = churn_predictions(spark, tables_dir)
    return p.where(F.col("is_test") & F.col("probability").isNotNull() & F.col("Exited").isin(0, 1))


def churn_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of the all-feature churn model on hold-out rows: (threshold, fpr, tpr) per distinct score."""
    return metrics.roc_curve(_churn_test_scores(spark, tables_dir), "Exited", "probability")


def churn_threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out confusion counts, f1, precision, recall, accuracy, log loss and AUC at probability 0.5."""
    scored = _churn_test_scores(spark, tables_dir)
    c = metrics.confusion_metrics(scored, "Exited", "prediction").collect()[0]
    ll = metrics.log_loss(scored, "Exited", "probability").collect()[0].log_loss
    auc = metrics.roc_auc(scored, "Exited", "probability").collect()[0].auc
    return spark.createDataFrame(
        [(c.tp, c.fp, c.tn, c.fn, c.f1, c.precision, c.recall, c.accuracy, ll, auc)],
        "tp bigint, fp bigint, tn bigint, fn bigint, f1 double, precision double, recall double, "
        "accuracy double, log_loss double, roc_auc double",
    )


def churn_hard_label_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the churn model's 0/1 hold-out predictions, (tpr + tnr) / 2."""
    p = churn_predictions(spark, tables_dir)
    scored = p.where(F.col("is_test") & F.col("prediction").isNotNull() & F.col("Exited").isin(0, 1))
    return metrics.hard_label_auc(scored, "Exited", "prediction")


def laptop_error_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of the all-feature price model per laptop type, to find weak segments."""
    p = laptop_predictions(spark, tables_dir, extra=["TypeName"])
    test = p.where(F.col("is_test") & F.col("prediction").isNotNull())
    m = metrics.regression_metrics(test, "Price_euros", "prediction", by=["TypeName"])
    return m.select("TypeName", "num_rows", "rmse", "mae", "mean_error")


def laptop_constant_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of predicting every test price with the mean training price."""
    rows = mark_split(laptop_features(spark, tables_dir), laptop.KEY).where(F.col(laptop.LABEL) > 0)
    y = F.col(laptop.LABEL)
    train = rows.where(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean")).collect()[0]
    test = rows.where(F.col("is_test"))
    mean = train["mean"]
    err = F.lit(mean) - y
    agg = test.agg(
        F.count(F.lit(1)).alias("num_test_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(y).alias("__var"),
    )
    has_both = (F.lit(train["n"]) > 0) & (F.col("num_test_rows") > 0)
    return agg.select(
        F.lit(train["n"]).cast("bigint").alias("num_train_rows"),
        "num_test_rows",
        F.lit(mean).cast("double").alias("prediction"),
        F.when(has_both, F.sqrt("mse")).alias("rmse"),
        F.when(has_both, F.col("mse")).alias("mse"),
        F.when(has_both, F.col("mae")).alias("mae"),
        F.when(has_both, F.lit(1.0) - F.try_divide("mse", "__var")).alias("r2"),
    )


def churn_feature_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each numeric churn feature used alone as a score for leaving."""
    rows = churn_features(spark, tables_dir).where(F.col(churn.LABEL).isin(0, 1))
    long = rows.select(churn.LABEL, *churn.NUMERIC_FEATURES).unpivot(
        [churn.LABEL], list(churn.NUMERIC_FEATURES), "feature", "value"
    ).where(F.col("value").isNotNull())
    return metrics.roc_auc(long, churn.LABEL, "value", by=["feature"]).select("feature", "num_pos", "num_neg", "auc")


# -- promotion -----------------------------------------------------------------------

def _champion_challenger(spark: SparkSession, split: Split, track: str) -> DataFrame:
    home = fresh_dir(spark, f"{track}_promotion")
    log = RunLog(spark, home, f"{track}_experiment")
    reg = ModelRegistry(spark, home)
    name = f"{track}_model"
    if track == "laptop":
        runs = [("champion", "all_features"), ("candidate", "ridge")]
    else:
        runs = [("champion", "all_features"), ("candidate", "ridge_classifier")]
    results = {}
    for role, run in runs:
        started = dt.datetime.now(dt.timezone.utc)
        model, train, test = fit_laptop_run(split, run) if track == "laptop" else fit_churn_run(split, run)
        path = save_model(spark, model.model, f"{home}/{run}", _signature(model, train))
        run_id = log.log(run, model.params, {}, path, started)
        version = reg.register(name, run_id)
        reg.set_alias(name, version, role)
        results[role] = (version, test)
    # Both models score the same hold-out rows: the champion's test rows.
    holdout = results["champion"][1]
    scored = []
    for role, _ in runs:
        version = results[role][0]
        model = load_model(reg.model_path(name, version, log))
        scored.append(fitting.score(model, holdout).withColumn("role", F.lit(role)))
    both = scored[0].unionByName(scored[1], allowMissingColumns=True)
    if track == "laptop":
        m = {r.role: r for r in metrics.regression_metrics(both, laptop.LABEL, "prediction", by=["role"]).collect()}
        winner = "candidate" if m["candidate"].rmse < m["champion"].rmse else "champion"
        rows = [(role, m[role].rmse, m[role].r2, role == winner) for role, _ in runs]
        schema = "role string, rmse double, r2 double, promote boolean"
    else:
        m = {}
        for role, _ in runs:
            m[role] = metrics.confusion_metrics(both.where(F.col("role") == role), churn.LABEL, "prediction").collect()[0]
        winner = "candidate" if m["candidate"].f1 > m["champion"].f1 else "champion"
        rows = [(role, m[role].f1, m[role].accuracy, role == winner) for role, _ in runs]
        schema = "role string, f1 double, accuracy double, promote boolean"
    reg.set_alias(name, results[winner][0], "champion")
    if reg.version_of(name, "champion") != results[winner][0]:
        raise RuntimeError("champion alias was not moved to the promoted version")
    return spark.createDataFrame(rows, schema)


def laptop_champion_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score champion (all features) and candidate (ridge) on the same hold-out rows; promote the better."""
    split = laptop_split(spark, tables_dir)
    try:
        return _champion_challenger(spark, split, "laptop")
    finally:
        split.release()


def churn_champion_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score champion (all features) and candidate (ridge classifier) on the same rows; promote by f1."""
    split = churn_split(spark, tables_dir)
    try:
        return _champion_challenger(spark, split, "churn")
    finally:
        split.release()


# -- model search --------------------------------------------------------------------

SEARCH_TRIALS = 10
SEARCH_TIMEOUT_S = 300.0


def _laptop_search(spark: SparkSession, split: Split):
    numeric, categorical = list(laptop.NUMERIC_FEATURES), list(laptop.CATEGORICAL_FEATURES)
    usable = split.usable(numeric + categorical + [laptop.LABEL], F.col(laptop.LABEL) > 0)
    return search.search(usable.where(~F.col("is_test")), laptop.KEY, laptop.LABEL, numeric, categorical,
                         "regression", metric="rmse", max_trials=SEARCH_TRIALS, timeout_s=SEARCH_TIMEOUT_S)


def _churn_search(spark: SparkSession, split: Split):
    numeric, categorical = list(churn.NUMERIC_FEATURES), list(churn.CATEGORICAL_FEATURES)
    usable = _churn_inputs(split)
    return search.search(usable.where(~F.col("is_test")), churn.KEY, churn.LABEL, numeric, categorical,
                         "classification", metric="f1", max_trials=SEARCH_TRIALS, timeout_s=SEARCH_TIMEOUT_S)


def laptop_model_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials of the price model search (rmse on validation rows) with the best one marked and saved."""
    split = laptop_split(spark, tables_dir)
    try:
        result = _laptop_search(spark, split)
        save_model(spark, result.best, fresh_dir(spark, "laptop_search_best"), [])
        return small_result(result.trials)
    finally:
        split.release()


def churn_model_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials of the churn classifier search (f1 on validation rows) with the best one marked and saved."""
    split = churn_split(spark, tables_dir)
    try:
        result = _churn_search(spark, split)
        save_model(spark, result.best, fresh_dir(spark, "churn_search_best"), [])
        return small_result(result.trials)
    finally:
        split.release()


def laptop_search_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every laptop feature row with the best searched model and store the predictions."""
    split = laptop_split(spark, tables_dir)
    try:
        result = _laptop_search(spark, split)
        scored = fitting.score(result.best, split.every).select("laptop_ID", "Price_euros", "is_test", "prediction",
                                                         F.lit(result.best_family).alias("model_family"))
        return store_result(spark, scored, "laptop_search_predictions")
    finally:
        split.release()


def churn_search_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the churn feature table with the best searched model; hold-out AUC of its 0/1 predictions."""
    split = churn_split(spark, tables_dir)
    try:
        result = _churn_search(spark, split)
        scored = fitting.score(result.best, split.every).select("CustomerId", "Exited", "is_test", "probability", "prediction")
        stored = store_result(spark, scored, "churn_search_predictions")
        test = stored.where(F.col("is_test") & F.col("prediction").isNotNull() & F.col("Exited").isin(0, 1))
        auc = metrics.hard_label_auc(test, "Exited", "prediction")
        return auc.select(F.lit(result.best_family).alias("model_family"), "*")
    finally:
        split.release()


# -- end-to-end training jobs ---------------------------------------------------------

def _training_run(spark: SparkSession, tables_dir: str, track: str) -> DataFrame:
    """Features, split, model runs, comparison, promotion of the best run and a stored scored table."""
    if track == "laptop":
        split, run_names, better = laptop_split(spark, tables_dir), LAPTOP_RUNS, "rmse"
    else:
        split, run_names, better = churn_split(spark, tables_dir), CHURN_RUNS, "f1"
    try:
        home = fresh_dir(spark, f"{track}_training")
        log = RunLog(spark, home, f"{track}_experiment")
        reg = ModelRegistry(spark, home)
        results = []
        if track == "laptop":  # all runs are ranked on the rows that every one of them can score
            complete = split.usable([*laptop.NUMERIC_FEATURES, *laptop.CATEGORICAL_FEATURES], F.col(laptop.LABEL) > 0)
        else:
            complete = _churn_inputs(split)
        holdout = complete.where(F.col("is_test"))
        for run in run_names:
            started = dt.datetime.now(dt.timezone.utc)
            model, train, _ = fit_laptop_run(split, run) if track == "laptop" else fit_churn_run(split, run)
            scored = model.transform(holdout)
            if track == "laptop":
                value = metrics.regression_metrics(scored, laptop.LABEL, "prediction").collect()[0].rmse
            else:
                value = metrics.confusion_metrics(scored, churn.LABEL, "prediction").collect()[0].f1
            path = save_model(spark, model.model, f"{home}/{run}", _signature(model, train))
            run_id = log.log(run, model.params, {better: value}, path, started)
            version = reg.register(f"{track}_model", run_id)
            results.append((run, version, value))
        pick = min if better == "rmse" else max
        best = pick(results, key=lambda r: r[2])
        reg.set_alias(f"{track}_model", best[1], "champion")
        champion = load_model(reg.model_path(f"{track}_model", reg.version_of(f"{track}_model", "champion"), log))
        key = laptop.KEY if track == "laptop" else churn.KEY
        scored = fitting.score(champion, split.every)
        keep = [key, "is_test", "prediction"] + (["probability"] if track == "churn" else [])
        stored = store_result(spark, scored.select(*keep), f"{track}_scored")
        n_scored = stored.count()
        rows = [(run, version, better, value, run == best[0], n_scored) for run, version, value in results]
        return spark.createDataFrame(rows, "run_name string, version bigint, metric string, metric_value double, "
                                           "promoted boolean, num_scored_rows bigint")
    finally:
        split.release()


def laptop_ml_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The laptop ML job end to end: features, split, runs, comparison, promotion, stored scored table."""
    return _training_run(spark, tables_dir, "laptop")


def churn_ml_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn ML job end to end: features, split, runs, comparison, promotion, stored scored table."""
    return _training_run(spark, tables_dir, "churn")
