"""Models as column functions.

* A fitted linear model becomes one native Spark expression (intercept plus
  weighted features, one-hot levels as comparisons), so scoring stays inside
  whole-stage code generation with no Python and no model shipped to tasks.
* A caller's own Python model (any batch ``predict`` over NumPy arrays) is wrapped
  with ``predict_batch_udf``: Arrow batches go to Python workers, the model is
  built once per worker, and predictions come back as a column.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.models.encoding import quote_ident
from lakeloom.models.fitting import FittedModel, linear_sql


def linear_prediction(fitted: FittedModel) -> Column:
    """The prediction of a fitted linear model as a native column expression.

    NULL numeric inputs give NULL; NULL or unseen levels add nothing. Log-label
    models apply ``exp``. Classifiers and scaled models are refused.
    """
    if fitted.kind != "regression":
        raise ValueError(f"{fitted.name} is a classifier: its linear score is no prediction")
    expr = F.expr(linear_sql(fitted.numeric, fitted.one_hot, fitted.weights))
    if fitted.params.get("log_label") == "True":
        expr = F.exp(expr)
    return expr


def python_model_column(make_predict: Callable[[], Callable[[np.ndarray], np.ndarray]], columns: list[str],
                        batch_size: int = 4096) -> Column:
    """Wrap a caller's Python model as a column over ``columns`` (Arrow-batched).

    ``make_predict`` is called once per Python worker and returns a function from a
    (rows, len(columns)) float array to a 1-D array of predictions.
    """
    udf = predict_batch_udf(make_predict, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(columns)]])
    return udf(F.array(*[F.col(quote_ident(c)).cast("double") for c in columns]))
