"""Predict from a leg's first message whether its crew will change.

A leg's features (the ``traits`` column) are either one-hot categoricals such as ``ac_type=N180`` or numeric values
such as ``days_ahead``. Logistic regression assigns each feature a weight, producing a scorecard table that a planner
can read. Feature hashing into a fixed number of buckets bounds the model size without dropping any category.
"""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_diff,
    dayname,
    exp,
    explode,
    lit,
    log1p,
    map_from_arrays,
    map_keys,
    pmod,
    transform,
    when,
)

from rosterwire.functions.times import utc_date
from rosterwire.functions.values import null_if_empty, valid_date, valid_time
from rosterwire.operators.legs import flag_crew_changes, get_first_version_rows
from rosterwire.schema import LEG_COLUMNS
from rosterwire.workspace import materialize_for_join

_CATEGORICAL_FEATURES = (
    "ac_type",
    "departure_airport",
    "carrier",
    "flight_flag",
    "messagetype",
)
_NUMERIC_FEATURES = ("days_ahead", "crew_size")
_N_HASH_BUCKETS = 2**14
# Constant feature present on every leg; its weight is the regression's intercept.
_INTERCEPT = "any_leg"
# Regularisation strength as an equivalent number of legs, so that a short history gives conservative scores.
_PRIOR_STRENGTH = 75.0


def build_leg_examples(df: DataFrame) -> DataFrame:
    """Return one row per dated leg: ``leg_date``, first-message features (``traits``) and the ``changed`` label."""
    first_versions = (
        get_first_version_rows(df)
        .groupBy(*LEG_COLUMNS)
        .agg(
            F.min(valid_date("flight_date")).alias("leg_date"),
            F.min(utc_date(valid_time("senddatetime"))).alias("sent_on"),
            count_distinct(null_if_empty("staff_code")).alias("n_staff"),
            *(F.min(null_if_empty(name)).alias(name) for name in _CATEGORICAL_FEATURES),
        )
    )
    categorical_cols = {
        **{name: col(name) for name in _CATEGORICAL_FEATURES},
        "weekday": dayname("leg_date"),
    }
    # Log-scale both numeric features so that outliers such as a standby list or a mistyped year don't dominate.
    numeric_cols = asinh(coalesce(date_diff("leg_date", "sent_on"), lit(0))), log1p(
        "n_staff"
    )
    names = [
        concat_ws("=", lit(name), value) for name, value in categorical_cols.items()
    ]
    features = map_from_arrays(
        array(*names, *map(lit, (_INTERCEPT, *_NUMERIC_FEATURES))),
        array(*[lit(1.0)] * (len(names) + 1), *numeric_cols),
    )
    leg_features = first_versions.filter(col("leg_date").isNotNull()).select(
        *LEG_COLUMNS, "leg_date", features.alias("traits")
    )
    return leg_features.join(flag_crew_changes(df), list(LEG_COLUMNS))


def _feature_key(trait: Column) -> Column:
    """Return the hash bucket of a categorical feature, or the name of any other feature."""
    return when(
        trait.contains("="), pmod(F.hash(trait), lit(_N_HASH_BUCKETS)).cast("string")
    ).otherwise(trait)


def _fit_weights(train_df: DataFrame) -> dict[str, float]:
    n, n_changed = train_df.agg(count("*"), count_if("changed")).first()
    if n_changed in (0, n):
        return {_INTERCEPT: math.log((n_changed + 1) / (n - n_changed + 1))}
    buckets = transform(
        F.filter(map_keys("traits"), lambda name: name.contains("=")), _feature_key
    ).alias("slots")
    numeric_cols = (col("traits")[name].alias(name) for name in _NUMERIC_FEATURES)
    examples = train_df.select(
        buckets, *numeric_cols, col("changed").cast("double").alias("label")
    )
    vocabulary = sorted(
        bucket for [bucket] in examples.select(explode("slots")).distinct().collect()
    )
    encoded = CountVectorizerModel.from_vocabulary(
        vocabulary, "slots", "counts"
    ).transform(examples)
    vectors = VectorAssembler(
        inputCols=["counts", *_NUMERIC_FEATURES], outputCol="features"
    ).transform(encoded)
    model = LogisticRegression(regParam=_PRIOR_STRENGTH / n, maxIter=50, tol=1e-3).fit(
        vectors
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(
            zip(
                [*vocabulary, *_NUMERIC_FEATURES], model.coefficients.toArray().tolist()
            )
        ),
    }


def fit_scorecard(train_df: DataFrame) -> DataFrame:
    """Fit the model and return the log-odds ``weight`` of every observed feature.

    Weights are rounded to four decimal places to remove floating-point noise from the partition summation order.
    """
    spark = train_df.sparkSession
    weights = _fit_weights(train_df)
    weights_df = spark.createDataFrame(
        pa.table({"feature": list(weights), "weight": list(weights.values())})
    )
    features = train_df.select(explode(map_keys("traits")).alias("trait")).union(
        spark.sql(f"SELECT '{_INTERCEPT}'")
    )
    # Safe to broadcast: there is at most one weight per hash bucket.
    weighted = features.distinct().join(
        broadcast(weights_df), _feature_key(col("trait")) == col("feature")
    )
    return weighted.select("trait", col("weight").cast("decimal(9, 4)"))


def predict_risk(legs: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return each leg's crew change probability as ``risk``. Features missing from the scorecard are ignored."""
    weights, hint = materialize_for_join(scorecard)
    features = legs.select(
        *LEG_COLUMNS, "changed", explode("traits").alias("trait", "value")
    )
    weighted = features.join(weights.hint(hint), "trait")
    log_odds = F.sum(col("weight") * col("value").cast("decimal(9, 4)"))
    return weighted.groupBy(*LEG_COLUMNS, "changed").agg(
        (1 / (1 + exp(-log_odds))).alias("risk")
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate ``risk`` against the ``changed`` label. ROC AUC is None unless both classes are present."""
    labelled = predictions.select("risk", col("changed").cast("double").alias("label"))
    n, n_changed, brier = labelled.agg(
        count("*"), count_if(col("label") == 1), avg((col("risk") - col("label")) ** 2)
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if 0 < n_changed < n
        else None
    )
    return {
        "legs": n,
        "changed": n_changed,
        "area_under_roc": auc,
        "brier_score": brier,
    }
