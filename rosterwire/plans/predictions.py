"""Jobs that train models on historical data and evaluate them on a later holdout period."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterwire.operators.change_risk import (
    fit_scorecard,
    build_leg_examples,
    predict_risk,
    evaluate_predictions,
)
from rosterwire.operators.forecast import forecast_hours
from rosterwire.sinks.parquet import publish, write_report
from rosterwire.sources.feed import build_feed
from rosterwire.sources.inputs import read_crew_table
from rosterwire.workspace import materialize, output_folder


def crew_change_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 2, 5),
) -> DataFrame:
    """Train on legs before ``cutoff``, then score the remaining legs for the risk that their initial crew changes."""
    out = output_folder(spark, out_dir)
    legs = materialize(build_leg_examples(read_crew_table(spark, data_dir)))
    is_training = col("leg_date") < cutoff
    scorecard = publish(fit_scorecard(legs.filter(is_training)), f"{out}/scorecard")
    predictions = publish(
        predict_risk(legs.filter(~is_training), scorecard), f"{out}/change_risk"
    )
    write_report(spark, out, **evaluate_predictions(predictions))
    return predictions


def feed_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origin: datetime = datetime(2024, 3, 4, tzinfo=UTC),
    n_hours: int = 7 * 24,
) -> DataFrame:
    """Forecast hourly message volume starting at ``origin``, for capacity planning and outage detection."""
    out = output_folder(spark, out_dir)
    forecast = publish(
        forecast_hours(build_feed(spark, data_dir).read(), origin, n_hours),
        f"{out}/forecast",
    )
    error_metrics = forecast.selectExpr(
        "sum(abs(predicted - n_messages)) AS absolute_error",
        "sum(abs(baseline - n_messages)) AS error_of_constant_mean",
    )
    write_report(spark, out, **error_metrics.first().asDict())
    return forecast.drop("baseline")
