"""Accuracy tests for approximate and predictive jobs, against exact results or holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from rosterwire.operators.linkage import MATCH_FIELDS, is_identified, link_to_employees
from rosterwire.plans.predictions import crew_change_risk, feed_volume_forecast
from rosterwire.plans.roster.legs import approx_staff_per_airport
from rosterwire.plans.roster.staff import staff_record_linkage
from rosterwire.plans.table.audits import approx_write_lag_quantiles
from rosterwire.sinks.parquet import read_report
from rosterwire.sources.inputs import read_crew_table
from tests import model, samples
from tests.compare import assert_same_rows, rows_of, read_table_rows

ORIGIN = datetime(2024, 3, 4, tzinfo=UTC)
CUTOFF = datetime(2024, 2, 5, tzinfo=UTC)


def _flight_day(row: dict) -> datetime | None:
    return model.valid_time(f"{row['flight_date']} 00:00:00")


def test_approx_staff_per_airport_is_within_ten_percent(spark, data_dir):
    def airport_week_key(row):
        return (
            row["departure_airport"],
            (_flight_day(row) - timedelta(_flight_day(row).weekday())).date(),
        )

    rows = [
        row
        for row in read_table_rows(data_dir, "crew_table")
        if row["departure_airport"] and row["staff_code"]
    ]
    groups = model.group_by(filter(_flight_day, rows), airport_week_key)
    estimates = rows_of(approx_staff_per_airport(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate["departure_airport"], estimate["week_start"]]
        n_staff = len({row["staff_code"] for row in group})
        assert estimate["n_rows"] == len(group)
        assert abs(estimate["approx_staff"] - n_staff) <= max(2, n_staff / 10)


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    timestamped_rows = [
        row
        for row in read_table_rows(data_dir, "crew_table")
        if model.valid_time(row["senddatetime"])
    ]
    groups = model.group_by(timestamped_rows, lambda row: row["carrier"] or "")
    estimates = rows_of(approx_write_lag_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate["carrier"]]
        delays = (
            row["create_time"] - model.valid_time(row["senddatetime"]) for row in group
        )
        lags = sorted(delay // timedelta(seconds=1) for delay in delays)
        assert estimate["n_rows"] == len(lags)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert estimate[name] in lags
            assert (
                bisect_left(lags, estimate[name]) <= (quantile + 0.005) * len(lags) + 1
            )
            assert (
                bisect_right(lags, estimate[name]) >= (quantile - 0.005) * len(lags) - 1
            )


def _holdout_legs(table: list[dict]) -> list[dict]:
    """Return legs dated on or after the cutoff, each with a crew ``changed`` flag and its ``later_rows``."""
    versioned_rows = [
        row
        for row in table
        if model.message_number(row["messagesequenceid"]) is not None
    ]
    legs = []
    for (flight, leg), rows in model.group_by(
        versioned_rows, lambda row: (row["flight_id"], row["mm_leg_id"])
    ).items():
        versions = model.group_by(rows, lambda row: int(row["messagesequenceid"]))
        crews = {
            frozenset(row["staff_code"] for row in version if row["staff_code"])
            for version in versions.values()
        }
        day = min(
            filter(None, map(_flight_day, versions.pop(min(versions)))), default=None
        )
        if flight and leg and day and day >= CUTOFF:
            later_rows = [row for version in versions.values() for row in version]
            legs.append(
                {
                    "flight_id": flight,
                    "mm_leg_id": leg,
                    "changed": len(crews) > 1,
                    "later_rows": later_rows,
                }
            )
    return legs


def test_change_risk_meets_auc_threshold_on_holdout_legs(spark, given_dir, out_dir):
    scored = rows_of(crew_change_risk(spark, given_dir("sf0.1"), out_dir))
    positives, negatives = (
        sorted(row["risk"] for row in scored if row["changed"] == label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    area_under_roc = u_statistic / (len(positives) * len(negatives))
    assert len(scored) >= 1000 and area_under_roc >= 0.62
    assert read_report(spark, out_dir)["area_under_roc"] == pytest.approx(
        area_under_roc, abs=0.005
    )


def test_change_risk_has_no_target_leakage(spark, dirty_dir, tmp_path):
    table = read_table_rows(dirty_dir, "crew_table")
    for row in table:
        if (row["flight_id"] or "") > "F5":
            row["flight_date"] = "2024-02-06"
    legs = _holdout_legs(table)
    scored_df = crew_change_risk(
        spark, samples.write_tables(tmp_path / "whole", crew_table=table)
    )
    assert_same_rows(scored_df, legs, ignore=["risk"])
    assert (
        any(leg["changed"] for leg in legs)
        and scored_df.filter("(risk BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    )

    later_ids = {id(row) for leg in legs for row in leg["later_rows"]}
    truncated_dir = samples.write_tables(
        tmp_path / "blinded",
        crew_table=[row for row in table if id(row) not in later_ids],
    )
    assert_same_rows(
        crew_change_risk(spark, truncated_dir), rows_of(scored_df), ignore=["changed"]
    )


@pytest.mark.parametrize("stray_days", [0, 1, 40])
def test_forecast_outperforms_mean_baseline(
    spark, given_dir, tmp_path, out_dir, stray_days
):
    queues = {
        table: read_table_rows(given_dir("sf0.1"), table)
        for table in ("queue_text", "queue_bytes")
    }
    for day in range(stray_days):
        queues["queue_text"].append(
            {
                "seq": -day,
                "enqueued_at": ORIGIN - timedelta(63 - day),
                "body": "a stray",
            }
        )
    data_dir = samples.write_tables(tmp_path, **queues)
    messages = [
        row
        for table in ("queue_text", "queue_bytes")
        for row in read_table_rows(data_dir, table)
        if row["body"]
    ]
    counts = Counter(
        (row["enqueued_at"] - ORIGIN) // timedelta(hours=1) for row in messages
    )
    forecast_df = feed_volume_forecast(spark, data_dir, out_dir)
    actuals = [
        {"hour_start": ORIGIN + timedelta(hours=hour), "n_messages": counts[hour]}
        for hour in range(168)
    ]
    assert_same_rows(forecast_df, actuals, ignore=["predicted"])

    mean = sum(n for hour, n in counts.items() if hour < 0) / -min(counts)
    error = sum(
        abs(row["predicted"] - row["n_messages"]) for row in rows_of(forecast_df)
    )
    baseline_error = sum(abs(mean - row["n_messages"]) for row in actuals)
    assert error <= 0.9 * baseline_error
    report = read_report(spark, out_dir)
    assert report == pytest.approx(
        {"absolute_error": error, "error_of_constant_mean": baseline_error}
    )


def test_forecast_has_no_future_data_leakage(spark, dirty_dir, tmp_path):
    history = {
        table: [
            row
            for row in read_table_rows(dirty_dir, table)
            if row["enqueued_at"] < ORIGIN
        ]
        for table in ("queue_text", "queue_bytes")
    }
    forecast_df = feed_volume_forecast(spark, samples.write_tables(tmp_path, **history))
    assert_same_rows(
        forecast_df,
        rows_of(feed_volume_forecast(spark, dirty_dir)),
        ignore=["n_messages"],
    )


def test_linkage_recovers_holdout_identifiers(spark, given_dir):
    identified_df = read_crew_table(spark, given_dir("sf0.01")).filter(is_identified())
    is_holdout = pmod(xxhash64("messagesequenceid", "staff_code"), lit(5)) == 0
    holdout_df = identified_df.filter(is_holdout).select("staff_code", *MATCH_FIELDS)
    linked = rows_of(link_to_employees(holdout_df, identified_df.filter(~is_holdout)))

    def compute_accuracy(rows):
        return sum(
            row["matched_staff_code"] == row["staff_code"] for row in rows
        ) / len(rows)

    confident_matches = [row for row in linked if row["confidence"] >= 0.5]
    assert len(linked) > 1000 and compute_accuracy(linked) >= 0.9
    assert compute_accuracy(confident_matches) >= max(0.95, compute_accuracy(linked))


def test_linkage_keeps_all_unidentified_rows_and_lowers_confidence_for_ambiguous_matches(
    spark, tmp_path
):
    # All personal data below is synthetic.
    def make_staff_row(code, id_no, name, birthday, phone):
        return samples.make_table_row(
            staff_code=code,
            id_no=id_no,
            staff_name=name,
            birthday=birthday,
            mobile_tel=phone,
        )

    table = [
        make_staff_row("E1", "11", "Ann Lee", "1990-01-02", "555"),
        make_staff_row("E2", "22", "Bo Wu", "1980-03-04", "666"),
        make_staff_row("E3", "33", "Bo Wu", "1980-03-04", "777"),
        *[make_staff_row(None, "11", " ANN LEE", "1990/01/02", None)] * 2,
        make_staff_row("", None, "Bo Wu", "1980-03-04", None),
        make_staff_row("E9", "000", None, None, None),
    ]
    linked = rows_of(
        staff_record_linkage(spark, samples.write_tables(tmp_path, crew_table=table))
    )
    unmatched, ambiguous, confident, duplicate = sorted(
        linked, key=lambda row: row["confidence"]
    )
    assert confident == duplicate and (
        confident["matched_staff_code"],
        confident["matched_on"],
    ) == ("E1", "staff_name+birthday")
    assert (
        ambiguous["matched_staff_code"] in ("E2", "E3")
        and ambiguous["confidence"] <= confident["confidence"] / 2
    )
    assert (unmatched["matched_staff_code"], unmatched["confidence"]) == (None, 0)
