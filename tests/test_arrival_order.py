"""Results are unchanged when a lagging endpoint delivers earlier messages late."""

from dataclasses import replace

import pytest
from rosterwire.plans.feed import monitors
from rosterwire.sinks.batches import BatchLog
from rosterwire.sinks.crew_table import CrewTable
from tests import model, samples
from tests.compare import assert_same_rows, rows_of
from tests.samples import make_message

AUDIT_COLUMNS = ("create_time", "update_time")
REDELIVERED_MEMBERS = [{"id_no": "C", "post": "sent twice"}]


@pytest.fixture
def landings(tmp_path):
    """Return a generator that yields the data directory after endpoint 1 lands, then after endpoint 2 lands."""

    def land_endpoints():
        newer = [
            make_message(10, "1", [{"id_no": "A", "post": "newer"}]),
            make_message(11, "2", REDELIVERED_MEMBERS),
        ]
        yield samples.write_tables(tmp_path, queue_text=newer)
        older = [
            make_message(
                5, "1", [{"id_no": "A", "post": "the older one"}, {"id_no": "B"}]
            ),
            make_message(6, "2", REDELIVERED_MEMBERS),
        ]
        samples.land_file(tmp_path, "queue_bytes", list(map(samples.as_bytes, older)))
        yield str(tmp_path)

    return land_endpoints()


def test_reports_earliest_delivery_and_stores_each_payload_once(
    spark, landings, out_dir
):
    for data_dir in landings:
        deliveries_df = monitors.stream_first_deliveries(spark, data_dir, out_dir)
    assert_same_rows(
        deliveries_df, rows_of(monitors.stream_first_deliveries(spark, data_dir))
    )
    assert sorted(row["seq"] for row in rows_of(deliveries_df)) == [5, 6, 10]
    payloads = [
        row["payload"]
        for row in rows_of(
            BatchLog(spark, f"{out_dir}/passed", "payload STRING").read()
        )
    ]
    assert sorted(map(samples.enveloped, payloads)) == sorted(
        {row["message"] for row in model.read_feed(data_dir)}
    )
