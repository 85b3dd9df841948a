"""Tests for deduplicating deliveries whose payloads are much larger in memory than on disk."""

from rosterwire.plans.feed.monitors import stream_first_deliveries
from tests import samples, traffic
from tests.compare import rows_of


def test_first_deliveries_does_not_cache_or_shuffle_payloads(spark, tmp_path):
    crew = [
        {"id_no": str(i), "staff_name": traffic.make_wide_value(i)} for i in range(10)
    ]
    messages = [samples.make_message(seq, str(seq % 150), crew) for seq in range(200)]
    with traffic.measured(spark) as metrics:
        actual = rows_of(
            stream_first_deliveries(
                spark, samples.write_tables(tmp_path, queue_text=messages)
            )
        )
    assert sorted((row["seq"], row["messagesequenceid"]) for row in actual) == [
        (seq, str(seq)) for seq in range(150)
    ]
    payload_bytes = len(messages) * len(crew) * traffic.VALUE_BYTES
    assert (
        0 < metrics["shuffled"] < payload_bytes / 10
        and metrics["read"] < 3 * payload_bytes
    )
