"""A streaming job that receives input incrementally and replays a batch matches an uninterrupted run."""

from pathlib import Path

import pytest

from rosterwire.plans.catalog import JOBS
from tests import samples
from tests.compare import assert_same_rows, rows_of, read_table_rows

STREAMED_TABLES = ("queue_text", "queue_bytes", "crew_records")


def _simulate_crash_before_commit(out_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and its commit."""
    commits_dir = Path(out_dir) / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "union_endpoints",
        "crew_feed_rejects",
        "crew_feed_batch_counts",
        "stream_first_deliveries",
        "stream_endpoint_sessions",
        "stream_current_crew",
        "stream_crew_change_alerts",
        "stream_messages_per_hour",
        "stream_unknown_staff_alerts",
        "stream_upsert_crew_updates",
        "crew_feed_restart",
    ],
)
def test_resumed_job_matches_uninterrupted_run(
    spark, dirty_dir, tmp_path, out_dir, name
):
    job = JOBS[name]
    data_dir = samples.write_tables(
        tmp_path, crew_table=read_table_rows(dirty_dir, "crew_table")
    )

    def land_and_run(seqs: range):
        for table in STREAMED_TABLES:
            samples.land_file(
                data_dir,
                table,
                [
                    row
                    for row in read_table_rows(dirty_dir, table)
                    if row["seq"] in seqs
                ],
            )
        # The crew_updates rows arrive out of order.
        updates = read_table_rows(dirty_dir, "crew_updates")
        samples.land_file(
            data_dir,
            "crew_updates",
            [row for row in updates if -row["write_no"] % 700 in seqs],
        )
        return job(spark, data_dir, out_dir)

    land_and_run(range(-1000, 200))
    land_and_run(range(200, 450))
    _simulate_crash_before_commit(out_dir)
    assert_same_rows(
        land_and_run(range(450, 10_000)),
        rows_of(job(spark, dirty_dir)),
        ignore=["batch_id"],
    )


@pytest.mark.parametrize("name", ["stream_upsert_crew_updates"])
def test_backlog_batch_replay_is_idempotent(spark, dirty_dir, out_dir, name):
    expected = rows_of(JOBS[name](spark, dirty_dir, out_dir, limit=500))
    _simulate_crash_before_commit(out_dir)
    assert_same_rows(JOBS[name](spark, dirty_dir, out_dir, limit=500), expected)


def test_state_partitions_default_to_core_count_and_session_config_is_restored(
    spark, dirty_dir, out_dir, configure
):
    partitions_key = "spark.sql.shuffle.partitions"
    configure({partitions_key: "3"})
    JOBS["stream_current_crew"](spark, dirty_dir, f"{out_dir}/chosen")
    spark.conf.unset(partitions_key)
    JOBS["stream_current_crew"](spark, dirty_dir, f"{out_dir}/unset")
    n_state_stores = [
        len(list(Path(out_dir).glob(f"{run}/checkpoint/state/0/[0-9]*")))
        for run in ("chosen", "unset")
    ]
    assert n_state_stores == [3, spark.sparkContext.defaultParallelism]
    assert spark.conf.get(partitions_key, None) is None
