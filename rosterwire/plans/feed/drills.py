"""Operational drills that test crash recovery, compaction and switchover against real input."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rosterwire import files, schema
from rosterwire.plans import DEFAULT_CLOCK
from rosterwire.settings import Settings, Table, format_settings
from rosterwire.sinks.batches import COMPACT_EVERY, Batch
from rosterwire.sinks.crew_table import CrewTable
from rosterwire.sinks.parquet import read_published, write_report
from rosterwire.sources.feed import build_feed
from rosterwire.sources.inputs import BatchLimit, input_path
from rosterwire.streaming import runner
from rosterwire.streaming.backlog import handle_backlog
from rosterwire.streaming.ingest import Ingest, parse_for_ingest
from rosterwire.streaming.supervisor import Supervisor, wait_until
from rosterwire.workspace import output_folder


def crew_feed_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Crash the ingest job mid-batch, restart it, and return the rows written by the feed.

    The failure is injected after the first batch is written but before its checkpoint commit, so the restart
    replays that batch. A final run must be a no-op. Each batch contains at most ``limit``
    messages (default: two thirds of the feed).
    """
    out = output_folder(spark, out_dir)
    feed = build_feed(spark, data_dir)
    table = CrewTable(
        spark, f"{out}/crew_table", input_path(data_dir, "crew_table"), clock
    )
    ingest = Ingest(spark, table, out)
    if limit is None:
        limit = max(1, feed.count_landed() * 2 // 3)
    crashed_batch_ids: list[int] = []

    def write_then_crash(batch_df: DataFrame, batch: Batch) -> None:
        ingest(batch_df, batch)
        crashed_batch_ids.append(batch.batch_id)
        raise InterruptedError("planned stop of the restart drill")

    try:
        runner.run_query(
            feed.stream(), handle_backlog(write_then_crash, limit, out), out
        )
    except StreamingQueryException:
        if not crashed_batch_ids:
            raise
    runner.run_query(feed.stream(), handle_backlog(ingest, limit, out), out)
    last_batch_ids = ingest.counts.last_batch_ids()
    runner.run_query(feed.stream(), handle_backlog(ingest, limit, out), out)
    if ingest.counts.last_batch_ids() != last_batch_ids:
        raise RuntimeError("a start without new input wrote a batch")
    n_batches = sum(last_id + 1 for last_id in last_batch_ids.values())
    write_report(
        spark,
        out,
        batches=n_batches,
        crashed_in_batch=min(crashed_batch_ids, default=None),
    )
    return table.read_written()


def crew_table_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    compact_every: int = COMPACT_EVERY,
    grace_seconds: float = 0,
) -> DataFrame:
    """Compact endpoint 1's writes while ingesting endpoint 2, then compact everything and return the snapshot.

    The table also auto-compacts whenever ``compact_every`` batches are pending. Superseded files are deleted
    after ``grace_seconds``, which defaults to 0 because the drill's table has no other readers.
    """
    out = output_folder(spark, out_dir)
    seed_path = input_path(data_dir, "crew_table")
    table = CrewTable(
        spark, f"{out}/crew_table", seed_path, clock, compact_every, grace_seconds
    )
    ingest = Ingest(spark, table, out)

    def start_ingest(endpoint: int) -> StreamingQuery:
        messages = (
            build_feed(spark, data_dir, (endpoint,))
            .spread_if_small()
            .stream(BatchLimit.for_cores(spark))
        )
        return runner.start(
            parse_for_ingest(messages), ingest, f"{out}/checkpoint/endpoint-{endpoint}"
        )

    start_ingest(1).awaitTermination()
    second_query = start_ingest(2)
    try:
        table.compact()
        second_query.awaitTermination()
    finally:
        second_query.stop()
    table.compact()
    return read_published(spark, table.path, schema.CREW_TABLE)


def crew_feed_live_reconfigure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Switch a running feed to a different endpoint and target table by editing its settings file.

    Returns the rows of both tables, labeled by ``target``: ``primary`` must contain what endpoint 1
    delivered before the switch, and ``standby`` what endpoint 2 delivered after it. The file is edited while
    the first batch is still being written, and the feed detects the change by polling.
    """
    out = output_folder(spark, out_dir)
    feed = build_feed(spark, data_dir).spread_if_small()
    first_source, second_source = feed.sources
    # The result is deterministic only if the first batch consumes all data landed by endpoint 1.
    limits = {
        "tasks_per_batch": feed.n_tasks,
        "max_bytes_per_batch": files.size(spark, first_source.path) + 1,
    }
    initial = Settings(
        (first_source,),
        Table(f"{out}/primary"),
        out,
        f"{out}/checkpoint",
        reload_seconds=0.2,
        **limits,
    )
    updated = replace(initial, sources=(second_source,), target=Table(f"{out}/standby"))
    settings_path = f"{out}/settings-{uuid4().hex}.toml"
    files.write_text(spark, settings_path, format_settings(initial))
    with ThreadPoolExecutor(1) as pool, Supervisor(
        spark, settings_path, clock
    ) as supervisor, supervisor.watching() as watcher:
        catch_up_future = pool.submit(supervisor.catch_up)
        wait_until(
            lambda: supervisor.batch_began.is_set() or catch_up_future.done(), watcher
        )
        files.overwrite_text(spark, settings_path, format_settings(updated))
        wait_until(lambda: supervisor.settings == updated, watcher)
        supervisor.catch_up(watcher)
    primary, standby = (
        CrewTable(spark, f"{out}/{name}").read().select(lit(name).alias("target"), "*")
        for name in ("primary", "standby")
    )
    return primary.unionByName(standby)
