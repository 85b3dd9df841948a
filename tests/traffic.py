"""Helpers to measure Spark task I/O and generate synthetic rows wide enough to show up in those metrics."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

VALUE_BYTES = 4000


def _get_io_totals(spark) -> dict[str, int]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    totals = context.statusStore().executorSummary("driver")
    return {"shuffled": totals.totalShuffleWrite(), "read": totals.totalInputBytes()}


def _iter_stages_newest_first(spark) -> Iterator:
    context = spark.sparkContext
    no_quantiles = context._gateway.new_array(context._jvm.double, 0)
    stages = (
        context._jsc.sc()
        .statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def measured(spark) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the block's I/O: ``shuffled`` and ``read`` bytes, and ``rows_read``."""
    baseline, metrics = _get_io_totals(spark), {}
    last_stage_id = next(
        (stage.stageId() for stage in _iter_stages_newest_first(spark)), -1
    )
    yield metrics
    metrics.update(
        {name: total - baseline[name] for name, total in _get_io_totals(spark).items()}
    )
    stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, _iter_stages_newest_first(spark)
    )
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)


def make_wide_value(seed: int) -> str:
    """Return a random hex string that resists shuffle compression."""
    return random.Random(seed).randbytes(VALUE_BYTES // 2).hex()


def make_wide_row(sequence_id: int, **overrides) -> dict:
    """Build a wide crew row for a single-row message with the given sequence ID."""
    key = {
        "messagesequenceid": str(sequence_id),
        "flight_id": "F",
        "mm_leg_id": "L",
        "id_no": "A",
    }
    return {**key, "staff_name": make_wide_value(sequence_id), **overrides}
