"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same directory overwrites a batch job's tables or resumes
a streaming job. A ``.sql`` file next to a job defines its expected result as a DuckDB reference query,
written for clarity rather than for scale; the tests compare the job's output against it.
"""

from datetime import UTC, datetime

# Default audit timestamp for writes, fixed so that reruns produce identical tables.
DEFAULT_CLOCK = datetime(2024, 4, 1, tzinfo=UTC)
