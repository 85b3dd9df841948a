"""Read the messages landed by any number of queue endpoints as a single DataFrame.

Each message has the columns ``endpoint``, ``seq``, ``enqueued_at`` and ``message``. Rows with a null or
empty body are filtered out.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
)

from rosterwire import files, schema
from rosterwire.functions.charset import with_decoded_message
from rosterwire.sources.inputs import NO_LIMIT, BatchLimit, input_path, stream_files

_FILE_FORMATS = {
    "text": ("parquet", schema.QUEUE_TEXT),
    "bytes": ("parquet", schema.QUEUE_BYTES),
    "files": (
        "binaryFile",
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
    ),
}
_MIN_BYTES_PER_TASK = 64 * 1024
_MIN_BYTES_PER_CORE = 16 * 1024 * 1024


@dataclass(frozen=True)
class Source:
    """The landing directory for an endpoint's messages.

    ``body`` selects the storage format: ``text`` or ``bytes`` for Parquet rows, or ``files`` for one
    file per message, with a file name that starts with the message's ``seq``.
    """

    endpoint: int
    path: str
    body: str = "text"

    def __post_init__(self) -> None:
        if self.body not in _FILE_FORMATS:
            raise ValueError(
                f"body must be one of {sorted(_FILE_FORMATS)}, not {self.body!r}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        file_format, row_schema = _FILE_FORMATS[self.body]
        return self._landed_rows(spark.read.load(self.path, file_format, row_schema))

    def stream(self, spark: SparkSession, limit: BatchLimit = NO_LIMIT) -> DataFrame:
        file_format, row_schema = _FILE_FORMATS[self.body]
        return self._landed_rows(
            stream_files(spark, self.path, row_schema, limit, file_format)
        )

    def _landed_rows(self, raw_df: DataFrame) -> DataFrame:
        if self.body != "files":
            return raw_df
        seq = regexp_extract("path", r"/([0-9]+)[^/]*\z", 1).try_cast("bigint")
        missing_seq_error = raise_error(
            concat(lit("a message file's name must begin with its seq: "), "path")
        )
        return raw_df.select(
            coalesce(seq, missing_seq_error).alias("seq"),
            col("modificationTime").alias("enqueued_at"),
            col("content").alias("body"),
        )


@dataclass(frozen=True)
class Feed:
    """The union of several sources, without deduplication, optionally repartitioned into ``n_tasks`` partitions.

    ``charset`` lists the charsets to try, in order, when decoding binary messages.
    """

    spark: SparkSession
    sources: tuple[Source, ...]
    charset: str = "UTF-8"
    n_tasks: int | None = None

    def _messages(
        self, load: Callable[[Source], DataFrame], *extra_columns: str
    ) -> DataFrame:
        def load_messages(source: Source) -> DataFrame:
            non_empty_df = load(source).filter(octet_length("body") > 0)
            if source.body == "text":
                decoded_df = non_empty_df.selectExpr(
                    "*", "body AS message", "CAST(NULL AS STRING) AS charset"
                )
            else:
                decoded_df = with_decoded_message(non_empty_df, "body", self.charset)
            return decoded_df.select(
                lit(source.endpoint).alias("endpoint"),
                "seq",
                "enqueued_at",
                "message",
                *extra_columns,
            )

        messages_df = reduce(DataFrame.unionByName, map(load_messages, self.sources))
        return (
            messages_df.repartition(self.n_tasks, "seq")
            if self.n_tasks
            else messages_df
        )

    def read(self) -> DataFrame:
        """Read all messages landed so far."""
        return self._messages(lambda source: source.read(self.spark))

    def stream(self, limit: BatchLimit = NO_LIMIT) -> DataFrame:
        """Return the union of all source streams. ``limit`` caps each source's input per micro-batch."""
        return self._messages(lambda source: source.stream(self.spark, limit))

    def stream_with_charsets(self, limit: BatchLimit = NO_LIMIT) -> DataFrame:
        """Like :meth:`stream`, but include the detected ``charset`` (null if none matched or the source is text)."""
        return self._messages(
            lambda source: source.stream(self.spark, limit), "charset"
        )

    def count_landed(self) -> int:
        """Count the landed rows, including empty ones. For Parquet sources, this reads only metadata."""
        return reduce(
            DataFrame.union,
            (source.read(self.spark).select() for source in self.sources),
        ).count()

    def spread_if_small(self) -> Self:
        """Return this feed, repartitioned if it is too small to use all cores for costly work such as XML parsing.

        Messages compress so well that one row group can take minutes to process. Large feeds are never shuffled.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        n_bytes = sum(files.size(self.spark, source.path) for source in self.sources)
        n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
        return (
            replace(self, n_tasks=n_tasks)
            if n_tasks > 1 and n_bytes < n_cores * _MIN_BYTES_PER_CORE
            else self
        )


def build_feed(
    spark: SparkSession,
    data_dir: str,
    endpoints: tuple[int, ...] = (1, 2),
    charset: str = "UTF-8",
) -> Feed:
    """Build the feed for a data directory, with ``queue_text`` as endpoint 1 and ``queue_bytes`` as endpoint 2."""
    formats = {1: "text", 2: "bytes"}
    sources = (
        Source(
            endpoint,
            input_path(data_dir, f"queue_{formats[endpoint]}"),
            formats[endpoint],
        )
        for endpoint in endpoints
    )
    return Feed(spark, tuple(sources), charset)


def read_messages(
    spark: SparkSession,
    data_dir: str,
    endpoints: tuple[int, ...] = (1, 2),
    charset: str = "UTF-8",
) -> DataFrame:
    """Read all messages in a data directory, repartitioning small inputs for parallelism."""
    return build_feed(spark, data_dir, endpoints, charset).spread_if_small().read()
