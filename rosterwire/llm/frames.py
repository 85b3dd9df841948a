"""DataFrame helpers shared by several operators."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import rosterwire
from rosterwire.llm.arrays import byte_lengths, slice_by_budget
from rosterwire.workspace import materialize, temporary_steps

# Small enough for a slice to stay in the CPU cache across repeated numpy passes.
_SLICE_BYTES = 128 * 1024


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH``. Unless installed, it must be at the same path as the driver's."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(rosterwire.__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string"))


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a compact key in place of the full text."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = _SLICE_BYTES,
    row_bytes: int = 256,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays, replacing any with the same names.

    Only the given columns are serialized to Python. ``func`` receives slices of whole rows with about
    ``slice_bytes`` of text, where each row counts as its text length plus ``row_bytes`` of overhead.
    """
    ship_package_to_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_budget(byte_lengths(columns[0]) + row_bytes, slice_bytes)
        results = (
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in slices
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    temp_col = f"_{uuid4().hex}"
    computed = df.withColumn(
        temp_col, arrow_udf(apply_in_slices, result_type)(text, *extra_cols)
    )
    return computed.withColumns(
        {name: col(temp_col)[name] for name in result_type.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the workers."""
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group. Scales to groups of any size.

    Rows are range-partitioned and summed within each partition, then offset by their group's totals from the
    preceding partitions. Null keys form their own group. Ties in ``order_by`` are ordered nondeterministically.
    """

    def to_struct_key(columns: Sequence[Column | str]) -> Column:
        fields = (
            col(column) if isinstance(column, str) else column
            for column in columns or [lit(0)]
        )
        return struct(*(field.alias(f"key{i}") for i, field in enumerate(fields)))

    with temporary_steps() as persist:
        keys = (
            to_struct_key(group_by).alias("group"),
            to_struct_key(order_by).alias("place"),
            monotonically_increasing_id().alias("tie"),
        )
        # Materialize the input since range partitioning reads it twice, and the output since ranges vary between runs.
        keyed = materialize(
            df.select(struct("*").alias("row"), value.alias("value"), *keys)
        )
        partitioned = persist(
            keyed.repartitionByRange("group", "place", "tie").withColumn(
                "range", spark_partition_id()
            )
        )

    def sum_preceding(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("value").over(window), lit(0))

    range_keys = ["group", "range"]
    totals = partitioned.groupBy(*range_keys).agg(F.sum("value").alias("value"))
    offsets = totals.select(
        *range_keys, sum_preceding(["group"], "range").alias("carried")
    )
    prefix_sum = col("carried") + sum_preceding(range_keys, "place", "tie")
    summed = partitioned.join(offsets.hint("shuffle_hash"), range_keys).select(
        "row", prefix_sum.alias("total")
    )
    return summed.select(
        col("row").withField(output_col, col("total")).alias("row")
    ).select("row.*")
