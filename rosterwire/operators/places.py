"""Filter wide rows by file position to avoid shuffling them.

Rows are selected on a narrow projection that includes each row's position in its file. The selection is joined back
to the wide rows as a bitmap with one bit per row, which can be broadcast at far larger row counts than the keys can.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_list, expr, map_from_entries, struct

from rosterwire.workspace import materialize

# A row position is one bit in a bitmap word, which covers 64 consecutive rows of a file.
WORD_KEY = ("_file", "_word")
BITS = "_bits"

_WORDS_PER_BLOCK = 64
# About a billion rows. Above this, fall back to a sort-merge join on file and block.
_MAX_BROADCAST_BLOCKS = 250_000


def _with_bitmap_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.row_index DIV 64 AS _word",
        f"shiftleft(1L, CAST(_metadata.row_index % 64 AS INT)) AS {BITS}",
    )


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add the ``WORD_KEY`` and ``BITS`` columns, materializing ``df`` first if it has no Parquet row metadata.

    Rows derived from the same source row share a position, so they can only be selected together.
    """
    try:
        return _with_bitmap_columns(df)
    except AnalysisException:
        return _with_bitmap_columns(materialize(df))


def split_by_position(
    indexed: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`with_row_positions` into the rows at ``positions`` and all other rows.

    A row of ``positions`` may have several bits set.
    """
    block_sql = f"_word DIV {_WORDS_PER_BLOCK} AS _block"
    slot_sql = f"CAST(_word % {_WORDS_PER_BLOCK} AS INT)"
    words = positions.groupBy(*WORD_KEY).agg(bit_or(BITS).alias(BITS))
    bits_by_slot = map_from_entries(collect_list(struct(expr(slot_sql), BITS))).alias(
        "by_slot"
    )
    bitmap_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), slot -> coalesce(by_slot[slot], 0L)) AS _bitmap"
    bitmaps = materialize(
        words.groupBy("_file", expr(block_sql))
        .agg(bits_by_slot)
        .selectExpr("_file", "_block", bitmap_sql)
    )

    hint = "broadcast" if bitmaps.count() <= _MAX_BROADCAST_BLOCKS else "merge"
    joined = indexed.selectExpr("*", block_sql).join(
        bitmaps.hint(hint), ["_file", "_block"], "left"
    )
    is_selected = expr(f"(coalesce(_bitmap[{slot_sql}], 0L) & {BITS}) != 0")
    columns = indexed.drop(*WORD_KEY, BITS).columns
    return joined.filter(is_selected).selectExpr(*columns), joined.filter(
        ~is_selected
    ).selectExpr(*columns)
