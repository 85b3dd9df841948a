"""Exact substring deduplication across a corpus using suffix arrays.

A suffix array of the whole corpus would not fit on one machine. Instead, texts are split into segments so that equal
windows get the same anchor (:mod:`rosterwire.llm.pieces`), and one suffix array is built per anchor
(:mod:`rosterwire.llm.suffix_array`). Equal windows are adjacent in that array and are compared byte by byte. Before
any text is shuffled, anchors that occur only once are dropped, and identical segments are counted and deduplicated.

A skewed anchor with many distinct segments, such as at the edges of a common passage, is salted into several buckets.
Each bucket forwards one copy of each of its windows to the next round, which segments them with longer anchors. The
final round uses whole windows as anchors, so every duplicate is found while buckets stay small.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from rosterwire.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    list_array,
    merge_spans,
    parent_row_indices,
    concat_ranges,
    find_runs,
    slice_by_budget,
    struct_array,
)
from rosterwire.llm.frames import digest, map_batches, with_arrow_columns
from rosterwire.llm.pieces import MinimizerSegments
from rosterwire.llm.suffix_array import build_suffix_arrays
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.workspace import materialize, temporary_steps

_SEGMENT_SCHEMA = (
    "id BINARY, start INT, size INT, anchor BIGINT, recurring BOOLEAN, piece BINARY"
)
# Spans within segments. Duplicate spans have null data; spans forwarded to the next round include their bytes.
_SPAN_SCHEMA = "piece BINARY, start INT, end INT, data BINARY"
_SEGMENT_BATCH_BYTES = 4 * 1024 * 1024
_SORT_BATCH_BYTES = 1024 * 1024
_COMPARE_BATCH_BYTES = 256 * 1024


def _segment_texts(texts: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    """Split texts into segments and return each segment's position, anchor and digest, without its bytes."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_budget(
                byte_lengths(batch["data"]), _SEGMENT_BATCH_BYTES
            ):
                data, offsets = flatten_bytes(batch["data"][chunk])
                segments, view = MinimizerSegments.cut(
                    data, offsets, window_bytes, anchor_bytes
                ), memoryview(data)
                spans = zip(segments.starts.tolist(), segments.ends.tolist())
                digests = [
                    blake2b(view[start:end], digest_size=16).digest()
                    for start, end in spans
                ]
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk].take(segments.rows),
                        "start": pa.array(
                            segments.starts - offsets[segments.rows], pa.int32()
                        ),
                        "size": pa.array(segments.ends - segments.starts, pa.int32()),
                        "anchor": segments.anchors,
                        "recurring": segments.recurring,
                        "piece": pa.array(digests, pa.binary()),
                    }
                )

    return map_batches(texts, segment_batches, _SEGMENT_SCHEMA)


def _bucket_offsets(segments: pa.RecordBatch) -> np.ndarray:
    return np.union1d(
        *(
            lengths_to_offsets(find_runs(segments[name].to_numpy())[1])
            for name in ("anchor", "salt")
        )
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into batches of about ``_SORT_BATCH_BYTES`` without splitting a bucket."""
    pending = None
    for batch in filter(len, batches):
        segments = batch if pending is None else pa.concat_batches([pending, batch])
        bucket_offsets = _bucket_offsets(segments)
        chunks = slice_by_budget(
            np.diff(flatten_bytes(segments["data"])[1][bucket_offsets]),
            _SORT_BATCH_BYTES,
        )
        *complete, pending = (
            segments[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            for chunk in chunks
        )
        yield from complete
    if pending is not None:
        yield pending


def _search_buckets(
    segments: pa.RecordBatch, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in each bucket and, for salted buckets, spans covering each distinct window once."""
    data, offsets = flatten_bytes(segments["data"])
    byte_to_segment = parent_row_indices(np.diff(offsets))
    suffixes = build_suffix_arrays(data, offsets[_bucket_offsets(segments)])
    starts = suffixes[
        (np.arange(len(data)) + window_bytes <= offsets[1:][byte_to_segment])[suffixes]
    ]

    windows = sliding_window_view(data, window_bytes)
    batch_size = _COMPARE_BATCH_BYTES // window_bytes + 1
    equals_previous = np.zeros(len(starts) + 1, bool)
    for i in range(0, len(starts), batch_size):
        sorted_windows = windows[starts[i : i + batch_size + 1]]
        equals_previous[i + 1 : i + len(sorted_windows)] = (
            sorted_windows[1:] == sorted_windows[:-1]
        ).all(1)

    def build_spans(window_starts: np.ndarray, with_data: bool) -> pa.RecordBatch:
        rows, run_starts, run_ends = merge_spans(
            byte_to_segment[window_starts], window_starts, window_starts + 1
        )
        sizes = run_ends + window_bytes - 1 - run_starts
        content = (
            binary_array(
                data[concat_ranges(run_starts, sizes)], lengths_to_offsets(sizes)
            )
            if with_data
            else [None] * len(rows)
        )
        return pa.record_batch(
            {
                "piece": segments["piece"].take(rows),
                "start": pa.array(run_starts - offsets[rows], pa.int32()),
                "end": pa.array(run_starts - offsets[rows] + sizes, pa.int32()),
                "data": pa.array(content, pa.binary()),
            }
        )

    is_salted = segments["is_salted"].to_numpy(zero_copy_only=False)[
        byte_to_segment[starts]
    ]
    yield build_spans(
        starts[equals_previous[:-1] | equals_previous[1:]], with_data=False
    )
    yield build_spans(starts[is_salted & ~equals_previous[:-1]], with_data=True)


def _bucket_and_search(
    texts: DataFrame,
    distinct_segments: DataFrame,
    window_bytes: int,
    bucket_pieces: int | None,
) -> DataFrame:
    """Fetch the bytes of the distinct segments, repartition them into buckets, and search each for duplicates."""
    anchor_stats = aggregate_for_skew_join(
        distinct_segments,
        ["anchor"],
        count("*").alias("n_pieces"),
        F.min("copies").alias("fewest"),
    )
    # Skip anchors whose segments all occur more than once, as those are already known to be full duplicates.
    candidates = distinct_segments.join(
        anchor_stats.filter(col("fewest") == 1).hint("merge"), "anchor"
    )
    n_buckets = ceil(col("n_pieces") / bucket_pieces) if bucket_pieces else lit(1)
    salt = pmod(xxhash64("piece"), n_buckets).alias("salt")
    is_salted = (n_buckets > 1).alias("is_salted")
    request = struct(
        "example.start", "example.size", "piece", "anchor", "n_pieces", salt, is_salted
    )
    requests_by_text = candidates.groupBy("example.id").agg(
        collect_list(request).alias("requests")
    )

    def with_bytes(request: Column) -> Column:
        return request.withField(
            "data", substring("data", request["start"] + 1, request["size"])
        )

    source_texts = texts.dropDuplicates(["id"]).join(
        requests_by_text.hint("merge"), "id"
    )
    segments_with_data = source_texts.select(inline(transform("requests", with_bytes)))
    # Sort similar-sized buckets together, since a batch takes as many iterations as its largest bucket.
    buckets = segments_with_data.repartition("anchor", "salt").sortWithinPartitions(
        "n_pieces", "anchor", "salt"
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _rebatch_by_bucket(batches):
            yield from _search_buckets(segments, window_bytes)

    return map_batches(buckets, search_buckets, _SPAN_SCHEMA)


def _translate_spans(
    occurrences: DataFrame, child_key: str, parent_key: str, spans: DataFrame
) -> DataFrame:
    """Convert child-relative spans to parent-relative spans by adding the ``start`` of each occurrence of the child."""
    shifted_cols = (col("offset") + col(name) for name in ("start", "end"))
    offsets = occurrences.select(child_key, parent_key, col("start").alias("offset"))
    return (
        offsets.join(spans.hint("merge"), child_key)
        .select(parent_key, *shifted_cols)
        .toDF(parent_key, "start", "end")
    )


def _find_duplicate_spans(
    texts: DataFrame, window_bytes: int, anchor_sizes: Sequence[int], bucket_pieces: int
) -> DataFrame:
    """Return the ``id``, ``start`` and ``end`` of duplicate spans, which may overlap.

    ``texts`` must have a ``data`` column and its digest as ``id``.
    """
    with temporary_steps() as materialize_result:
        segments = materialize(_segment_texts(texts, window_bytes, anchor_sizes[0]))
        anchor_counts = aggregate_for_skew_join(
            segments, ["anchor"], F.sum(col("recurring").cast("int") + 1).alias("n")
        )
        candidates = segments.join(
            anchor_counts.filter(col("n") > 1).hint("merge"), "anchor", "left_semi"
        )
        occurrences = materialize_result(
            aggregate_for_skew_join(
                candidates,
                ["id", "start", "size", "anchor", "piece"],
                count("*").alias("copies"),
            )
        )

    example = F.min(struct("id", "start", "size")).alias("example")
    distinct_segments = materialize(
        occurrences.groupBy("piece", "anchor").agg(
            F.sum("copies").alias("copies"), example
        )
    )
    bucket_spans = materialize(
        _bucket_and_search(
            texts,
            distinct_segments,
            window_bytes,
            bucket_pieces if anchor_sizes[1:] else None,
        )
    )

    duplicate_segments = distinct_segments.filter(col("copies") > 1).select(
        "piece", lit(0), "example.size"
    )
    spans = (
        bucket_spans.filter(col("data").isNull()).drop("data").union(duplicate_segments)
    )
    forwarded_spans = bucket_spans.filter(col("data").isNotNull()).withColumn(
        "id", digest("data")
    )
    if not forwarded_spans.isEmpty():
        cross_bucket_spans = _find_duplicate_spans(
            forwarded_spans.select("id", "data"),
            window_bytes,
            anchor_sizes[1:],
            bucket_pieces,
        )
        spans = spans.union(
            _translate_spans(forwarded_spans, "id", "piece", cross_bucket_spans)
        )
    return _translate_spans(occurrences, "piece", "id", spans)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    span_bounds = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    rows, starts, ends = merge_spans(
        parent_row_indices(spans.value_lengths().fill_null(0).to_numpy()), *span_bounds
    )
    boundaries = np.concatenate(
        [[0], (np.stack([starts, ends]) + offsets[rows]).T.ravel(), [len(data)]]
    )
    keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return struct_array(
        kept=binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed)),
        removed=list_array(
            struct_array(start=starts, end=ends),
            np.bincount(rows, minlength=len(texts)),
        ),
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    text_col: str = "text",
    bucket_pieces: int = 12,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, within or across texts.

    Duplicates are detected on the original input, and all occurrences are removed, including overlapping ones. Two
    columns are added or replaced:

    * ``removed``: the maximal removed spans, as zero-based UTF-8 byte offsets ``start`` and ``end`` (exclusive);
    * ``kept``: the remaining bytes. The column is binary because a duplicate may start or end mid-character.

    Null texts are treated as empty. No rows are dropped, and identical rows count as duplicates of each other. Matches
    never cross text boundaries. ``bucket_pieces`` is the target number of segments per suffix array and does not
    affect the result.
    """
    if min_bytes < 1 or bucket_pieces < 1:
        raise ValueError(
            "a repeat needs at least one byte, and a bucket at least one piece"
        )
    anchor_sizes = sorted(
        {max(1, min_bytes // 3), min_bytes - min_bytes // 12, min_bytes}
    )
    data = coalesce(col(text_col).cast("binary"), lit(b""))
    keyed_docs = docs.select(struct("*").alias("row"), digest(data).alias("id"))
    texts = docs.filter(octet_length(text_col) >= min_bytes).select(
        digest(data).alias("id"), data.alias("data")
    )

    with temporary_steps() as materialize_result:
        spans = _find_duplicate_spans(texts, min_bytes, anchor_sizes, bucket_pieces)
        spans_by_text = materialize_result(
            spans.groupBy("id").agg(collect_list(struct("start", "end")).alias("spans"))
        )

    docs_with_spans = keyed_docs.join(spans_by_text.hint("merge"), "id", "left")
    schema = "kept BINARY, removed ARRAY<STRUCT<start: INT, end: INT>>"
    input_cols = col("row")[text_col].cast("binary"), col("spans")
    deduplicated = with_arrow_columns(
        docs_with_spans,
        _remove_spans,
        schema,
        *input_cols,
        slice_bytes=_SEGMENT_BATCH_BYTES
    )
    output_row = (
        col("row").withField("kept", col("kept")).withField("removed", col("removed"))
    )
    return deduplicated.select(output_row.alias("row")).select("row.*")
