"""Read and write a tokenized corpus as compressed files, sorted by ascending document id.

A corpus directory contains:

* ``blocks``: Parquet files with one row per block of whole documents. Each row holds the document ids, lengths and
  token ids, encoded as described in :mod:`rosterwire.llm.rans`. Each block can be decoded independently.
* ``manifest.json``: the corpus-wide token frequencies shared by all blocks, and the global token offset of each
  partition. It is written last, so a directory without it is incomplete.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, size, xxhash64

from rosterwire import files
from rosterwire.llm import rans
from rosterwire.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    list_array,
    slice_by_budget,
    struct_array,
)
from rosterwire.llm.frames import map_batches, sanitize_utf8, with_arrow_columns
from rosterwire.llm.tokenizing import encoder_for
from rosterwire.workspace import materialize, temporary_steps

_BLOCK_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, min_doc_id BIGINT, max_doc_id BIGINT, "
    "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, coded BINARY"
)
# Blocks are large and already compressed. Small row groups keep files splittable and limit reader memory use.
_BLOCK_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
_SLICE_BYTES = 40 * 1024 * 1024


def _tokenize(
    texts: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize the texts and return ``doc_id`` and ``ids``, the packed token ids with ``end_id`` appended."""
    broadcast_definition = texts.sparkSession.sparkContext.broadcast(definition)

    def tokenize(batch: pa.Array) -> pa.StructArray:
        ids, lengths = encoder_for(broadcast_definition.value).encode(batch)
        terminated_ids = np.insert(ids.astype(id_dtype), lengths.cumsum(), end_id)
        return struct_array(
            ids=binary_array(terminated_ids, lengths_to_offsets(lengths + 1))
        )

    return with_arrow_columns(
        texts, tokenize, "ids BINARY", sanitize_utf8("text"), slice_bytes=_SLICE_BYTES
    ).drop("text")


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task pre-aggregates to at most one row per id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = flatten_bytes(batch["ids"])[0].view(id_dtype)
            for chunk in np.array_split(ids, len(ids) // 2**20 + 1):
                counts += np.bincount(chunk, minlength=vocab_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_batches(
        tokenized.select("ids"), count_ids, "id BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_blocks(
    tokenized: DataFrame, frequencies: np.ndarray, id_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Range-partition and sort the documents, then encode each partition block by block."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, offset = rans.RansCodec(frequencies), 0
        for batch in batches:
            lengths = byte_lengths(batch["ids"]) // id_dtype.itemsize
            for rows in slice_by_budget(lengths, block_tokens):
                ids = flatten_bytes(batch["ids"][rows])[0].view(id_dtype)
                doc_ids = batch["doc_id"][rows]
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "min_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
                        "max_doc_id": doc_ids[-1:],
                        "doc_ids": list_array(doc_ids, np.array([len(doc_ids)])),
                        "lengths": [lengths[rows]],
                        "coded": [codec.encode(ids)],
                    }
                )
                offset += len(ids)

    # Include a unique row id in the range key so that heavily duplicated rows can spread across partitions.
    keyed_docs = tokenized.withColumns(
        {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "content", "row"
    ).sortWithinPartitions("doc_id", "content")
    return map_batches(
        sorted_docs.select("doc_id", "ids"), encode_blocks, _BLOCK_SCHEMA
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 2**21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the corpus to a new directory, sorted by integer id.

    ``tokenizer_file`` only needs to exist on the driver. A null or empty text produces just ``end_id``. Null document
    ids sort first. Rows with duplicate ids are all written, in a deterministic order based on their content. A block
    holds at most ``block_tokens`` tokens, or a single longer document. Other columns are ignored, and an empty input
    produces a corpus with no blocks.
    """
    if not 0 <= end_id < 2**24:
        raise ValueError("the end id must be a token id, or a free one near them")
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text("utf-8")
    vocab_size = max(encoder_for(definition).highest_id, end_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    with temporary_steps():
        tokenized = materialize(_tokenize(texts, definition, end_id, id_dtype))
        frequencies = rans.quantise(_count_token_ids(tokenized, vocab_size, id_dtype))
        blocks = _encode_blocks(tokenized, frequencies, id_dtype, block_tokens)
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")

    # This collects only one row per shuffle partition.
    partition_sizes = sorted(
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    starts = lengths_to_offsets(
        np.array([n_tokens for _, n_tokens in partition_sizes], np.int64)
    ).tolist()
    manifest = {
        "tokenizer": Path(tokenizer_file).name,
        "end_id": end_id,
        "n_tokens": starts[-1],
        "part_starts": [
            [partition_id, start]
            for (partition_id, _), start in zip(partition_sizes, starts)
        ],
        "frequencies": frequencies.tolist(),
    }
    files.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def read_token_files(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Decode a corpus into ``doc_id``, ``start``, ``n_tokens`` and ``ids``, in parallel and without a shuffle.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, a binary value of
    little-endian unsigned 32-bit integers. With an inclusive ``id_range``, only the blocks and segments containing
    those documents are decoded. A checksum mismatch in a block fails the job.
    """
    manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
    frequencies = np.array(manifest["frequencies"])
    partition_starts = dict(manifest["part_starts"])

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = rans.RansCodec(frequencies)
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            offsets = lengths_to_offsets(np.array(block["lengths"]))[
                block["first"] : block["end"] + 1
            ]
            ids = codec.decode(block["coded"], int(offsets[0]), int(offsets[-1]))
            lengths = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        block["doc_ids"][block["first"] : block["end"]], pa.int64()
                    ),
                    "start": partition_starts[block["part"]]
                    + block["offset"]
                    + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": (
                        binary_array(ids, lengths_to_offsets(lengths))
                        if packed
                        else list_array(ids.view("<i4"), lengths)
                    ),
                }
            )

    blocks = _read_blocks(spark, path)
    doc_range_cols = {"first": lit(0), "end": size("doc_ids")}
    if id_range:
        min_id, max_id = sorted(id_range)
        blocks = blocks.filter(
            (col("max_doc_id") >= min_id) & (col("min_doc_id") <= max_id)
        )
        doc_range_cols = {
            "first": size(
                F.filter("doc_ids", lambda doc_id: doc_id.isNull() | (doc_id < min_id))
            ),
            "end": size(
                F.filter("doc_ids", lambda doc_id: doc_id.isNull() | (doc_id <= max_id))
            ),
        }
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return map_batches(blocks.withColumns(doc_range_cols), decode_blocks, schema)
