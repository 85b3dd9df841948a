"""Queries that run each operator, with its production settings, on the full tables of a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``. The queries
return digests instead of long texts and token ids.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from rosterwire import files
from rosterwire.llm.decontamination import with_contamination
from rosterwire.llm.jaccard_join import JaccardJoin
from rosterwire.llm.language import LanguageModel
from rosterwire.llm.mixing import plan_mix, assign_cyclic_weights
from rosterwire.llm.neighbours import NeighbourIndex
from rosterwire.llm.quality import QualityModel
from rosterwire.llm.sharding import with_shard, with_slots
from rosterwire.llm.substring_dedup import remove_duplicate_substrings
from rosterwire.llm.token_files import read_token_files, write_token_files
from rosterwire.llm.toxicity import ToxicityModel
from rosterwire.workspace import output_folder

N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# DuckDB reference query for :func:`benchmark_contamination`, written for clarity rather than for scale.
BENCHMARK_CONTAMINATION_SQL = (
    resources.files(__package__) / "benchmark_contamination.sql"
).read_text("utf-8")

_MIN_BYTES_PER_TASK = 512 * 1024
_TARGET_BYTES_PER_CORE = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning only if the files are too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    n_bytes = files.size(spark, f"{data_dir}/documents.parquet")
    n_tasks = min(cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_tasks, "doc_id")
        if n_tasks > 1 and n_bytes < cores * _TARGET_BYTES_PER_CORE
        else docs
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches at 5-gram Jaccard similarity >= 0.8."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more were added."""
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 8
    digest_cols = (
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    docs = read_table(spark, data_dir, "documents").select(*digest_cols)
    sharded = with_shard(with_shard(docs, N_SHARDS), N_SHARDS + 1, name="grown_shard")
    return with_slots(sharded).select(*docs.columns, "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with at most three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, excluding itself, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out from training."""
    held_out = _in_fold(0, 5)
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(_read_partitioned_documents(spark, data_dir))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[QualityModel | ToxicityModel],
    threshold: float,
) -> DataFrame:
    held_out = _in_fold(1, 3)
    model = model_cls.fit(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(_read_partitioned_documents(spark, data_dir)).select(
        "doc_id", held_out, "score", predicted
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels is held out from training."""
    return _classify_documents(spark, data_dir, QualityModel, threshold=0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A third of the labels is held out from training."""
    return _classify_documents(spark, data_dir, ToxicityModel, threshold=0.7)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    annotated = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long")
    items_digest = sha2(array_join("item_ids", ","), 256)
    count_cols = "doc_id", "n_words", "n_hit", n_items.alias("n_items")
    return annotated.select(
        *count_cols, items_digest.alias("items_sha256"), "contaminated"
    )


def write_and_verify_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to ``out_dir/tokens``, then read back each one's offset, token count and token id checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = f"{output_folder(spark, out_dir)}/tokens"
    write_token_files(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    tokens = read_token_files(spark, path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token files, and return a per-document summary read from those files."""
    return write_and_verify_tokens(
        _read_partitioned_documents(spark, data_dir), out_dir, tokenizer_dir
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of 400 bytes or more, and report the result for each document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
