"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last preserve their input columns, including extra columns of any name. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from rosterwire.llm.decontamination import drop_contaminated
from rosterwire.llm.jaccard_join import JaccardJoin
from rosterwire.llm.language import LanguageModel
from rosterwire.llm.mixing import mix, assign_cyclic_weights
from rosterwire.llm.queries import SOURCE_WEIGHTS, read_table, write_and_verify_tokens
from rosterwire.session import build_session
from rosterwire.workspace import temporary_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents that match none of those languages.

    Null texts and texts without letters are dropped. A document with a null ``lang`` is classified by its text like
    any other, but if no document is labeled, no language is known and all documents are dropped.
    """
    return LanguageModel.fit(docs).drop_rejected(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Texts without words are kept."""
    return JaccardJoin().drop_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages from the data directory's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight the sources, preserving the total word count. A document appears once per epoch with its original id.

    Null counts as a separate source, and texts without words are dropped. ``n_chars`` is recomputed for the one
    truncated text per source.
    """
    packed = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    mixed = mix(packed, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    truncated = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return mixed.select(
        when(col("is_cut"), truncated).otherwise(col("original")).alias("row")
    ).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return what was stored for each row."""
    return write_and_verify_tokens(docs, out_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the data directory's documents, materializing each result as Parquet for the next stage.

    Each intermediate result is deleted as soon as the next one is complete. Token files are written to
    ``out_dir/tokens``, by default in a new directory under ``spark.checkpoint.dir``.
    """

    def run_stages(
        stages: list[Callable[[SparkSession, DataFrame, str], DataFrame]],
    ) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        with temporary_steps() as materialize:
            return materialize(stages[-1](spark, run_stages(stages[:-1]), sf_dir))

    *filters, write = (stage for _, stage in STAGES)
    return run_stages([*filters, partial(write, out_dir=out_dir)])


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the token files and their index"
    )
    arguments = parser.parse_args()
    with temporary_steps():
        run(build_session(), arguments.data_dir, arguments.out_dir).write.parquet(
            f"{arguments.out_dir}/index"
        )


if __name__ == "__main__":
    main()
