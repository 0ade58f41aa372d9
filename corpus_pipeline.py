"""Pipeline that turns raw documents into training tokens, built on ``dialhouse.llm``.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SNAPSHOT OUTPUT

The snapshot contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the output of
the previous one, and all but the last preserve the input columns. See each stage's operator for how it handles
null or duplicate ids, null text and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialhouse.llm import bpe
from dialhouse.llm.decontamination import drop_contaminated
from dialhouse.llm.documents import unpack_extra_columns, pack_extra_columns
from dialhouse.llm.line_dedup import remove_repeated_lines
from dialhouse.llm.queries import (
    GOOD_FROM,
    VOCABULARY,
    fit_snapshot_quality_model,
    select_token_digests,
)
from dialhouse.llm.simhash import drop_near_duplicates
from dialhouse.llm.training import score_documents
from dialhouse.session import build_session, materialize
from dialhouse.sources.snapshot import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score_documents(
        pack_extra_columns(docs), fit_snapshot_quality_model(spark, sf_dir)
    )
    return unpack_extra_columns(scored.filter(F.col("score") >= GOOD_FROM))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, recompute ``n_chars`` and drop documents that lose every line."""
    deduped = remove_repeated_lines(pack_extra_columns(docs)).filter(
        "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_extra_columns(
        deduped.withColumn("row", F.col("row").withField("n_chars", n_chars))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    return select_token_digests(
        bpe.encode(docs.select("doc_id", "text"), VOCABULARY, and_decode=True),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing to Parquet in shared storage between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize the documents of a snapshot."
    )
    parser.add_argument("snapshot")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.snapshot).write.parquet(
        arguments.output
    )
