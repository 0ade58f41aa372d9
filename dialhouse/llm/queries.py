"""Queries that run each corpus operator on a full snapshot table. Long outputs are reduced to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialhouse.llm import bpe
from dialhouse.llm.decontamination import find_contamination
from dialhouse.llm.line_dedup import remove_repeated_lines
from dialhouse.llm.quality import train_quality_model
from dialhouse.llm.search import build_index, search
from dialhouse.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, scan_secrets
from dialhouse.llm.simhash import near_duplicate_components
from dialhouse.llm.substring_dedup import remove_repeated_substrings
from dialhouse.llm.toxicity import train_toxicity_model
from dialhouse.llm.training import TextModel, score_documents
from dialhouse.llm.url_filter import classify_urls
from dialhouse.sources.snapshot import read_table

VOCABULARY = "word_bpe_49k.json"

# Inclusive score thresholds for classifying a text as high quality or toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7
# A document is used as a query if its id is a multiple of this value.
QUERY_SPACING = 50

URL_RULES = """
SELECT * FROM VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')
AS rules (verdict, host, path)
"""


def _read_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, snapshot: str, name: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, snapshot, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(name).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_snapshot_quality_model(spark: SparkSession, snapshot: str) -> TextModel:
    """Train the quality model on the snapshot's labelled documents, holding out one of five folds."""
    return train_quality_model(
        _read_documents(spark, snapshot),
        _read_training_labels(spark, snapshot, "quality", _in_fold(0, 5)),
    )


def select_token_digests(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    return encoded.select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded_text").alias("decoded_sha256"),
        *extra_columns,
    )


def bpe_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return select_token_digests(
        bpe.encode(_read_documents(spark, snapshot), VOCABULARY, and_decode=True)
    )


def quality_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    scored = score_documents(
        _read_documents(spark, snapshot), fit_snapshot_quality_model(spark, snapshot)
    )
    return _select_predictions(scored, _in_fold(0, 5), GOOD_FROM)


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is in the held-out fold (one of three)."""
    docs = _read_documents(spark, snapshot)
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, snapshot, "toxic", held_out)
    )
    return _select_predictions(score_documents(docs, model), held_out, TOXIC_FROM)


def simhash_components(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near-duplicates."""
    components = near_duplicate_components(_read_documents(spark, snapshot))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def substring_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    return remove_repeated_substrings(_read_documents(spark, snapshot)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def bm25_top_k(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 10 matches in the corpus for the full text of every 50th document, including self-matches."""
    docs = _read_documents(spark, snapshot)
    queries = docs.filter(F.col("doc_id") % QUERY_SPACING == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(build_index(docs), queries)


def url_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Pages that match no rule are allowed."""
    pages = read_table(spark, snapshot, "pages")
    return classify_urls(pages, spark.sql(URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def secret_spans(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, snapshot), whole_matches=True).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        _sha256(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND))
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and digest of the matching items."""
    return find_contamination(
        _read_documents(spark, snapshot), read_table(spark, snapshot, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove from each document any three-line windows that appear earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, snapshot)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )
