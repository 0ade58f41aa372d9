"""Removing runs of lines that stand earlier in the corpus. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.llm.documents import document_key
from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize

WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with ``text`` cut down, and with ``n_lines`` and ``n_removed_lines`` added.

    Lines are parted by line feeds and compared exactly, blank ones too. Every ``window`` consecutive lines
    are hashed to 128 bits. Of equal windows the first stays, by id (null last) and then by place in the
    document; a line goes if any later window covers it. Windows are judged on the input.

    Every row is returned, with empty text if it loses all lines. A null or empty text has no lines and stays
    as it is. Rows with the same id rank by a hash of their text; if that is the same too, they are one
    document and each gets its result.

    Only hashes meet in the search, reduced in each task first. The texts are shuffled once, to meet their cuts.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one line, not {window}")
    keyed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    marked = join_skewed(
        keyed, _find_duplicate_windows(docs, window), "document", "left"
    ).select(
        "row",
        _split_lines(F.col("row.text")).alias("lines"),
        _build_coverage_mask(F.col("starts"), window).alias("covered"),
    )
    remaining = F.zip_with(
        "lines", "covered", lambda line, covered: F.when(covered, None).otherwise(line)
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("covered"), F.col("row.text")).otherwise(
                F.array_join(remaining, "\n")
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField(
            "n_removed_lines",
            F.coalesce(F.array_size(F.array_remove("covered", False)), F.lit(0)).cast(
                "long"
            ),
        )
    )
    return marked.select(row.alias("row")).select("row.*")


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """For each document that has any, the sorted ``starts`` of the windows that stand earlier elsewhere."""
    count = F.greatest(F.size("lines") - (window - 1), F.lit(0))
    shifted = F.arrays_zip(
        *(F.slice("lines", shift + 1, count) for shift in range(window))
    )
    windows = materialize(
        docs.select(
            document_key().alias("document"), _split_lines(F.col("text")).alias("lines")
        )
        .select("document", F.posexplode(shifted).alias("start", "window"))
        .select(
            F.xxhash64("window").alias("low"),
            F.xxhash64(F.lit(1), "window").alias("high"),
            F.struct("document", "start").alias("place"),
        )
    )
    repeated = windows.groupBy("low", "high").agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    return (
        join_skewed(windows, repeated.filter("times > 1"), ["low", "high"])
        .filter(F.col("place") != F.col("first"))
        .groupBy("place.document")
        .agg(F.sort_array(F.collect_set("place.start")).alias("starts"))
    )


def _build_coverage_mask(starts: Column, window: int) -> Column:
    """Merge windows into one flag per line, up to the last covered one: each adds a gap and its new lines."""

    def gap_and_lines(start: Column, previous: Column) -> Column:
        gap = start - previous - window
        new_lines = F.least(start - previous, F.lit(window))
        return F.concat(
            F.array_repeat(F.lit(False), gap), F.array_repeat(F.lit(True), new_lines)
        )

    previous_starts = F.slice(F.array_prepend(starts, -window), 1, F.array_size(starts))
    return F.flatten(F.zip_with(starts, previous_starts, gap_and_lines))
