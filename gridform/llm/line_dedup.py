"""Corpus-wide deduplication of line sequences, using only built-in Spark functions.

A sliding window covers every three consecutive lines. The first occurrence of each window is kept, and lines
covered by any later occurrence are removed. Because windows overlap, a duplicate passage is removed in full
however long it is, while a single line that recurs in a different context is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.corpus import evaluate_once, select_texts
from gridform.operators.skew import attach, broadcast_if_small
from gridform.runtime import ScratchDir, checkpoint

_PADDING = " \t\r"
_HASH_KEY = ["hash", "check"]
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<first: int, last: int>>)"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines`, `n_removed` and the `removed` spans per document.

    A span holds its zero-based `first` and `last` line numbers. Lines are split on line feeds and compared
    after trimming spaces, tabs and carriage returns. Windows skip blank lines, which are removed only inside
    a span. The first occurrence is chosen by `doc_id`, then line number, so duplicates within a document are
    removed too. A text with fewer lines than a window is unchanged; a null text becomes an empty string.
    Rows with a null id are dropped. Rows sharing an id count as one document, not as duplicates of each other.
    """
    texts = select_texts(docs)
    spans = broadcast_if_small(
        _find_repeated_spans(texts, window), F.size("removed") * 32
    )
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.expr(_EMPTY_SPANS_SQL))
    )
    n_lines = (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    )
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    deduped_text = F.when(F.size("removed") == 0, F.col("text")).otherwise(
        evaluate_once(F.split("text", "\n"), _text_outside_spans)
    )
    counts = (n_lines.alias("n_lines"), n_removed.alias("n_removed"))
    return with_spans.select("doc_id", deduped_text.alias("text"), *counts, "removed")


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the merged line spans covered by duplicate windows, for each document that has any."""
    with ScratchDir(texts.sparkSession) as scratch:
        windows = scratch.keep(
            texts.select("doc_id", F.inline(_windows(F.col("text"), window)))
        )
        position = F.struct("doc_id", "first")
        window_counts = windows.groupBy(*_HASH_KEY).agg(
            F.min(position).alias("earliest"), F.count("*").alias("n")
        )
        duplicates = attach(
            windows,
            window_counts.filter("n > 1"),
            _HASH_KEY,
            "left_semi",
            position != F.col("earliest"),
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("first", "last")))
        return checkpoint(
            duplicates.groupBy("doc_id").agg(
                evaluate_once(sorted_spans, _merge_spans).alias("removed")
            )
        )


def _windows(text: Column, size: int) -> Column:
    """Return each sliding window's `first` and `last` line numbers and two 64-bit hashes of its line hashes."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_PADDING))).alias("hash"),
        )

    def build_sliding_windows(lines: Column) -> Column:
        def build_window(line: Column, index: Column) -> Column:
            hashes = [lines[index + offset]["hash"] for offset in range(size)]
            key = (
                F.xxhash64(*hashes).alias("hash"),
                F.xxhash64(F.lit("check"), *hashes).alias("check"),
            )
            return F.struct(
                *key,
                line["number"].alias("first"),
                lines[index + size - 1]["number"].alias("last")
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.size(lines) - size + 1, F.lit(0))),
            build_window,
        )

    non_blank_lines = F.filter(
        F.transform(F.split(text, "\n"), hash_line),
        lambda line: line["hash"] != F.xxhash64(F.lit("")),
    )
    return evaluate_once(non_blank_lines, build_sliding_windows)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. The input must be ascending in both `first` and `last`."""

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(
            F.get(spans, index + 1)["first"] > F.get(spans, index)["last"] + 1,
            F.lit(True),
        )

    start_spans = F.filter(spans, lambda _, index: has_gap_after(index - 1))
    end_spans = F.filter(spans, lambda _, index: has_gap_after(index))
    return F.zip_with(
        start_spans, end_spans, lambda start, end: start.withField("last", end["last"])
    )


def _text_outside_spans(lines: Column) -> Column:
    starts = F.array_prepend(F.transform("removed", lambda span: span["last"] + 1), 0)
    ends = F.array_append(F.col("removed.first"), F.size(lines))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(segments), "\n")
