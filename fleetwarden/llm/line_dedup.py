"""Corpus-wide deduplication of multi-line passages, using only DataFrame functions.

Duplicate detection shuffles only hashes and positions. The texts are shuffled at most once, to join
each document with its list of duplicate windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.tables import document_key
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.sources.scratch import materialize

WINDOW_LINES = 3


def hash_line_windows(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return the `doc`, `line` and hash of each sliding window of lines, skipping all-blank ones.

    The hash is 128 bits, split into `high` and `low`, as 64 bits would collide in a large corpus.
    """
    doc_lines = docs.select(
        document_key().alias("doc"), F.split("text", "\n").alias("lines")
    )
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    shifted = [
        F.slice("lines", offset + 1, n_windows) for offset in range(window_lines)
    ]
    windows = doc_lines.select(
        "doc", F.posexplode(F.arrays_zip(*shifted)).alias("line", "window")
    )
    passage = F.concat_ws("\n", *[F.col("window")[str(i)] for i in range(window_lines)])
    return windows.filter(passage.rlike(r"\S")).select(
        "doc",
        "line",
        F.xxhash64(passage).alias("high"),
        F.xxhash64(F.lit(1), passage).alias("low"),
    )


def find_duplicate_windows(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the sorted `starts` of previously seen windows for each `doc` that has any."""
    windows = materialize(hash_line_windows(docs, window_lines), "line-windows")
    position = F.struct("doc", "line")
    hash_counts = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    duplicates = materialize(hash_counts.filter("n > 1").drop("n"), "repeated-windows")
    return (
        lookup_join(windows, duplicates, ["high", "low"], spread_by=["doc", "line"])
        .filter(position > F.col("first"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("line")).alias("starts"))
    )


def _uncovered_spans(starts: Column, n_lines: Column, window_lines: int) -> Column:
    """Return the line spans not covered by any window, merging overlapping or adjacent windows."""
    ends = F.transform(starts, lambda start: start + window_lines)
    gaps = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, n_lines),
        lambda end, start: F.struct(end.alias("line"), (start - end).alias("n_lines")),
    )
    return F.filter(gaps, lambda gap: gap["n_lines"] > 0)


def _join_spans(lines: Column, spans: Column) -> Column:
    def build_text(bound_lines: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.slice(bound_lines, s["line"] + 1, s["n_lines"])
        )
        return F.array_join(F.flatten(parts), "\n")

    # Bind `lines` to a lambda argument so it is evaluated once rather than once per span.
    return F.transform(F.array(lines), build_text)[0]


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove every line covered by a window that duplicates an earlier one.

    Lines are split on `\\n` and compared exactly. Earlier means a smaller `doc_id`, or an earlier
    line in the same document. Returns all input columns with `text` cleaned, and adds or replaces
    `n_lines`, `n_removed_lines` and `kept_spans` (zero-based start `line` and `n_lines`).

    Null text stays null and has zero lines. Texts shorter than a window and all-blank windows are
    preserved, and a fully duplicated text becomes empty. Null IDs sort first; different texts with
    the same ID are ordered by hash. Duplicate rows count as one document and get the same result.
    """
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    joined = keyed_docs.join(find_duplicate_windows(docs, window_lines), "doc", "left")
    text = F.col("row.text")
    lines = F.split(text, "\n")
    n_lines = F.coalesce(F.array_size(lines), F.lit(0))
    starts = F.coalesce("starts", F.array().cast("array<int>"))
    with_spans = joined.withColumn("n_lines", n_lines).withColumn(
        "spans", _uncovered_spans(starts, F.col("n_lines"), window_lines)
    )
    n_kept = F.aggregate("spans", F.lit(0), lambda acc, span: acc + span["n_lines"])
    cleaned = F.when(F.col("starts").isNull(), text).otherwise(
        _join_spans(lines, F.col("spans"))
    )
    row = (
        F.col("row")
        .withField("text", cleaned)
        .withField("n_lines", F.col("n_lines").cast("long"))
        .withField("n_removed_lines", (F.col("n_lines") - n_kept).cast("long"))
        .withField("kept_spans", F.col("spans"))
    )
    return with_spans.select(row.alias("row")).select("row.*")
