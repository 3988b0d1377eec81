"""Generate candidate code signatures from analyst reviews and backtest them across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import latest_per_key
from fleetwarden.operators.search import PatternIndex
from fleetwarden.operators.sweep.sites import ENTRY_KEY
from fleetwarden.operators.sweep.threats import WILDCARD
from fleetwarden.sources.scratch import materialize

MIN_SIGNATURE_LENGTH = 8

_STRING_OR_CALL_PATTERN = r"'[^'\n]*+'|(?<![A-Za-z0-9_])[A-Za-z0-9_]++\("


def review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `malicious` label for each reviewed file."""
    latest_reviews = latest_per_key(
        reviews.dropna(subset="malicious"), ENTRY_KEY, "reviewed_at", "review_id"
    )
    return materialize(
        latest_reviews.select(*ENTRY_KEY, "malicious"), "review-verdicts"
    )


def _deduplicate_per_file(patterns: DataFrame) -> DataFrame:
    """Deduplicate rows, partitioning by file so that the verdicts join reuses the shuffle."""
    return patterns.repartition(*ENTRY_KEY).distinct()


def proposed_signatures(php_files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return string literals and function calls found in more malicious files than benign ones."""
    patterns = F.array_distinct(
        F.regexp_extract_all("content", F.lit(_STRING_OR_CALL_PATTERN), 0)
    )
    file_patterns = php_files.filter(bloom_predicate(verdicts, ENTRY_KEY)).select(
        *ENTRY_KEY, F.explode(patterns).alias("pattern")
    )
    candidates = file_patterns.filter(F.length("pattern") >= MIN_SIGNATURE_LENGTH)
    labeled_patterns = _deduplicate_per_file(candidates).join(verdicts, ENTRY_KEY)
    malicious_margin = F.sum(F.when(F.col("malicious"), 1).otherwise(-1)).alias("lead")
    return (
        labeled_patterns.groupBy("pattern")
        .agg(malicious_margin)
        .filter("lead > 0")
        .select("pattern")
    )


def backtest_signatures(
    signatures: DataFrame, php_files: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count the files and servers each signature would flag, omitting signatures with no matches.

    Benign matches are false positives. Unreviewed matches are the new detections that adding the
    signature to the threat list would produce.
    """
    matches = _deduplicate_per_file(
        PatternIndex(signatures, WILDCARD).matches(php_files, "content")
    )
    is_malicious = F.col("malicious")
    return (
        matches.join(verdicts, ENTRY_KEY, "left")
        .groupBy(F.col("pattern").alias("signature"))
        .agg(
            F.count_if(is_malicious).alias("n_malicious"),
            F.count_if(~is_malicious).alias("n_harmless"),
            F.count_if(is_malicious.isNull()).alias("n_unreviewed"),
            F.count_distinct("server").alias("n_servers"),
        )
    )
