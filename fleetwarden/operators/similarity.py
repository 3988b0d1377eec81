"""Exact set similarity search that finds one match per set without enumerating all similar pairs.

Malware spreads in families of near-duplicates, in which nearly every pair is similar. A set is
therefore removed from the search as soon as it has a match. Only unmatched sets are compared with
further candidates, until all candidates are exhausted.

Candidates come from prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008): with elements in one global order of ascending frequency, the
overlap of two sets is bounded by the shorter of their suffixes from the first shared element. Known
sets with the same suffix have the same overlap with any other set, so only the smallest is a
candidate. A family whose members differ in random names is thus compared once, whatever its size.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.sources.scratch import materialize

# Approximate number of candidates per element in the first pass, and its growth factor per pass.
INITIAL_CANDIDATE_LIMIT = 3
CANDIDATE_GROWTH_FACTOR = 128


def _sort_elements_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the elements that occur in a known set, rarest first, and drop sets left with too few."""
    with_size = sets.withColumn("size", F.array_size("elements"))
    # A plain explode would add an empty-array filter that recomputes the elements.
    exploded = with_size.select(
        "id", "is_known", "size", F.explode_outer("elements").alias("element")
    )
    counts = (
        exploded.filter("is_known")
        .groupBy("element")
        .agg(F.count("*").alias("n_known"))
    )
    counts = materialize(counts, "elements")
    prefiltered = exploded.filter(bloom_predicate(counts, ["element"]))
    return (
        lookup_join(prefiltered, counts, ["element"], spread_by=["id"])
        .groupBy("id", "is_known", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_known", "element"))).alias(
                "ordered"
            )
        )
        .filter(_meets_threshold(F.size("ordered"), F.col("size"), threshold))
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check count / total >= threshold, using integer arithmetic so that ties are exact."""
    return (
        count.cast("bigint") * threshold.denominator
        >= total.cast("bigint") * threshold.numerator
    )


def _explode_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix element, with its suffix's length (`left`) and hash (`rest`)."""
    suffix_length = F.size("ordered") - F.col("pos")
    suffix_hash = F.xxhash64(
        F.slice(F.col("ordered.element"), F.col("pos") + 1, suffix_length)
    )
    return (
        sets.select("id", "size", "ordered", F.posexplode("ordered"))
        .filter(_meets_threshold(suffix_length, F.col("size"), threshold))
        .select(
            "id",
            "size",
            "col.*",
            suffix_length.alias("left"),
            suffix_hash.alias("rest"),
        )
    )


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether a pair of sets with the given overlap meets the Jaccard threshold."""
    return _meets_threshold(
        overlap, F.col("size") + F.col("partner_size") - overlap, threshold
    )


def _candidate_pairs(
    probes: DataFrame, prefix_index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (`id`, `partner`) pairs that pass the positional filter.

    The filter depends only on an index entry's element, set size and suffix length, so it is applied
    to their distinct combinations. A set that narrowly misses a large family then costs a few
    comparisons rather than one per member.
    """
    join_keys = ["element", "partner_size", "partner_left"]
    distinct_keys = prefix_index.select(*join_keys).distinct()
    joined = lookup_join(
        _explode_prefixes(probes, threshold),
        distinct_keys,
        ["element"],
        spread_by=["id"],
    )
    candidates = joined.filter(
        _meets_jaccard_threshold(F.least("left", "partner_left"), threshold)
    )
    pairs = lookup_join(candidates, prefix_index, join_keys, spread_by=["id"])
    return pairs.select("id", "partner").distinct()


def _best_verified_matches(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's most similar candidate, if it meets the threshold."""
    projected = sets.select(
        "is_known", "id", "size", F.col("ordered.element").alias("elements")
    )
    probes = projected.filter(~F.col("is_known")).drop("is_known")
    known_sets = (
        projected.filter("is_known")
        .drop("is_known")
        .toDF("partner", "partner_size", "others")
    )
    pairs = lookup_join(
        pairs.join(probes, "id"), known_sets, ["partner"], spread_by=["id"]
    )
    overlap = F.col("shared")
    similarity = overlap / (F.col("size") + F.col("partner_size") - overlap)
    best = F.struct(
        similarity.alias("similarity"), "partner", "shared", "size", "partner_size"
    )
    return (
        pairs.withColumn("shared", F.size(F.array_intersect("elements", "others")))
        .groupBy("id")
        .agg(F.max(best).alias("best"))
        .select("id", "best.*")
        .filter(_meets_jaccard_threshold(overlap, threshold))
        .select("id", "partner", "similarity")
    )


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, widening: int = CANDIDATE_GROWTH_FACTOR
) -> DataFrame:
    """Match each unknown set to one known set with a Jaccard index of at least `threshold`.

    `sets` has `id`, `is_known` and `elements`, an array of distinct values. The result has `id`,
    `partner` and their exact `similarity`. Every set that has such a match is returned.
    """
    sets = materialize(_sort_elements_by_frequency(sets, threshold), "ordered-sets")
    # Derive each known set's rank among an element's candidates from a hash, to avoid a sort.
    rank = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40) * F.col("n_known")
    by_suffix = _explode_prefixes(sets.filter("is_known"), threshold).groupBy(
        "element", "n_known", "left", "rest"
    )
    smallest = by_suffix.agg(F.min(F.struct("size", "id")).alias("set")).select(
        "*", "set.*"
    )
    prefix_index = smallest.select(
        "element",
        F.col("id").alias("partner"),
        F.col("size").alias("partner_size"),
        F.col("left").alias("partner_left"),
        F.ceil(
            F.log(float(widening), F.greatest(rank / INITIAL_CANDIDATE_LIMIT, F.lit(1)))
        ).alias("turn"),
    )
    prefix_index = materialize(prefix_index, "offers")
    unmatched = sets.filter(~F.col("is_known"))
    matches = []
    for pass_no in range((prefix_index.agg(F.max("turn")).first()[0] or 0) + 1):
        pairs = _candidate_pairs(
            unmatched, prefix_index.filter(F.col("turn") == pass_no), threshold
        )
        matches.append(
            materialize(_best_verified_matches(pairs, sets, threshold), "partners")
        )
        unmatched = unmatched.join(matches[-1], "id", "left_anti")
    return reduce(DataFrame.unionByName, matches)
