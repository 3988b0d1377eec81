"""Rank clean sites by anomaly score to prioritize manual review."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import (
    join_path,
    explode_ancestors,
    parent,
    relative_to,
)
from fleetwarden.functions.text import fingerprint, translate_terms
from fleetwarden.functions.times import timestamp_literal
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.ordered import ChunkedOrder
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    SITE_KEY,
    filter_to_sites,
    is_php_file,
)
from fleetwarden.operators.sweep.threats import ATTACK_START, CONFIG_FILE
from fleetwarden.operators.sweep.verdicts import CLEAN
from fleetwarden.sources.scratch import materialize

# A value is rare if its relative frequency is at most 1 / RARITY_THRESHOLD.
RARITY_THRESHOLD = 10
# A rare call counts as spreading once it appears in this many files with a unique (path, content).
# Custom helpers are not shared that widely, whereas an injected snippet is the same everywhere.
SPREAD_THRESHOLD = 10
# A file's behavior is a stronger signal than its path or mtime. Other traits have weight 1.
TRAIT_WEIGHTS = {"spreading_calls": 10}

_FUNCTION_CALL_PATTERN = r"\b(?<!function )[A-Za-z_]\w*+(?=\()"


def _site_files(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign each PHP file to its innermost site and hash its content and called function names."""
    function_names = F.array_distinct(
        F.regexp_extract_all("content", F.lit(_FUNCTION_CALL_PATTERN), 0)
    )
    php_files = files.filter(is_php_file()).select(
        *ENTRY_KEY,
        "mtime",
        fingerprint("content").alias("content_id"),
        F.transform(function_names, lambda name: F.xxhash64(name)).alias("calls"),
    )
    php_files = php_files.distinct().withColumn("folder", parent("path"))
    folders = (
        files.filter(is_php_file())
        .select("server", parent("path").alias("folder"))
        .distinct()
    )
    innermost_sites = (
        filter_to_sites(
            explode_ancestors(folders, join_path("folder", ""), "site_dir"),
            sites,
            "folder",
        )
        .groupBy("server", "folder")
        .agg(F.max(F.length("site_dir")).alias("site_length"))
    )
    return (
        lookup_join(
            php_files,
            innermost_sites,
            ["server", "folder"],
            spread_by=["path"],
            salts=2,
        )
        .withColumn("site_dir", F.left("path", "site_length"))
        .withColumn("rel_path", relative_to("path", "site_dir"))
        .select(*SITE_KEY, "rel_path", "mtime", "content_id", "calls")
    )


def _file_traits(n_sites: int, attack_start: datetime) -> dict[str, Column]:
    """Return a predicate for each suspicious PHP file trait, excluding function call traits."""
    rel_path = F.col("rel_path")
    in_core = rel_path.rlike(r"\A(?:wp-admin/|wp-includes/|[^/]+\z)")
    is_unreadable = F.col("content_id").isNull()
    is_rare_variant = ~is_unreadable & (
        F.col("n_same") * RARITY_THRESHOLD <= F.col("n_at_place")
    )
    return {
        "code_among_uploads": rel_path.startswith("wp-content/uploads/"),
        "loose_in_content": rel_path.rlike(r"\Awp-content/(?!index\.php\z)[^/]+\z"),
        "hidden": rel_path.rlike(r"(?:\A|/)\."),
        "changed_since_attack": F.col("mtime") >= timestamp_literal(attack_start),
        "unreadable": is_unreadable,
        "foreign_to_core": in_core
        & (F.col("n_at_place") * RARITY_THRESHOLD <= n_sites),
        "altered_core": in_core & is_rare_variant & (rel_path != CONFIG_FILE),
    }


def _with_group_count(
    rows: DataFrame, source: DataFrame, group_keys: list[str], count_col: str
) -> DataFrame:
    """Add each group's row count in `source` to `rows`.

    Most keys occur once, so only repeated keys are joined and the rest default to 1.
    """
    repeated_keys = (
        source.groupBy(*group_keys)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    return lookup_join(
        rows, repeated_keys, group_keys, "left", spread_by=SITE_KEY
    ).fillna({count_col: 1})


def _count_site_traits(
    php_files: DataFrame, n_sites: int, attack_start: datetime
) -> DataFrame:
    """Count the occurrences of each `trait` per site."""
    file_stats = _with_group_count(php_files, php_files, ["rel_path"], "n_at_place")
    file_stats = _with_group_count(
        file_stats, php_files, ["rel_path", "content_id"], "n_same"
    )
    traits = [
        F.when(condition, name)
        for name, condition in _file_traits(n_sites, attack_start).items()
    ]
    file_traits = file_stats.select(
        *SITE_KEY, F.explode(F.array(*traits)).alias("trait")
    ).dropna()

    # Injected code can be in files that already differ on every site, so detect it by rare calls.
    in_many_files = (
        F.col("n_files") * RARITY_THRESHOLD > php_files.select(F.count("*")).scalar()
    )
    on_most_sites = F.col("n_sites") * 3 > n_sites * 2
    common_calls = (
        php_files.select(*SITE_KEY, F.explode("calls").alias("call"))
        .groupBy("call")
        .agg(
            F.count("*").alias("n_files"), F.count_distinct(*SITE_KEY).alias("n_sites")
        )
        .filter(in_many_files | on_most_sites)
    )
    calls = file_stats.filter(F.col("n_same") == 1).select(
        *SITE_KEY, F.explode("calls").alias("call")
    )
    rare_calls = lookup_join(
        calls, common_calls, ["call"], "left_anti", spread_by=SITE_KEY
    )
    rare_calls = materialize(rare_calls, "rare-calls")
    trait_name = F.when(
        F.col("n_callers") >= SPREAD_THRESHOLD, "spreading_calls"
    ).otherwise("rare_calls")
    call_traits = _with_group_count(
        rare_calls, rare_calls, ["call"], "n_callers"
    ).select(*SITE_KEY, trait_name)
    return (
        file_traits.union(call_traits)
        .groupBy(*SITE_KEY, "trait")
        .agg(F.count("*").alias("n"))
    )


def _with_rank(scored_sites: DataFrame) -> DataFrame:
    """Rank by descending score, using per-score counts to avoid a single-partition sort."""
    score_counts = scored_sites.groupBy("score", F.floor("score").alias("band")).agg(
        F.count("*").alias("n")
    )
    score_order = ChunkedOrder([], ["score"], chunk="band")
    ranks = score_order.running(
        score_counts, "n_from_top", "sum", F.col("n"), backwards=True
    ).select("score", (F.col("n_from_top") - F.col("n") + 1).alias("rank"))
    return lookup_join(scored_sites, ranks, ["score"], spread_by=SITE_KEY).select(
        "rank", *scored_sites.columns
    )


def unusual_site_ranking(
    files: DataFrame, verdicts: DataFrame, attack_start: datetime = ATTACK_START
) -> DataFrame:
    """Rank clean sites by how anomalous their PHP files are relative to the whole fleet.

    Each trait adds `weight * rarity * log2(count + 1)` to a site's `score`, where rarity is the
    trait's inverse site frequency in bits. `reasons` lists the traits and their counts. Tied scores
    share a rank.
    """
    sites = materialize(verdicts.select(*SITE_KEY, "verdict"), "sites")
    n_sites = sites.count()
    php_files = materialize(_site_files(files, sites), "site-files")
    trait_counts = materialize(
        _count_site_traits(php_files, n_sites, attack_start), "oddities"
    )
    # The rarity table has one row per trait, so it is safe to broadcast at any fleet size.
    weight = F.coalesce(translate_terms("trait", TRAIT_WEIGHTS), F.lit(1))
    rarity = trait_counts.groupBy("trait").agg(
        (weight * F.log2(n_sites / F.count("*"))).alias("bits")
    )
    reason = F.format_string("%s=%d", "trait", "n")
    scores = (
        trait_counts.join(F.broadcast(rarity), "trait")
        .groupBy(*SITE_KEY)
        .agg(
            F.round(F.sum(F.col("bits") * F.log2(F.col("n") + 1)), 3).alias("score"),
            F.array_join(F.sort_array(F.collect_list(reason)), " ").alias("reasons"),
        )
    )
    clean_sites = sites.filter(F.col("verdict") == CLEAN).select(*SITE_KEY)
    return _with_rank(
        clean_sites.join(scores, SITE_KEY, "left").fillna({"score": 0.0, "reasons": ""})
    )
