"""Detect anomalous files by comparing them across the fleet, without an indicator list."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import base_name, parent, relative_to
from fleetwarden.functions.text import fingerprint, shingles, tokens
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import latest_per_key, lookup_join
from fleetwarden.operators.similarity import find_similar_sets
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    SITE_KEY,
    filter_to_sites,
    is_php_file,
    readable_php,
)
from fleetwarden.operators.sweep.threats import CONFIG_FILE, CORE_FOLDERS
from fleetwarden.sources.scratch import materialize


def rare_core_files(
    files: DataFrame, sites: DataFrame, rarity_factor: int = 10
) -> DataFrame:
    """Find core files whose content occurs on at most 1/`rarity_factor` of sites with that file."""
    # Sites are never nested under a core folder, so only the first one in a path matters.
    core_parent = F.least(
        *[F.substring_index("path", f"/{name}/", 1) for name in CORE_FOLDERS]
    )
    site_dir = F.when(core_parent != F.col("path"), core_parent).otherwise(
        parent("path")
    )
    candidates = (
        readable_php(files)
        .filter(base_name("path") != CONFIG_FILE)
        .select(*ENTRY_KEY, fingerprint("content").alias("content_id"))
        .distinct()
        .withColumn("site_dir", site_dir)
        .select(
            *SITE_KEY, relative_to("path", "site_dir").alias("rel_path"), "content_id"
        )
    )
    core_files = materialize(
        filter_to_sites(candidates, sites, "rel_path"), "core-files"
    )
    variant_key = ["rel_path", "content_id"]
    variant_counts = core_files.groupBy(*variant_key).agg(F.count("*").alias("n_same"))
    site_counts = core_files.groupBy("rel_path").agg(F.count("*").alias("n_sites"))
    rare_variants = lookup_join(
        variant_counts,
        site_counts.filter(F.col("n_sites") >= rarity_factor),
        ["rel_path"],
        spread_by=["content_id"],
    ).filter(F.col("n_same") * rarity_factor <= F.col("n_sites"))
    return lookup_join(
        core_files, rare_variants, variant_key, spread_by=SITE_KEY
    ).select(*SITE_KEY, "rel_path", "n_same", "n_sites")


def _one_edit_keys(names: DataFrame) -> DataFrame:
    """Split each name into `before` and `after` around every character and insertion point.

    Two different names share such a join key if and only if their edit distance is one.
    """
    position = F.explode(F.sequence(F.lit(0), F.length("name")))
    return (
        names.withColumn("position", position)
        .withColumn("width", F.explode(F.lit([0, 1])))
        .select(
            *names.columns,
            F.left("name", "position").alias("before"),
            F.substr("name", F.col("position") + F.col("width") + 1).alias("after"),
        )
    )


def lookalike_files(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Find PHP files in site roots whose name is one edit away from a name that most sites have."""
    entries = files.filter(is_php_file()).select(
        "server", parent("path").alias("site_dir"), base_name("path").alias("name")
    )
    root_files = materialize(
        filter_to_sites(entries.distinct(), sites, "name"), "root-files"
    )
    names = root_files.groupBy("name").agg(F.count("*").alias("n_sites"))
    is_common = F.col("n_sites") * 2 > sites.select(F.count("*")).scalar()
    join_keys = ["before", "after"]
    common_names = (
        _one_edit_keys(names.filter(is_common))
        .groupBy(*join_keys)
        .agg(F.min("name").alias("model"))
    )
    lookalikes = (
        lookup_join(
            _one_edit_keys(names.filter(~is_common)),
            common_names,
            join_keys,
            spread_by=["name"],
        )
        .groupBy("name", "n_sites")
        .agg(F.min("model").alias("imitates"))
    )
    matches = lookup_join(root_files, lookalikes, ["name"], spread_by=SITE_KEY)
    return matches.select(*SITE_KEY, "name", "imitates", "n_sites")


def dropper_near_copies(
    files: DataFrame, droppers: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all other PHP files whose three-token shingles are similar to those of a known dropper.

    `droppers` has server, path and content. No other file content is shuffled: files are
    deduplicated by hash, one copy of each is shingled map-side, and shingle sets whose size is too
    far from every dropper's are filtered out before the shuffle.
    """
    php_files = readable_php(files)
    content_hash = fingerprint("content").alias("id")
    elements = shingles(tokens("content"), 3)
    droppers = materialize(
        droppers.select(*ENTRY_KEY, content_hash, elements.alias("elements")),
        "droppers",
    )
    size = F.array_size("elements")
    min_size, max_size = droppers.select(F.min(size), F.max(size)).fillna(0).first()
    size_bounds = math.ceil(min_size * threshold), math.floor(max_size / threshold)
    size_filtered = F.filter(
        F.array(elements), lambda x: F.array_size(x).between(*size_bounds)
    )

    file_hashes = materialize(php_files.select(*ENTRY_KEY, content_hash), "php-hashes")
    distinct_files = materialize(
        latest_per_key(file_hashes, ["id"], *ENTRY_KEY), "distinct-php"
    )
    candidates = php_files.filter(bloom_predicate(distinct_files, ENTRY_KEY))
    # A plain explode would add an empty-array filter that recomputes the shingles.
    candidates = candidates.select(
        content_hash, F.explode_outer(size_filtered).alias("elements")
    ).dropna()
    sets = droppers.select("id", "elements", F.lit(True).alias("is_known"))
    sets = sets.unionByName(candidates.withColumn("is_known", F.lit(False)))
    sets = materialize(latest_per_key(sets, ["id", "is_known"], "id"), "shingle-sets")

    examples = droppers.groupBy(F.col("id").alias("partner")).agg(
        F.min(F.struct(*ENTRY_KEY)).alias("dropper")
    )
    matches = lookup_join(
        find_similar_sets(sets, threshold), examples, ["partner"], spread_by=["id"]
    )
    return (
        lookup_join(file_hashes, matches, ["id"], spread_by=ENTRY_KEY)
        .join(droppers, ENTRY_KEY, "left_anti")
        .select(
            *ENTRY_KEY,
            F.col("dropper.server").alias("dropper_server"),
            F.col("dropper.path").alias("dropper_path"),
            "similarity",
        )
        .distinct()
    )
