"""Discover WordPress installations in a file inventory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import is_within, parent
from fleetwarden.functions.text import first_match
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.operators.sweep.threats import CONFIG_FILE, MAX_CONFIG_BYTES

SITE_KEY = ["server", "site_dir"]
ENTRY_KEY = ["server", "path"]

# Config files under these directories are copies and do not indicate an installation.
_EXCLUDED_DIR_PATTERN = r"(?:\A|/)(?:wp-admin|wp-includes|\.cache|cache|backup[^/]*)/"
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def is_file() -> Column:
    """Check whether an inventory entry is a regular file."""
    return F.col("kind") == "file"


def is_php_file() -> Column:
    """Check whether an inventory entry is a file named `*.php`."""
    return is_file() & F.col("path").endswith(".php")


def readable_php(files: DataFrame) -> DataFrame:
    """Return the server, path and content of readable PHP files, without deduplicating."""
    return files.filter(is_php_file() & F.col("content").isNotNull()).select(
        *ENTRY_KEY, "content"
    )


def is_site_config() -> Column:
    """Check whether an entry is a site's config file, assuming it is under the vhosts root."""
    path = F.col("path")
    return path.endswith("/" + CONFIG_FILE) & ~path.rlike(_EXCLUDED_DIR_PATTERN)


def defined_value(name: str) -> Column:
    """Extract the first `define()` value for `name` from `content`; null if missing or empty."""
    return F.nullif(
        first_match("content", rf"define\( *'{name}' *, *'([^'\n]*)'"), F.lit("")
    )


def with_vhosts_root(folders: DataFrame, servers: DataFrame) -> DataFrame:
    """Add each server's `vhosts_root` and keep the rows whose `site_dir` is within it."""
    roots = servers.select("server", "vhosts_root")
    joined = lookup_join(
        folders, roots, ["server"], spread_by=["site_dir"], salts=MANY_SALTS
    )
    return joined.filter(is_within("site_dir", "vhosts_root"))


def discover_sites(
    files: DataFrame, servers: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return one row per installation, with `extra_columns` computed from its config file entry."""
    configs = files.filter(is_site_config()).select(
        "server",
        parent("path").alias("site_dir"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
    return with_vhosts_root(configs.distinct(), servers).drop("vhosts_root")


def filter_to_sites(entries: DataFrame, sites: DataFrame, spread_by: str) -> DataFrame:
    """Keep rows whose `site_dir` is a site, salting by `spread_by` to handle large-site skew."""
    return lookup_join(
        entries, sites.select(*SITE_KEY), SITE_KEY, spread_by=[spread_by]
    )


def unlisted_roots(files: DataFrame, servers: DataFrame) -> DataFrame:
    """Return servers whose vhosts root is not a directory in the inventory, so was not scanned."""
    roots = servers.select("server", F.col("vhosts_root").alias("path"))
    directories = files.filter(F.col("kind") == "dir").select(*ENTRY_KEY).distinct()
    return roots.join(
        directories.join(roots, ENTRY_KEY, "left_semi"), ENTRY_KEY, "left_anti"
    ).select(
        *ENTRY_KEY,
        F.lit("root").alias("scope"),
        F.lit("the vhosts root is not in the inventory").alias("error"),
    )


def config_size_quantiles(files: DataFrame, servers: DataFrame) -> DataFrame:
    """Compute approximate quantiles of config file size, per server and fleet-wide."""
    files_with_size = files.filter(is_file() & F.col("size_bytes").isNotNull())
    size_stats = (
        discover_sites(files_with_size, servers, size_bytes=F.col("size_bytes"))
        .rollup("server")
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if(F.col("size_bytes") > MAX_CONFIG_BYTES).alias("n_over_limit"),
            F.percentile_approx(
                "size_bytes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("sizes"),
        )
    )
    return size_stats.select(
        F.when(F.col("server").isNull(), "fleet").otherwise("server").alias("level"),
        "server",
        "n_sites",
        "n_over_limit",
        *[
            F.get("sizes", i).alias(name)
            for i, name in enumerate(["p50", "p90", "p99"])
        ],
    )
