"""Detection rules for the sweep: fixed attack indicators and the configurable threat list."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.operators.search import PatternIndex

# Standard WordPress files and directories.
CONFIG_FILE = "wp-config.php"
SETTINGS_FILE = "wp-settings.php"
CORE_FOLDERS = ("wp-admin", "wp-includes")
PLUGINS_DIR = "wp-content/plugins"

# Attack-specific file names, markers and dates.
DROPPER_FILE = "wp-comments-posts.php"
MODULE_DIR = "wpos-analytics"
MODULE_CLASS_FILE = "class-anylc-admin.php"
LOADER_CALL = "wpos_analytics_anl"
LOADER_COMMENT = "Plugin Wpos Analytics Data Starts"
BLOCKCHAIN_WORDS = ("eth_call", "ethereum")
SMART_CONTRACT_PATTERN = r"(?i)smart[^\n]?contract"
MAX_CONFIG_BYTES = 8000
PATCHED_VERSION = "2.6.9.1"
ATTACK_START = datetime(2026, 4, 6, tzinfo=UTC)

# In a signature, this matches any single character except a newline.
WILDCARD = "."

# Up to this many rules of each kind are inlined as scan predicates to avoid a join.
_MAX_INLINE_RULES = {"slug": 200, "signature": 16, "c2_domain": 16}

Rules = tuple[str, ...] | DataFrame


def rule_table(spark: SparkSession, rules: Rules) -> DataFrame:
    """Convert tuple or DataFrame rules to a DataFrame with a single `pattern` column."""
    if isinstance(rules, DataFrame):
        return rules.toDF("pattern")
    return spark.createDataFrame(
        pa.table({"pattern": pa.array(rules, pa.string())})
    ).coalesce(1)


def count_rules(rules: Rules) -> int:
    """Return the number of distinct rules."""
    return (
        rules.dropna().distinct().count()
        if isinstance(rules, DataFrame)
        else len(set(rules))
    )


def inline_rules(rules: Rules) -> tuple[str, ...]:
    """Return the rules to inline as scan predicates, or an empty tuple for a DataFrame."""
    return () if isinstance(rules, DataFrame) else rules


@dataclass(frozen=True)
class Threats:
    """Case-sensitive lists of plugin slugs, code signatures and C2 domains, of any size.

    Each is a tuple or a single-column DataFrame. Short tuples are inlined in the scan, and anything
    else uses a distributed join. Both give the same results, and neither shuffles whole files.
    """

    slugs: Rules = ()
    signatures: Rules = ()
    c2_domains: Rules = ()

    def __post_init__(self):
        for (name, rules), inline_limit in zip(
            vars(self).items(), _MAX_INLINE_RULES.values()
        ):
            if len(inline_rules(rules)) > inline_limit:
                object.__setattr__(self, name, rule_table(SparkSession.active(), rules))

    @classmethod
    def from_table(cls, threat_list: DataFrame) -> "Threats":
        """Load a table of `kind` and `pattern`, collecting only a bounded number of rows."""
        valid_rules = threat_list.select("kind", "pattern").dropna()
        total_limit = sum(_MAX_INLINE_RULES.values())
        head_rows = valid_rules.take(total_limit + 1)

        def load_rules(kind: str, inline_limit: int) -> Rules:
            table = valid_rules.filter(F.col("kind") == kind)
            rows = (
                head_rows
                if len(head_rows) <= total_limit
                else table.take(inline_limit + 1)
            )
            patterns = [rule.pattern for rule in rows if rule.kind == kind]
            return (
                tuple(sorted(set(patterns)))
                if len(patterns) <= inline_limit
                else table.drop("kind")
            )

        return cls(
            *(
                load_rules(kind, inline_limit)
                for kind, inline_limit in _MAX_INLINE_RULES.items()
            )
        )

    @cached_property
    def signature_index(self) -> PatternIndex | None:
        """Pattern index for the signatures, or None if they are inlined."""
        is_table = isinstance(self.signatures, DataFrame)
        return PatternIndex(self.signatures, WILDCARD) if is_table else None

    @cached_property
    def domain_index(self) -> PatternIndex | None:
        """Pattern index for the C2 domains, or None if they are inlined."""
        return (
            PatternIndex(self.c2_domains)
            if isinstance(self.c2_domains, DataFrame)
            else None
        )

    def without_other_plugins(self, entries: DataFrame) -> DataFrame:
        """Keep entries whose `slug` is null or on the threat list."""
        slug = F.col("slug")
        if not isinstance(self.slugs, DataFrame):
            return entries.filter(slug.isNull() | slug.isin(*self.slugs))
        listed_slugs = (
            self.slugs.toDF("name").distinct().withColumn("is_listed", F.lit(True))
        )
        # Most slugs are null, so fall back to the path as the join key to avoid skew.
        keyed_entries = entries.withColumn("name", F.coalesce(slug, "path"))
        joined = lookup_join(
            keyed_entries,
            listed_slugs,
            ["name"],
            "left",
            spread_by=["path"],
            salts=MANY_SALTS,
        )
        return joined.filter(slug.isNull() | F.col("is_listed")).select(
            *entries.columns
        )


def signature_pattern(signature: str) -> str:
    """Convert a signature to a regex: dots match any non-newline character, the rest is literal."""
    return r"[^\n]".join(map(re.escape, signature.split(WILDCARD)))
