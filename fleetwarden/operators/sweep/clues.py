"""Extract clues (candidate indicator matches) from the inventory in a single pass.

A clue records that an entry matches an indicator, provided that a given folder is a site. It
depends on one entry only, so clues can be computed in any order, in batch or streaming mode. File
contents are dropped here; downstream steps process only a few small rows per site.
"""

from collections.abc import Collection, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import explode_ancestors, parent, relative_to
from fleetwarden.functions.text import (
    any_of,
    contains_any,
    matches,
    contains_any_ignore_case,
)
from fleetwarden.operators.coverage import unread_reason, describe_unread_reason
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    is_file,
    is_php_file,
    is_site_config,
)
from fleetwarden.operators.sweep.threats import (
    BLOCKCHAIN_WORDS,
    DROPPER_FILE,
    LOADER_CALL,
    MAX_CONFIG_BYTES,
    MODULE_CLASS_FILE,
    MODULE_DIR,
    PLUGINS_DIR,
    SMART_CONTRACT_PATTERN,
    Threats,
    inline_rules,
    signature_pattern,
)

CONFIG_INDICATORS = ("config_c2", "config_chain", "config_marker", "config_size")
COMPROMISE_INDICATORS = (*CONFIG_INDICATORS, "dropper", "c2_reference")
# Indicators derived from paths alone, without reading file content.
STRUCTURE_INDICATORS = ("site", "plugin", "module", "class_file")
VERDICT_INDICATORS = ("site", "plugin", "module", *COMPROMISE_INDICATORS)
ALL_INDICATORS = (*STRUCTURE_INDICATORS, "signature", *COMPROMISE_INDICATORS)
# Not evidence of compromise: these mark unreadable entries, which make the configuration check or
# the C2 domain search inconclusive.
UNREAD_INDICATORS = ("unread", "config_unread", "c2_unread")

_INDICATOR_ARRAY_TYPE = "array<struct<indicator: string, detail: string>>"
# For each plugin indicator, the pattern that an entry's path must match after the plugin folder.
_PLUGIN_PATH_PATTERNS = {
    "plugin": r"\z",
    "module": rf"/{MODULE_DIR}\z",
    "class_file": rf"/{MODULE_DIR}/[^/]+\z",
    "signature": rf"/{MODULE_DIR}/",
}


def config_indicator_conditions(threats: Threats) -> dict[str, Column]:
    """Return the four independent conditions for an infected configuration file, ordered by name.

    Domains supplied as a table are matched separately through their index.
    """
    return {
        "config_c2": contains_any("content", inline_rules(threats.c2_domains)),
        "config_chain": contains_any_ignore_case("content", *BLOCKCHAIN_WORDS)
        | matches("content", SMART_CONTRACT_PATTERN),
        "config_marker": contains_any("content", [LOADER_CALL, MODULE_DIR]),
        "config_size": F.col("size_bytes") > MAX_CONFIG_BYTES,
    }


class _IndicatorCheck(NamedTuple):
    """A selective `condition` and the array of indicators (`shows`) emitted for matching entries."""

    condition: Column
    shows: Column


def _indicator_struct(indicator: str, detail: Column | None = None) -> Column:
    return F.struct(F.lit(indicator), F.lit(detail))


def _is_php_outside_plugins() -> Column:
    return is_php_file() & ~F.col("path").contains(f"/{PLUGINS_DIR}/")


def _is_php_in_module() -> Column:
    return is_php_file() & F.col("path").contains(f"/{MODULE_DIR}/")


def _build_entry_checks(
    files: DataFrame, threats: Threats, indicators: Collection[str]
) -> list[_IndicatorCheck]:
    path = F.col("path")
    is_dir = F.col("kind") == "dir"
    is_config = is_site_config()
    is_readable = (
        is_file() & F.col("size_bytes").isNotNull() & F.col("content").isNotNull()
    )
    conditions = {
        "site": is_config,
        "plugin": is_dir & parent(path).endswith("/" + PLUGINS_DIR),
        "module": is_dir & path.endswith("/" + MODULE_DIR),
        "class_file": is_file() & path.endswith("/" + MODULE_CLASS_FILE),
        "dropper": is_file() & path.endswith("/" + DROPPER_FILE),
        "c2_reference": _is_php_outside_plugins()
        & contains_any("content", inline_rules(threats.c2_domains)),
        "config_unread": is_config & ~is_readable,
        "c2_unread": _is_php_outside_plugins() & F.col("content").isNull(),
    }
    if not inline_rules(threats.c2_domains):
        del conditions["c2_reference"]
    checks = [
        _IndicatorCheck(condition, F.array(_indicator_struct(name)))
        for name, condition in conditions.items()
        if name in indicators
    ]
    if requested := [name for name in CONFIG_INDICATORS if name in indicators]:
        config_conditions = config_indicator_conditions(threats)
        config_matches = F.array(
            *[
                F.when(config_conditions[name], _indicator_struct(name))
                for name in requested
            ]
        )
        checks.append(_IndicatorCheck(is_config & is_file(), config_matches))
    if "signature" in indicators and inline_rules(threats.signatures):
        signature_matches = [
            F.when(
                matches("content", signature_pattern(signature)),
                _indicator_struct("signature", F.lit(signature)),
            )
            for signature in threats.signatures
        ]
        checks.append(_IndicatorCheck(_is_php_in_module(), F.array(*signature_matches)))
    if "unread" in indicators:
        is_unread = unread_reason().isNotNull()
        checks.append(
            _IndicatorCheck(
                is_unread,
                F.array(_indicator_struct("unread", describe_unread_reason(files))),
            )
        )
    return checks


def _match_indicators(
    files: DataFrame, threats: Threats, indicators: Collection[str]
) -> Iterator[DataFrame]:
    """Yield (server, path, indicator, detail) DataFrames for inline checks and each rule table."""

    def explode_indicators(entries: DataFrame, indicator_array: Column) -> DataFrame:
        exploded = entries.select(
            *ENTRY_KEY, F.inline(indicator_array.cast(_INDICATOR_ARRAY_TYPE))
        )
        return exploded.filter(F.col("indicator").isNotNull())

    if checks := _build_entry_checks(files, threats, indicators):
        arrays = [
            F.when(condition, array).otherwise(F.array()).cast(_INDICATOR_ARRAY_TYPE)
            for condition, array in checks
        ]
        yield explode_indicators(
            files.filter(any_of([check.condition for check in checks])),
            F.concat(*arrays),
        )
    else:
        yield explode_indicators(files.filter(F.lit(False)), F.array())

    if "signature" in indicators and threats.signature_index:
        candidates = files.filter(_is_php_in_module()).select(*ENTRY_KEY, "content")
        signature_matches = threats.signature_index.matches(candidates, "content")
        yield explode_indicators(
            signature_matches, F.array(_indicator_struct("signature", F.col("pattern")))
        )

    scopes = {
        "config_c2": is_site_config() & is_file(),
        "c2_reference": _is_php_outside_plugins(),
    }
    scopes = {name: scope for name, scope in scopes.items() if name in indicators}
    if scopes and threats.domain_index:
        candidates = files.filter(any_of(list(scopes.values()))).select(
            *ENTRY_KEY, "kind", "content"
        )
        c2_indicators = [
            F.when(scope, _indicator_struct(name)) for name, scope in scopes.items()
        ]
        yield explode_indicators(
            threats.domain_index.matches(candidates, "content"), F.array(*c2_indicators)
        )


def _is_expected_location(rel_path: Column) -> Column:
    """Check whether an entry's path, relative to a candidate site, is valid for its indicator."""
    indicator = F.col("indicator")
    is_expected = F.when(indicator.isin("c2_reference", "c2_unread", "unread"), True)
    for name, suffix in _PLUGIN_PATH_PATTERNS.items():
        is_expected = is_expected.when(
            indicator == name, rel_path.rlike(rf"\A{PLUGINS_DIR}/[^/]+{suffix}")
        )
    return is_expected.otherwise(~rel_path.contains("/"))


def find_clues(
    files: DataFrame, threats: Threats, indicators: Collection[str] = ALL_INDICATORS
) -> DataFrame:
    """Return rows of server, site_dir, indicator, slug, detail and path, without deduplicating.

    Only the checks for the given indicators are run, and only the columns they need are read.
    """
    entries = reduce(DataFrame.union, _match_indicators(files, threats, indicators))
    rel_path = relative_to("path", "site_dir")
    slug = F.when(
        F.col("indicator").isin(*_PLUGIN_PATH_PATTERNS),
        F.get(F.split(rel_path, "/"), 2),
    )
    clues = (
        explode_ancestors(entries, "path", "site_dir")
        .filter(_is_expected_location(rel_path))
        .select("server", "site_dir", "indicator", slug.alias("slug"), "detail", "path")
    )
    return (
        threats.without_other_plugins(clues)
        if _PLUGIN_PATH_PATTERNS.keys() & indicators
        else clues
    )
