"""Render sweep results as text reports for clients, and parse reports back into sections."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import join_path
from fleetwarden.functions.text import replace_line_breaks, translate_terms
from fleetwarden.functions.times import to_utc
from fleetwarden.operators.ordered import ChunkedOrder
from fleetwarden.operators.sweep.action_plan import ALTERNATIVE_STEPS_LEVEL, NO_ACTION
from fleetwarden.operators.sweep.checklist import ABSENT, FOUND
from fleetwarden.operators.sweep.threats import (
    ATTACK_START,
    CONFIG_FILE,
    DROPPER_FILE,
    MAX_CONFIG_BYTES,
    MODULE_DIR,
    PATCHED_VERSION,
)
from fleetwarden.operators.sweep.verdicts import AFFECTED, BACKDOORED, COMPROMISED

LINE_ORDER = ["chapter", "section", "position", "path"]

ADVICE = {
    COMPROMISED: (
        f"Treat this site as breached. Put back a {CONFIG_FILE} from before "
        f"{ATTACK_START:%Y-%m-%d}, take out {DROPPER_FILE} and every affected plugin, change the "
        "database password and secret keys, then look for further injected code and search spam."
    ),
    BACKDOORED: (
        f"The backdoor may not have been used yet. Take {MODULE_DIR} and its loader out of each "
        "affected plugin, or switch to a patched release."
    ),
    AFFECTED: f"Make sure each affected plugin is at {PATCHED_VERSION} or later, or uninstall it.",
}

EVIDENCE_LABELS = {
    "plugin": "Affected plugin",
    "module": "Backdoor module",
    "class_file": "Main file of the backdoor",
    "signature": "Backdoor signature",
    "dropper": "Malware dropper",
    "c2_reference": "Names an attacker's domain",
    "config_c2": "Configuration names an attacker's domain",
    "config_chain": "Configuration looks up an address on a blockchain",
    "config_marker": "Configuration holds the loader's marker",
    "config_size": f"Configuration is larger than {MAX_CONFIG_BYTES} bytes",
}

# Maps each check to (title, message when ABSENT), in display order within a site's section.
CHECK_DESCRIPTIONS = {
    "plugins": ("Plugins", "no affected plugin is installed"),
    "module": (
        "Backdoor module in",
        "the module is not there; the plugin may already be cleaned",
    ),
    "dropper": ("Dropper", f"there is no {DROPPER_FILE}"),
    "config": ("Configuration", f"{CONFIG_FILE} shows no sign of infection"),
    "c2": ("Attacker domains", "no PHP file outside the plugins names one"),
}

_HEADING = "=== "
_EVIDENCE = "  - "
_STATUS = "STATUS: "
_ADVICE = "Advice: "


def _explode_lines(
    rows: DataFrame,
    chapter: int,
    section: Column,
    lines: dict[int, Column],
    path: Column,
) -> DataFrame:
    line_structs = F.array(
        *[
            F.struct(F.lit(n).alias("position"), text.alias("text"))
            for n, text in lines.items()
        ]
    )
    return (
        rows.select("*", F.inline(line_structs))
        .filter(F.col("text").isNotNull())
        .select(
            "server",
            F.lit(chapter).alias("chapter"),
            section.alias("section"),
            "position",
            path.alias("path"),
            replace_line_breaks("text").alias("line"),
        )
    )


def _checklist_lines(checklist: DataFrame, section: Column) -> DataFrame:
    titles, absent_messages = (
        dict(zip(CHECK_DESCRIPTIONS, texts))
        for texts in zip(*CHECK_DESCRIPTIONS.values())
    )
    outcome = F.col("outcome")
    message = (
        F.when(outcome == FOUND, F.format_string("%d listed above", "n_found"))
        .when(outcome == ABSENT, translate_terms("check_name", absent_messages))
        .otherwise("not everything could be read, so this is not ruled out")
    )
    title = F.rtrim(F.concat_ws(" ", translate_terms("check_name", titles), "slug"))
    line = F.format_string("  Check: %s: %s, %s", title, outcome, message)
    sort_key = F.concat(
        F.array_position(F.lit(list(CHECK_DESCRIPTIONS)), F.col("check_name")), "slug"
    )
    return _explode_lines(checklist, 1, section, {3: line}, sort_key)


def report_lines(
    verdicts: DataFrame,
    evidence: DataFrame,
    checklist: DataFrame,
    errors: DataFrame,
    totals: DataFrame,
    plan: DataFrame,
    scanned_at: datetime,
) -> DataFrame:
    """Build each server's report lines, to be sorted by `LINE_ORDER`. File content is excluded."""
    blank = F.lit("")
    section = join_path("site_dir", CONFIG_FILE)
    header_lines = [
        F.lit("WordPress compromise sweep"),
        F.format_string("Server: %s", "server"),
        F.lit(f"Scan time: {to_utc(scanned_at):%Y-%m-%d %H:%M:%S} UTC"),
    ]
    missing_root_line = F.format_string(
        "Error: the vhosts root is not in the inventory (%s)", "root"
    )
    root_lines = [
        F.format_string("Scanned root: %s", "root"),
        F.when(~F.col("root_listed"), missing_root_line),
    ]
    site_lines = {
        0: blank,
        1: F.concat(F.lit(_HEADING), "site_dir", F.lit(" ===")),
        5: F.concat(F.lit(_STATUS), "verdict"),
        6: F.concat(F.lit(_ADVICE), translate_terms("verdict", ADVICE)),
    }
    finding = F.concat_ws(
        " ",
        translate_terms("indicator", EVIDENCE_LABELS),
        F.concat(F.lit("'"), "detail", F.lit("'")),
    )
    evidence_line = F.concat(F.lit(_EVIDENCE), finding, F.lit(": "), "path")
    summary_lines = [
        blank,
        F.format_string("Sites scanned: %d", "n_sites"),
        F.format_string("Sites with an affected plugin: %d", "n_with_plugin"),
        F.format_string("Sites with the backdoor module: %d", "n_with_backdoor"),
        F.format_string("Sites compromised: %d", "n_compromised"),
        F.format_string("Level: %s", "level"),
    ]
    step_label = F.when(F.col("level") == ALTERNATIVE_STEPS_LEVEL, "Option").otherwise(
        "Step"
    )
    step_line = F.format_string(
        "%s %d, for %d site(s): %s", step_label, "step_no", "n_sites", "advice"
    )
    steps = plan.filter(F.col("action") != NO_ACTION)
    slug_count_lines = {
        len(header_lines)
        + len(root_lines): F.format_string("Plugin slugs searched: %d", "n_slugs")
    }
    site_errors, backup_errors = (
        errors.filter(F.col("scope") == scope) for scope in ("site", "backup")
    )
    error_line = F.format_string("  Not read: %s: %s", "path", "error")
    backup_header_lines = {0: blank, 1: F.lit("Backups that could not be read:")}
    parts = [
        _explode_lines(totals, 0, blank, dict(enumerate(header_lines)), blank),
        _explode_lines(
            plan.filter("step_no = 1"),
            0,
            blank,
            dict(enumerate(root_lines, len(header_lines))),
            blank,
        ),
        _explode_lines(totals, 0, blank, slug_count_lines, blank),
        _explode_lines(verdicts, 1, section, site_lines, blank),
        _explode_lines(evidence, 1, section, {2: evidence_line}, F.col("path")),
        _checklist_lines(checklist, section),
        _explode_lines(site_errors, 1, section, {4: error_line}, F.col("path")),
        _explode_lines(
            backup_errors.select("server").distinct(),
            2,
            blank,
            backup_header_lines,
            blank,
        ),
        _explode_lines(backup_errors, 2, blank, {2: error_line}, F.col("path")),
        _explode_lines(totals, 3, blank, dict(enumerate(summary_lines)), blank),
        _explode_lines(
            steps, 4, F.format_string("%03d", "step_no"), {0: step_line}, blank
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def report_sections(lines: DataFrame) -> DataFrame:
    """Parse written reports into one row per site section, numbered in file order.

    `lines` must have the columns server, line, block and position, as from `read_server_files`.
    """
    line = F.col("line")

    def find_line_by_prefix(prefix: str) -> Column:
        return F.max(F.when(line.startswith(prefix), line))

    file_order = ChunkedOrder(["server"], ["position"], chunk="block")
    numbered_lines = file_order.running(
        lines, "site_no", "sum", line.startswith(_HEADING).cast("int")
    )
    advice = F.substr(find_line_by_prefix(_ADVICE), F.lit(len(_ADVICE) + 1))
    return (
        numbered_lines.filter(F.col("site_no") > 0)
        .groupBy("server", F.col("site_no").cast("int").alias("site_no"))
        .agg(
            find_line_by_prefix(_HEADING).alias("heading"),
            find_line_by_prefix(_STATUS).alias("status_line"),
            F.count_if(line.startswith(_EVIDENCE)).alias("n_evidence"),
            F.coalesce(advice, F.lit("")).alias("advice"),
        )
    )
