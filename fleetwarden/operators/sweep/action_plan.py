"""Remediation steps for each server after a sweep, selected by alarm level."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.keyed import join_totals
from fleetwarden.operators.sweep.threats import (
    ATTACK_START,
    CONFIG_FILE,
    DROPPER_FILE,
    MODULE_DIR,
    PATCHED_VERSION,
)

NO_ACTION = "NONE"

ADVICE = {
    "RESTORE_CONFIG": f"Put back each {CONFIG_FILE} from before {ATTACK_START:%Y-%m-%d}.",
    "DELETE_DROPPER": f"Delete {DROPPER_FILE}, and not the core file whose name it imitates.",
    "REMOVE_PLUGIN": "Uninstall the affected plugins.",
    "ROTATE_SECRETS": "Give each site a new database password and new secret keys.",
    "INSPECT_FILES": "Read the PHP files that changed along with the infected ones.",
    "CHECK_SEARCH_SPAM": "Look at what search engines list for each site; only they get the spam.",
    "INSTALL_PATCHED": "Move each affected plugin to a release without the backdoor.",
    "REMOVE_MODULE": f"Take {MODULE_DIR} and its loader out of each affected plugin.",
    "CHECK_VERSION": f"Make sure each affected plugin is at {PATCHED_VERSION} or later.",
    NO_ACTION: "",
}


class Step(NamedTuple):
    """A remediation action and the name of the column that counts its affected sites."""

    action: str
    counted_by: str


STEPS = {
    "CRITICAL": [
        Step("RESTORE_CONFIG", "n_compromised"),
        Step("DELETE_DROPPER", "n_with_dropper"),
        Step("REMOVE_PLUGIN", "n_with_plugin"),
        Step("ROTATE_SECRETS", "n_compromised"),
        Step("INSPECT_FILES", "n_compromised"),
        Step("CHECK_SEARCH_SPAM", "n_compromised"),
    ],
    "WARNING": [
        Step("INSTALL_PATCHED", "n_with_backdoor"),
        Step("REMOVE_MODULE", "n_with_backdoor"),
        Step("REMOVE_PLUGIN", "n_with_backdoor"),
    ],
    "INFO": [Step("CHECK_VERSION", "n_with_plugin")],
}
# The level at which any one of the steps is enough.
ALTERNATIVE_STEPS_LEVEL = "WARNING"


def _step_struct(step_no: int, action: str, n_sites: Column) -> Column:
    return F.struct(
        F.lit(step_no).alias("step_no"),
        F.lit(action).alias("action"),
        n_sites.cast("bigint").alias("n_sites"),
        F.lit(ADVICE[action]).alias("advice"),
    )


def action_plan(
    servers: DataFrame,
    totals: DataFrame,
    evidence: DataFrame,
    unlisted_roots: DataFrame,
) -> DataFrame:
    """Return one row per server and step, from a sweep's totals, evidence and unlisted roots."""
    droppers = evidence.filter(F.col("indicator") == "dropper").groupBy("server")
    counts = join_totals(
        servers.select("server"),
        totals,
        droppers.agg(F.count("*").alias("n_with_dropper")),
        unlisted_roots.select("server", F.lit(1).alias("n_unlisted")),
        servers.select("server", F.col("vhosts_root").alias("root")),
    )
    steps = F.array(_step_struct(1, NO_ACTION, F.lit(0)))
    for level, level_steps in STEPS.items():
        structs = [
            _step_struct(n, step.action, F.col(step.counted_by))
            for n, step in enumerate(level_steps, 1)
        ]
        steps = F.when(F.col("level") == level, F.array(*structs)).otherwise(steps)
    root_listed = (F.col("n_unlisted") == 0).alias("root_listed")
    return counts.select(
        "server", "level", "root", root_listed, F.inline(steps)
    ).select(
        "server",
        "step_no",
        "level",
        "root",
        "root_listed",
        "action",
        "n_sites",
        "advice",
    )
