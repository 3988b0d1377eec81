"""Compute site verdicts from a stream of inventory entries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwarden.operators.sweep.clues import VERDICT_INDICATORS, find_clues
from fleetwarden.operators.sweep.sites import SITE_KEY
from fleetwarden.operators.sweep.threats import Threats
from fleetwarden.operators.sweep.verdicts import (
    confirm_sites,
    aggregate_clues,
    site_verdicts,
)
from fleetwarden.plans.sweep import VERDICTS
from fleetwarden.sources.scratch import cached
from fleetwarden.sources.state import KeyedState
from fleetwarden.streaming.runner import start_stream


def live_verdicts_table(spark: SparkSession, output: str) -> KeyedState:
    """Return the table maintained by `track_verdicts`."""
    return KeyedState(spark, f"{output}/live_verdicts", VERDICTS, SITE_KEY)


def track_verdicts(
    files: DataFrame,
    servers: DataFrame,
    threats: Threats,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally upsert site verdicts. Entries may be out of order or duplicated.

    Spark's state store holds one small row per folder with an indicator, retaining the evidence
    until an entry identifies that folder as a site. Evidence only accumulates, so verdicts are
    never downgraded. To reflect a cleanup or change the threat list, restart with a new output
    folder.
    """
    verdicts_table = live_verdicts_table(servers.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> None:
        # State is only committed if the whole batch is evaluated, which a join may skip.
        with cached(batch_df) as updated_folders:
            verdicts_table.upsert(
                site_verdicts(confirm_sites(updated_folders, servers))
            )

    folder_evidence = aggregate_clues(find_clues(files, threats, VERDICT_INDICATORS))
    return start_stream(folder_evidence, output, process_batch, every, mode="update")
