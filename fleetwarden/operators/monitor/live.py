"""Detect transitions in streaming polls, keeping each domain's status in Spark's state store."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.operators.monitor.polls import (
    DISABLED,
    DOMAIN_KEY,
    ENABLED,
    TRANSITION_COLUMNS,
    UNKNOWN,
    transition_action,
    parse_status,
)
from fleetwarden.operators.ordered import ChunkedOrder
from fleetwarden.sources.scratch import materialize
from fleetwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A task sorts a domain's new polls for one batch in memory, using about 40 bytes per poll.
POLLS_PER_BATCH = 4_000_000

# The state holds the latest on-time poll.
_POLL_DTYPE = np.dtype([("seq", "i8"), ("micros", "i8"), ("disabled", "?")])
_STATE_SCHEMA = "seq long, micros long, disabled boolean"
_CHANGE_SCHEMA = f"server string, domain string, {_STATE_SCHEMA}, is_first boolean"
_MIN_INT64 = np.iinfo("i8").min


def _drop_late_polls(polls: np.ndarray) -> np.ndarray:
    """Sort polls by arrival, dropping duplicates and polls older than an earlier arrival."""
    polls = polls[np.argsort(polls["seq"])]
    keep_mask = polls["micros"] == np.maximum.accumulate(polls["micros"])
    keep_mask[1:] &= polls["seq"][1:] != polls["seq"][:-1]
    return polls[keep_mask]


def follow_domain(
    domain: tuple[str, str], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a domain's state from one batch of unordered valid polls and yield its changes."""
    has_state = state.exists
    last_seq, last_micros, was_disabled = (
        state.get if has_state else (_MIN_INT64, _MIN_INT64, False)
    )

    def filter_new_polls(chunk: pd.DataFrame) -> np.ndarray:
        seq, micros, _ = columns = [
            chunk[name].to_numpy() for name in _POLL_DTYPE.names
        ]
        is_newer = (micros > last_micros) | ((micros == last_micros) & (seq > last_seq))
        return _drop_late_polls(
            np.asarray(np.rec.fromarrays(columns, _POLL_DTYPE))[is_newer]
        )

    polls = _drop_late_polls(
        np.concatenate([filter_new_polls(chunk) for chunk in chunks])
    )
    if len(polls):
        state.update(polls[-1].item())
    change_indices = np.flatnonzero(np.diff(polls["disabled"], prepend=was_disabled))
    if len(change_indices):
        changes = {name: polls[name][change_indices] for name in _POLL_DTYPE.names}
        is_first = (change_indices == 0) & (not has_state)
        yield pd.DataFrame(
            dict(zip(DOMAIN_KEY, domain)) | changes | {"is_first": is_first}
        )


def _status(is_disabled: Column) -> Column:
    return F.when(is_disabled, DISABLED).otherwise(ENABLED)


def live_transitions(polls: DataFrame) -> DataFrame:
    """Return a stream of ALERT and RESOLVED transitions from a poll stream ordered by `seq`.

    A poll is dropped as late if one with a later event time arrived before it. Invalid and
    duplicate polls have no effect, state never expires, and the output does not depend on
    micro-batch boundaries.
    """
    valid = polls.select(
        *DOMAIN_KEY,
        "seq",
        F.unix_micros("ts").alias("micros"),
        (parse_status(F.col("raw_value")) == DISABLED).alias("disabled"),
    ).dropna()
    changes = valid.groupBy(*DOMAIN_KEY).applyInPandasWithState(
        follow_domain,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    prev_status = F.when(F.col("is_first"), UNKNOWN).otherwise(
        _status(~F.col("disabled"))
    )
    status = _status(F.col("disabled"))
    derived_columns = {
        "prev_status": prev_status,
        "status": status,
        "action": transition_action(prev_status, status),
    }
    return changes.withColumns(
        derived_columns | {"ts": F.timestamp_micros("micros")}
    ).select(*TRANSITION_COLUMNS)


def stored_statuses(state: DataFrame) -> DataFrame:
    """Extract each domain's `status`, `ts` and `seq` from the `live_transitions` state store."""
    return state.select("key.*", "value.groupState.*").select(
        *DOMAIN_KEY,
        _status(F.col("disabled")).alias("status"),
        F.timestamp_micros("micros").alias("ts"),
        "seq",
    )


def find_hot_domains(
    polls: DataFrame, statuses: DataFrame, polls_per_batch: int
) -> DataFrame | None:
    """Return the domains with more than `polls_per_batch` new polls, or None if there are none.

    Each row has the `last_seq` of the domain's polls and the `seen_seq` of its stored status.
    Domains advance independently, so progress must be tracked per domain.
    """
    if polls.count() <= polls_per_batch:
        return None
    n_polls = F.count("*").alias("n")
    is_hot = F.col("n") > polls_per_batch
    poll_counts = polls.groupBy(*DOMAIN_KEY).agg(
        n_polls, F.max("seq").alias("last_seq")
    )
    progress = statuses.select(*DOMAIN_KEY, F.col("seq").alias("seen_seq"))
    candidates = poll_counts.where(is_hot).drop("n").join(progress, DOMAIN_KEY, "left")
    hot_domains = materialize(candidates, "large-domains")
    if not hot_domains.where(F.col("seen_seq").isNotNull()).isEmpty():
        large_backlogs = (
            select_backlog(polls, hot_domains)
            .groupBy(*DOMAIN_KEY)
            .agg(n_polls)
            .where(is_hot)
        )
        hot_domains = materialize(
            hot_domains.join(large_backlogs, DOMAIN_KEY, "left_semi"), "crowded-domains"
        )
    return None if hot_domains.isEmpty() else hot_domains


def _join_backlog_bounds(
    polls: DataFrame, hot_domains: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        polls, hot_domains, DOMAIN_KEY, how, spread_by=["seq"], salts=MANY_SALTS
    )


def _is_valid_up_to_last_seq() -> Column:
    return parse_status(F.col("raw_value")).isNotNull() & (
        F.col("seq") <= F.col("last_seq")
    )


def select_backlog(polls: DataFrame, hot_domains: DataFrame) -> DataFrame:
    """Return each hot domain's valid polls with `seen_seq` < `seq` <= `last_seq`."""
    is_new = F.col("seen_seq").isNull() | (F.col("seq") > F.col("seen_seq"))
    backlog = _join_backlog_bounds(polls, hot_domains, "inner").where(
        _is_valid_up_to_last_seq() & is_new
    )
    return backlog.select(*polls.columns)


def exclude_backlog(polls: DataFrame, hot_domains: DataFrame) -> DataFrame:
    """Drop each hot domain's valid polls up to `last_seq` from a batch or streaming DataFrame."""
    remaining = _join_backlog_bounds(polls, hot_domains, "left").where(
        ~_is_valid_up_to_last_seq().eqNullSafe(True)
    )
    return remaining.select(*polls.columns)


def split_into_batches(polls: DataFrame, polls_per_batch: int) -> Iterator[DataFrame]:
    """Batch each domain's polls by `seq`, targeting half the limit as boundaries are sampled."""
    batched = ChunkedOrder(DOMAIN_KEY, ["seq"], chunk="batch").cut(
        polls.distinct(), polls_per_batch // 2
    )
    materialized = materialize(
        batched.repartitionByRange("batch", *DOMAIN_KEY), "poll-backlog"
    )
    for batch_id in range((materialized.select(F.max("batch")).first()[0] or 0) + 1):
        yield materialized.where(F.col("batch") == batch_id).drop("batch")
