"""Detect status changes and build alert messages. A separate mailer handles delivery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.text import digest
from fleetwarden.functions.times import timestamp_literal, format_utc
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.monitor.polls import (
    ALERT,
    DOMAIN_KEY,
    UNKNOWN,
    transition_action,
    parse_status,
)

REJECTED = "REJECTED"
OUTDATED = "OUTDATED"
NO_ACTION = "NONE"

# Message templates. The placeholders are domain, server and (in bodies only) time.
_ALERT_SUBJECT = "ALERT: ASP.NET disabled on %s [%s]"
_RESOLVED_SUBJECT = "RESOLVED: ASP.NET re-enabled on %s [%s]"
_ALERT_BODY = (
    "ASP.NET was found switched off for %s on %s at %s. If nobody meant to do that, switch it back "
    "on in the domain's hosting settings. You will hear again once it is back."
)
_RESOLVED_BODY = (
    "ASP.NET was found switched on again for %s on %s at %s. This closes the alert."
)


def has_recipient() -> Column:
    """Return whether a watchlist row has a non-empty recipient."""
    return F.coalesce(F.col("recipient") != "", F.lit(False))


def subscriptions(watchlist: DataFrame) -> DataFrame:
    """Return one row per domain and recipient, with the minimum non-empty sender or the default."""
    configured_sender = F.min(F.nullif("sender", F.lit("")))
    sender = F.coalesce(configured_sender, F.concat(F.lit("monitor@"), "domain"))
    with_recipient = watchlist.filter(has_recipient())
    return with_recipient.groupBy(*DOMAIN_KEY, "recipient").agg(sender.alias("sender"))


def build_alert_messages(transitions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build one message per transition and recipient, with a deterministic `alert_id`."""

    def render_template(
        alert_template: str, resolved_template: str, *fields: Column | str
    ) -> Column:
        return F.when(
            F.col("action") == ALERT, F.format_string(alert_template, *fields)
        ).otherwise(F.format_string(resolved_template, *fields))

    return lookup_join(
        transitions, subscriptions(watchlist), DOMAIN_KEY, spread_by=["seq"]
    ).select(
        "seq",
        "recipient",
        digest(*DOMAIN_KEY, F.unix_micros("ts"), "seq", "recipient").alias("alert_id"),
        *DOMAIN_KEY,
        "ts",
        "action",
        "sender",
        render_template(_ALERT_SUBJECT, _RESOLVED_SUBJECT, "domain", "server").alias(
            "subject"
        ),
        render_template(
            _ALERT_BODY, _RESOLVED_BODY, "domain", "server", format_utc("ts")
        ).alias("body"),
    )


def detect_status_changes(
    settings: DataFrame, state: DataFrame, run_at: datetime
) -> DataFrame:
    """Compare each domain's current raw setting with its stored state.

    The control panel is the source of truth for the current setting, so `ts` and `seq` are set to
    sort after the stored values, even if a poller's clock ran ahead.
    """
    parsed_status = parse_status(F.col("raw_value"))
    prev_status = F.coalesce("status", F.lit(UNKNOWN))
    action = F.when(parsed_status.isNull(), REJECTED).otherwise(
        F.coalesce(transition_action(prev_status, parsed_status), F.lit(NO_ACTION))
    )
    return settings.join(state, DOMAIN_KEY, "left").select(
        *DOMAIN_KEY,
        "raw_value",
        prev_status.alias("prev_status"),
        F.coalesce(parsed_status, prev_status).alias("status"),
        action.alias("action"),
        timestamp_literal(run_at).alias("run_at"),
        F.greatest("ts", timestamp_literal(run_at)).alias("ts"),
        F.coalesce(F.try_add("seq", F.lit(1)), "seq", F.lit(0)).alias("seq"),
    )
