"""Join the control panel tables. Domain IDs and names are scoped to a single server."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.monitor.polls import DOMAIN_KEY

_PANEL_KEY = ["server", "dom_id"]


def join_panel_tables(domains: DataFrame, hosting: DataFrame) -> DataFrame:
    """Full outer join the two tables, with `link` indicating which of them contain each row."""
    domain_rows = domains.select(
        "server", F.col("id").alias("dom_id"), "name", F.lit(1).alias("named")
    )
    hosting_rows = hosting.withColumn("hosted", F.lit(1))
    link = (
        F.when(F.col("hosted").isNull(), "NO_HOSTING")
        .when(F.col("named").isNull(), "NO_DOMAIN")
        .otherwise("BOTH")
    )
    joined = domain_rows.join(hosting_rows, _PANEL_KEY, "full")
    return joined.select(*_PANEL_KEY, "name", "asp_dot_net", link.alias("link"))


def _watched_settings(watchlist: DataFrame, hosted_domains: DataFrame) -> DataFrame:
    current_settings = hosted_domains.groupBy(
        "server", F.col("name").alias("domain")
    ).agg(
        F.max("dom_id").alias("dom_id"),
        F.max_by("asp_dot_net", "dom_id").alias("raw_value"),
    )
    return (
        watchlist.select(*DOMAIN_KEY)
        .distinct()
        .join(current_settings, DOMAIN_KEY, "left")
    )


def domain_settings(
    watchlist: DataFrame, domains: DataFrame, hosting: DataFrame
) -> DataFrame:
    """Return each watched domain's current raw setting. Duplicate names use the highest ID."""
    domain_rows = domains.select("server", F.col("id").alias("dom_id"), "name")
    return _watched_settings(watchlist, domain_rows.join(hosting, _PANEL_KEY))


def snapshot_settings(watchlist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each watched domain's raw setting from the output of `join_panel_tables`."""
    return _watched_settings(watchlist, snapshot.filter(F.col("link") == "BOTH"))
