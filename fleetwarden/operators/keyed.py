"""Per-key operations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName

# For lookup tables that are tiny relative to the input, such as one row per server.
MANY_SALTS = 32
# For lookup tables that grow with the input and are expensive to replicate.
FEW_SALTS = 8


def latest_per_key(
    rows: DataFrame, key: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the latest row for each key according to `order_by`.

    Spark also applies the one-row limit before the shuffle, so each task emits one row per key
    regardless of the number of versions or duplicates. Unused columns are pruned before the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*[F.desc(column) for column in order_by])
    ranked = rows.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").select(*rows.columns)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high after a join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[ColumnOrName],
    salts: int = FEW_SALTS,
) -> DataFrame:
    """Join potentially skewed rows with a lookup table that has few rows per key.

    Uses a broadcast join when one side is known to be small enough. Otherwise the lookup is
    replicated once per salt, and each row is salted with a hash of `spread_by`, which is
    deterministic across task retries. Salting also gives the join dedicated shuffles, so adaptive
    query execution can split any partition that is still skewed. It does not do so when an
    aggregation shares the partitioning.

    `how` can be any join type that drops unmatched lookup rows.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if how == "inner" and not rows.isStreaming and fits_broadcast(rows):
        return F.broadcast(rows).join(lookup, list(on))
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_totals(keys: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join per-key totals onto `keys`, filling missing numeric values with 0."""
    result = keys
    for table in totals:
        result = result.join(table, keys.columns, "left")
    return result.fillna(
        0, [name for name in result.columns if name not in keys.columns]
    )
