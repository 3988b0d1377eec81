"""Find PHP files modified near the same time as a site's infected files; they may hold payloads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import explode_ancestors
from fleetwarden.functions.times import HOUR, to_microseconds
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.ordered import ChunkedOrder
from fleetwarden.operators.sweep.clues import COMPROMISE_INDICATORS
from fleetwarden.operators.sweep.sites import ENTRY_KEY, SITE_KEY, is_php_file
from fleetwarden.sources.scratch import materialize

_MTIME_ORDER = ChunkedOrder(SITE_KEY, ["mtime", "path"], chunk="chunk")


def _with_nearest_anchor(
    events: DataFrame, output_col: str, look_ahead: bool
) -> DataFrame:
    """Add a struct with the `distance` and `path` of the nearest anchor in one direction.

    Ties are broken by the smallest path. The struct is null if there is no such anchor.
    """
    signed_time = F.unix_micros("mtime") * (1 if look_ahead else -1)
    candidate = F.when(F.col("is_anchor"), F.struct(signed_time.alias("time"), "path"))
    with_anchor = _MTIME_ORDER.running(
        events, output_col, "min", candidate, backwards=look_ahead
    )
    anchor = F.col(output_col)
    anchor_info = F.struct(
        (anchor["time"] - signed_time).alias("distance"), anchor["path"].alias("path")
    )
    return with_anchor.withColumn(output_col, F.when(anchor.isNotNull(), anchor_info))


def infection_timeline(
    files: DataFrame, evidence: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return each site's PHP files modified within `max_gap` of an *anchor*, numbered by mtime.

    Anchors are files with a compromise indicator. Files and anchors are sorted together by mtime,
    so each file is compared only with the preceding and following anchor.
    """
    anchors = evidence.filter(F.col("indicator").isin(*COMPROMISE_INDICATORS)).select(
        *SITE_KEY, "path"
    )
    anchors = materialize(
        anchors.distinct().withColumn("is_anchor", F.lit(True)), "anchors"
    )
    php_files = files.filter(is_php_file() & F.col("mtime").isNotNull()).select(
        *ENTRY_KEY, "mtime"
    )
    # Bloom filter false positives have no anchor, so they produce no output rows.
    site_files = explode_ancestors(php_files, "path", "site_dir").filter(
        bloom_predicate(anchors, SITE_KEY)
    )
    events = (
        site_files.distinct()
        .join(anchors, [*SITE_KEY, "path"], "left")
        .fillna({"is_anchor": False})
    )
    events = _MTIME_ORDER.cut(materialize(events, "site-events"))

    with_anchors = _with_nearest_anchor(
        _with_nearest_anchor(events, "before", False), "after", True
    )
    nearest = F.least("before", "after")
    nearby_events = with_anchors.filter(nearest["distance"] <= to_microseconds(max_gap))
    nearby_events = materialize(
        nearby_events.select(*events.columns, nearest["path"].alias("anchor_path")),
        "close",
    )
    return _MTIME_ORDER.running(nearby_events, "event_no", "sum", F.lit(1)).select(
        *SITE_KEY, "path", "mtime", "event_no", "is_anchor", "anchor_path"
    )
