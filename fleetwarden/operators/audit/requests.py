"""Plan the HTTP requests for each audit and match them to captures.

Raw headers and bodies are never shuffled. Each capture is first reduced to a compact `reading`
column; the latest reading per request is then selected and joined to the planned requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.bloom import bloom_predicate

AUDIT_KEY = ["scan_id", "target"]
REQUEST_KEY = [*AUDIT_KEY, "method", "url"]

# Paths requested in every audit; a path's index is its `path_ord`.
DEFAULT_PATHS = (
    "/",
    "/wp-login.php",
    "/wp-admin/",
    "/wp-admin/admin-ajax.php",
    "/shop/",
    "/cart/",
    "/checkout/",
    "/my-account/",
)
HOME, LOGIN, ADMIN, AJAX, SHOP, CART, CHECKOUT, ACCOUNT = range(len(DEFAULT_PATHS))
PUBLIC_PATH_ORDS = (HOME, SHOP)
SENSITIVE_PATH_ORDS = (LOGIN, ADMIN, AJAX, CART, CHECKOUT, ACCOUNT)


def _base_url() -> Column:
    return F.regexp_replace("target", r"/\z", "")


def requested_audits(targets: DataFrame) -> DataFrame:
    """Return one row per scan and target, with the extra paths and server of its latest request."""
    return (
        targets.withColumn("target", _base_url())
        .filter(F.col("target") != "")
        .groupBy(*AUDIT_KEY)
        .agg(
            *[
                F.max_by(name, "request_id").alias(name)
                for name in ("extra_paths", "server")
            ]
        )
    )


def rejected_requests(targets: DataFrame) -> DataFrame:
    """Return requests with a null or empty target, along with the rejection reason."""
    reason = F.when(F.col("target").isNull(), "no target").when(
        _base_url() == "", "empty target"
    )
    validated = targets.select("request_id", *AUDIT_KEY, reason.alias("reason"))
    return validated.filter(F.col("reason").isNotNull())


def prefilter_captures(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Prefilter captures to the given audits, which must be materialized.

    The Bloom filter may keep a few false positives. Other scans are pruned without being read.
    """
    scan_ids = [scan_id for (scan_id,) in audits.select("scan_id").distinct().collect()]
    return captures.filter(
        F.col("scan_id").isin(scan_ids) & bloom_predicate(audits, AUDIT_KEY)
    )


def with_reachability(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Add `reachable`: whether the latest GET of the home page received any HTTP response."""
    is_home = (F.col("method") == "GET") & (
        F.col("url") == F.concat("target", F.lit("/"))
    )
    home_status = (
        captures.filter(is_home)
        .groupBy(*AUDIT_KEY)
        .agg(F.max_by("ok", "capture_id").alias("ok"))
    )
    reachable = F.coalesce("ok", F.lit(False))
    return audits.join(home_status, AUDIT_KEY, "left").select(
        *audits.columns, reachable.alias("reachable")
    )


def planned_requests(audits: DataFrame) -> DataFrame:
    """Expand each audit into a GET per path, a HEAD per default path and one AJAX POST."""
    extra_paths = F.array_remove(F.array_compact("extra_paths"), "")
    paths = F.concat(F.lit(list(DEFAULT_PATHS)), F.coalesce(extra_paths, F.array()))
    path_ord = F.col("path_ord")
    is_extra = path_ord >= len(DEFAULT_PATHS)
    methods = (
        F.when(is_extra, F.lit(["GET"]))
        .when(path_ord == AJAX, F.lit(["GET", "HEAD", "POST"]))
        .otherwise(F.lit(["GET", "HEAD"]))
    )
    path_class = (
        F.when(is_extra, "extra")
        .when(path_ord.isin(*PUBLIC_PATH_ORDS), "public")
        .otherwise("sensitive")
    )
    return audits.select(
        *AUDIT_KEY, F.posexplode(paths).alias("path_ord", "path")
    ).select(
        *AUDIT_KEY,
        F.explode(methods).alias("method"),
        "path_ord",
        "path",
        path_class.alias("path_class"),
        F.concat("target", "path").alias("url"),
    )


def _with_sort_key(requests: DataFrame) -> DataFrame:
    """Add a hash as the leading sort key, since shared scan id and URL prefixes slow down sorts."""
    return requests.withColumn("_hash", F.xxhash64(*REQUEST_KEY))


def latest_readings(captures: DataFrame, reading: Column) -> DataFrame:
    """Return the `reading` of each request's latest capture, even if that capture failed."""
    return (
        _with_sort_key(
            captures.select(*REQUEST_KEY, "capture_id", reading.alias("reading"))
        )
        .groupBy("_hash", *REQUEST_KEY)
        .agg(F.max_by("reading", "capture_id").alias("reading"))
    )


def with_reading(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join each request to its `reading`, which is null if nothing was captured."""
    return (
        _with_sort_key(requests)
        .join(readings, ["_hash", *REQUEST_KEY], "left")
        .drop("_hash")
    )


def audit_plan(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Return every planned request with its latest `capture_id`, if any."""
    requests = planned_requests(audits)
    joined = with_reading(requests, latest_readings(captures, F.col("capture_id")))
    return joined.select(*requests.columns, F.col("reading").alias("capture_id"))
