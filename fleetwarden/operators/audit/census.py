"""Fleet-wide audit aggregates: rule failures, cookie names and disclosed software."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.http import header_values
from fleetwarden.functions.text import VERSION_NUMBER, ascii_lower, trim_blanks
from fleetwarden.operators.audit.checks import FAIL
from fleetwarden.operators.audit.requests import (
    AUDIT_KEY,
    latest_readings,
    with_reachability,
)
from fleetwarden.operators.audit.trends import failures_per_rule

_SOFTWARE_HEADERS = ("server", "x-powered-by", "x-generator")


def rule_failure_rollup(findings: DataFrame, audits: DataFrame) -> DataFrame:
    """Count failing audits at three levels: scan, (scan, rule) and (scan, rule, hosting server)."""

    def grouping_set(name: str, *group_keys: str) -> Column:
        keys = [
            F.col(k) if k in group_keys else F.lit(None).alias(k)
            for k in ("rule", "server")
        ]
        return F.struct(F.lit(name).alias("level"), *keys)

    levels = F.array(
        grouping_set("server", "rule", "server"),
        grouping_set("rule", "rule"),
        grouping_set("scan"),
    )
    group_cols = ["level", "scan_id", "rule", "server"]
    return (
        failures_per_rule(findings)
        .join(audits.select(*AUDIT_KEY, "server"), AUDIT_KEY)
        .select(*AUDIT_KEY, "n_fail", F.inline(levels))
        .groupBy(*group_cols, "target")
        .agg(F.sum("n_fail").alias("n_fail"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_audits"),
            F.count_if(F.col("n_fail") > 0).alias("n_failing"),
            F.sum("n_fail").alias("n_fail"),
        )
        .withColumn("fail_share", F.col("n_failing") / F.col("n_audits"))
    )


def cookie_inventory(cookie_findings: DataFrame) -> DataFrame:
    """Count, per scan and cookie name, the sites that set it and how often each flag is missing."""
    flags = {
        f"n_no_{flag.lower()}": flag for flag in ("HttpOnly", "Secure", "SameSite")
    }
    per_target = cookie_findings.groupBy(
        *AUDIT_KEY, F.col("subject").alias("cookie")
    ).agg(
        F.bool_or(F.col("severity") == FAIL).alias("fails"),
        F.count("*").alias("n_lines"),
        *[
            F.count_if(F.col("detail").contains(flag)).alias(name)
            for name, flag in flags.items()
        ],
    )
    return per_target.groupBy("scan_id", "cookie").agg(
        F.count("*").alias("n_targets"),
        F.count_if("fails").alias("n_failing_targets"),
        *[F.sum(name).alias(name) for name in ("n_lines", *flags)],
    )


def software_census(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Count reachable sites per scan by the product and version in their home page headers."""
    is_home = (F.col("method") == "HEAD") & (
        F.col("url") == F.concat("target", F.lit("/"))
    )
    banners = F.array(
        *[
            F.struct(
                F.lit(name).alias("header"),
                header_values("raw_headers", name).alias("texts"),
            )
            for name in _SOFTWARE_HEADERS
        ]
    )
    reachable = with_reachability(audits.select(*AUDIT_KEY), captures).filter(
        "reachable"
    )
    product = ascii_lower(F.regexp_extract(trim_blanks("text"), "[^/ ]*", 0))
    version = F.regexp_extract("text", VERSION_NUMBER, 0)
    return (
        latest_readings(captures.filter(is_home), banners)
        .join(reachable, AUDIT_KEY)
        .select(*AUDIT_KEY, F.inline("reading"))
        .select(*AUDIT_KEY, "header", F.explode("texts").alias("text"))
        .groupBy(
            "scan_id", "header", product.alias("product"), version.alias("version")
        )
        .agg(F.count_distinct("target").alias("n_targets"))
    )
