"""Website audit job, including capture ingestion, reports and the issue register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.paths import safe_folder_name
from fleetwarden.operators.audit.advice import with_advice
from fleetwarden.operators.audit.findings import audit_findings, compliance_summary
from fleetwarden.operators.audit.profiles import STANDARD, Profile
from fleetwarden.operators.audit.report import (
    PARAGRAPH_ORDER,
    report_entries,
    report_paragraphs,
)
from fleetwarden.operators.audit.requests import (
    AUDIT_KEY,
    REQUEST_KEY,
    rejected_requests,
    requested_audits,
)
from fleetwarden.operators.audit.trends import (
    ISSUE_KEY,
    failed_rules,
    build_issue_register,
)
from fleetwarden.sources.fleet import SCHEMAS
from fleetwarden.sources.scratch import materialize
from fleetwarden.sources.state import KeyedState
from fleetwarden.sources.store import Table
from fleetwarden.tasks import run_concurrently

FINDINGS_SCHEMA = (
    "scan_id string, target string, rule string, path_ord int, ord int, check_no int, "
    "severity string, advice string, remedy string, url string, subject string, detail string, "
    "found string, capture_id bigint"
)
TOTALS_SCHEMA = (
    "scan_id string, target string, n_pass bigint, n_fail bigint, n_warn bigint, "
    "reachable boolean, passed boolean"
)
REJECTED_REQUESTS_SCHEMA = (
    "request_id bigint, scan_id string, target string, reason string"
)
ISSUES_SCHEMA = (
    "target string, rule string, first_scan string, last_scan string, n_scans bigint, "
    "n_reopened bigint, status string, closed_scan string"
)
FAILED_RULES_SCHEMA = "scan_id string, target string, rules array<string>"
REPORT_ENTRIES_SCHEMA = (
    "scan_id string, target string, rule string, path_ord int, ord int, severity string, "
    "url string, found string, missing string, remedy string, advice string, check_no int"
)
REPORT_PARAGRAPHS_SCHEMA = "scan_id string, target string, check_no int, path_ord int, rule string, ord int, text string"


class AuditTables:
    """Output tables of the audit job, each partitioned by `scan_id`."""

    def __init__(self, spark: SparkSession, output: str):
        def make_table(name: str, schema: str, *sort_by: str) -> Table:
            return Table(
                spark,
                f"{output}/{name}",
                schema,
                partition_by="scan_id",
                sort_by=sort_by,
            )

        self.findings = make_table("findings", FINDINGS_SCHEMA)
        self.totals = make_table("totals", f"{TOTALS_SCHEMA}, exit_status bigint")
        self.rejected_requests = make_table(
            "rejected_requests", REJECTED_REQUESTS_SCHEMA
        )
        self.report_entries = make_table("report_entries", REPORT_ENTRIES_SCHEMA)
        self.reports = make_table("reports", REPORT_PARAGRAPHS_SCHEMA, "target")

    def report(self, scan_id: str, target: str) -> str:
        """Return one audit's plain-text report. Pruning skips most other reports on read."""
        scan_df = self.reports.spark.range(1).select(F.lit(scan_id).alias("scan_id"))
        report_df = self.reports.read(self.reports.partitions_of(scan_df)).filter(
            F.col("target") == target
        )
        paragraphs = [
            row.text for row in report_df.orderBy(*PARAGRAPH_ORDER).toLocalIterator()
        ]
        if not paragraphs:
            raise LookupError(f"No report on {target!r} in {scan_id!r} was written")
        return "\n\n".join(paragraphs) + "\n"


def run_audit(
    targets: DataFrame, captures: DataFrame, output: str, profile: Profile = STANDARD
) -> AuditTables:
    """Audit the requested websites, overwriting only the partitions of the scans in `targets`.

    An audit's `exit_status` is its failure count, or 1 if the site was unreachable.
    """
    tables = AuditTables(targets.sparkSession, output)
    partition_by_scan = dict(
        targets.select("scan_id", safe_folder_name("scan_id")).distinct().collect()
    )
    partitions = list(partition_by_scan.values())
    scan_captures = captures.filter(F.col("scan_id").isin(*partition_by_scan))

    def write_results() -> None:
        findings = audit_findings(requested_audits(targets), scan_captures, profile)
        tables.findings.replace(with_advice(findings), partitions=partitions)
        exit_status = F.when(F.col("reachable"), F.col("n_fail")).otherwise(1)
        totals = compliance_summary(tables.findings.read(partitions))
        tables.totals.replace(
            totals.withColumn("exit_status", exit_status), partitions=partitions
        )

    run_concurrently(
        targets.sparkSession,
        write_results,
        lambda: tables.rejected_requests.replace(
            rejected_requests(targets), partitions=partitions
        ),
    )
    return tables


def write_reports(tables: AuditTables, targets: DataFrame) -> None:
    """Write a report for every audit in the scans in `targets`, using the stored findings."""
    partitions = tables.findings.partitions_of(targets)
    tables.report_entries.replace(
        report_entries(tables.findings.read(partitions)), partitions=partitions
    )
    paragraphs = report_paragraphs(
        tables.report_entries.read(partitions), tables.totals.read(partitions)
    )
    range_partitioned = paragraphs.repartitionByRange(*AUDIT_KEY, *PARAGRAPH_ORDER)
    tables.reports.replace(range_partitioned, partitions=partitions)


def current_captures(spark: SparkSession, output: str) -> KeyedState:
    """Return the table of latest responses per request, read as captures by a `Fleet` on `output`."""
    path = f"{output}/http_captures"
    schema = SCHEMAS["http_captures"]
    return KeyedState(
        spark, path, schema, REQUEST_KEY, bucket_by=["target"], within="scan_id"
    )


def ingest_captures(batch: DataFrame, output: str) -> KeyedState:
    """Upsert a batch into the current captures, ignoring stale and duplicate rows.

    Only the buckets for the batch's targets, within the batch's scans, are read and rewritten.
    """
    table = current_captures(batch.sparkSession, output)
    table.upsert_newer(batch, "capture_id")
    return table


class IssueRegister:
    """Store of open and closed issues and the scan history they are derived from."""

    def __init__(self, spark: SparkSession, output: str):
        self._issues = KeyedState(
            spark, f"{output}/issues", ISSUES_SCHEMA, ISSUE_KEY, bucket_by=["target"]
        )
        self._scans = Table(
            spark, f"{output}/failed_rules", FAILED_RULES_SCHEMA, partition_by="scan_id"
        )

    def read(self) -> DataFrame:
        """Return one row per target and rule that has failed in any scan."""
        return self._issues.read()

    def merge(self, findings: DataFrame) -> "IssueRegister":
        """Merge complete scans into the register, whether new, late-arriving or re-audited.

        Only targets whose failures differ from the stored ones are recomputed, so merging is
        idempotent. The scan history is written last, so an interrupted merge is redone in full on
        retry.
        """
        audits = materialize(failed_rules(findings), "failed-rules")
        partitions = self._scans.partitions_of(audits)
        joined = audits.join(
            self._scans.read(partitions).toDF(*AUDIT_KEY, "stored"), AUDIT_KEY, "full"
        )
        changed_keys = joined.filter(
            ~F.col("rules").eqNullSafe(F.col("stored"))
        ).select(*AUDIT_KEY)
        changed_keys = materialize(changed_keys, "changed-audits")
        if changed_partitions := self._scans.partitions_of(changed_keys):
            targets = changed_keys.select("target").distinct()
            history = audits.unionByName(
                self._scans.read(set(self._scans.partitions()) - set(partitions))
            )
            issues = build_issue_register(history.join(targets, "target", "left_semi"))
            self._issues.rewrite(
                targets,
                lambda existing: existing.join(targets, "target", "anti").unionByName(
                    issues
                ),
            )
            audits_to_write = audits.filter(
                safe_folder_name("scan_id").isin(changed_partitions)
            )
            self._scans.replace(audits_to_write, partitions=changed_partitions)
        return self
