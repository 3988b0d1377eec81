"""Parse captured responses for analysis, whether or not an audit requested them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.http import (
    LINE_START,
    STATUS_LINE,
    final_status,
    header_value,
    hop_count,
)
from fleetwarden.functions.text import ascii_lower, lines, trim_blanks


def header_rows(captures: DataFrame) -> DataFrame:
    """Return one row per non-empty status or header line.

    Line order, repeated headers and redirect hops are preserved.
    """
    line = F.col("line")
    status_line_nos = F.array_compact(
        F.transform(
            "lines", lambda text, line_no: F.when(text.rlike(STATUS_LINE), line_no)
        )
    )
    hop = F.size(
        F.filter("status_line_nos", lambda line_no: line_no <= F.col("line_no"))
    )
    colon_pos = F.instr(line, ":")
    is_header = (colon_pos > 0) & ~F.array_contains("status_line_nos", F.col("line_no"))
    return (
        captures.filter(F.col("raw_headers") != "")
        .select("capture_id", "raw_headers")
        .distinct()
        .select("capture_id", lines("raw_headers").alias("lines"))
        .withColumn("status_line_nos", status_line_nos)
        .select(
            "capture_id",
            "status_line_nos",
            F.posexplode("lines").alias("line_no", "line"),
        )
        .filter(line != "")
        .select(
            "capture_id",
            "line_no",
            hop.alias("hop"),
            "line",
            F.when(is_header, ascii_lower(F.substring_index(line, ":", 1))).alias(
                "name"
            ),
            F.when(is_header, trim_blanks(F.substr(line, colon_pos + 1))).alias(
                "value"
            ),
        )
    )


def response_summary(captures: DataFrame) -> DataFrame:
    """Return each capture's hop count, final status, and first Cache-Control value with its hop."""
    header_parts = F.split("raw_headers", LINE_START + "cache-control:", 2)
    cache_hop = F.when(
        F.array_size(header_parts) == 2, hop_count(F.get(header_parts, 0))
    )
    return captures.select(
        "capture_id",
        hop_count("raw_headers").alias("n_hops"),
        final_status("raw_headers").alias("final_status"),
        header_value("raw_headers", "cache-control").alias("cache_control"),
        cache_hop.alias("cache_hop"),
    ).distinct()
