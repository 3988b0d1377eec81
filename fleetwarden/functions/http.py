"""Column expressions for raw response headers, page bodies and URLs.

The header text contains every hop of a redirect chain. It is searched in place, which is much
cheaper than exploding it into one row per line and re-aggregating.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName
from fleetwarden.functions.text import (
    ascii_lower,
    first_match,
    null_if_empty,
    trim_blanks,
)

# Start-of-line anchor. Treats only LF as a line terminator and ignores ASCII case from here on.
LINE_START = "(?idm)^"
STATUS_LINE = LINE_START + "HTTP/"

_STATUS_CODE = STATUS_LINE + r"[^ \t\n]*+(?:[ \t]++([0-9]{3})(?=[ \t]|\r?$))?"
# A quoted src value containing ".js". The lookahead keeps the search linear on unclosed quotes.
_SCRIPT_SOURCE = r"""(?i)src=['"](?=[^'"\n]*?\.js)([^'"\n]*+)['"]"""


def header_pattern(*names: str) -> str:
    """Build a regex that matches the named headers and captures the text after the colon."""
    return rf"{LINE_START}(?:{'|'.join(map(re.escape, names))}):(.*?)\r?$"


def header_value(headers: ColumnOrName, *names: str) -> Column:
    """Return the trimmed value of the first matching header across all hops, or null if absent."""
    return trim_blanks(first_match(headers, header_pattern(*names)))


def header_values(headers: ColumnOrName, name: str) -> Column:
    """Return all untrimmed values of the named header, in order."""
    return F.regexp_extract_all(headers, F.lit(header_pattern(name)), 1)


def header_lines(headers: ColumnOrName, *names: str) -> Column:
    """Return all matching header lines joined by newlines, or null if there are none."""
    pattern = rf"{LINE_START}((?:{'|'.join(map(re.escape, names))}):.*?)\r?$"
    return F.array_join(
        null_if_empty(F.regexp_extract_all(headers, F.lit(pattern), 1)), "\n"
    )


def hop_count(headers: ColumnOrName) -> Column:
    """Count the HTTP status lines."""
    return F.coalesce(F.regexp_count(headers, F.lit(STATUS_LINE)), F.lit(0))


def final_status(headers: ColumnOrName) -> Column:
    """Return the code from the last status line, or null if the line is missing or malformed."""
    codes = F.regexp_extract_all(headers, F.lit(_STATUS_CODE), 1)
    return F.try_element_at(codes, F.lit(-1)).try_cast("int")


def script_sources(body: ColumnOrName) -> Column:
    """Extract script URLs from quoted `src` attributes, verbatim and in order."""
    return F.regexp_extract_all(body, F.lit(_SCRIPT_SOURCE), 1)


def resolve_url(src: Column, base_url: ColumnOrName) -> Column:
    """Resolve a scheme-relative or root-relative URL. Other URLs are returned unchanged."""
    return (
        F.when(src.startswith("//"), F.concat(F.lit("https:"), src))
        .when(src.startswith("/"), F.concat(base_url, src))
        .otherwise(src)
    )


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if it has no `://`."""
    return ascii_lower(first_match(url, r"://([^/:?]*)"))
