"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_url_part(url: ColumnOrName, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_idx)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def url_key(url: ColumnOrName) -> Column:
    """Build the lowercase SURT key that web archives sort by, e.g. `org,example)/path?a=1&b=2`.

    Drops the scheme, user info, `www`, default port and fragment, and sorts the query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\d*\.)?|:(80|443)$", "")
    hostname = F.regexp_replace(host, r":\d+$", "")
    port = F.regexp_extract(host, r":\d+$", 0)
    query = F.array_join(
        F.sort_array(F.split(F.lower(_extract_url_part(url, 3)), "&")), "&"
    )
    return F.concat(
        F.array_join(F.reverse(F.split(hostname, r"\.")), ","),
        port,
        F.lit(")"),
        F.coalesce(F.nullif(F.lower(extract_path(url)), F.lit("")), F.lit("/")),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )
