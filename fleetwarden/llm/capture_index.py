"""A globally ordered index of captures, made by an external k-way merge of sorted runs.

Every capture becomes one line that sorts by URL key and time, as in a CDXJ file. Each task sorts
its own lines into a *run* and cuts it at common boundaries into *parts*, and those into *pages*. A
loser tree then merges the runs of each part. Pages reach it in the order in which it will ask for
them (Knuth's forecasting), so it holds one page per run however large the part is. A boundary may
fall between two captures of one URL, so a URL with very many captures is shared out too.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, map_batches, iter_rows
from fleetwarden.llm.urls import url_key
from fleetwarden.llm.warc_records import REVISIT
from fleetwarden.sources.scratch import materialize

CAPTURES_PER_PARTITION = 10_000
LINES_PER_PAGE = 256
# Beyond these numbers, parts and runs grow longer. They bound what a task must hold.
MAX_PARTITIONS = 10_000
MAX_RUNS = 1024

_SAMPLES_PER_PARTITION = 20
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree. Of equal lines, that of the earlier run comes first.

    Each inner node keeps the run that lost the match there. When the winner has given its line, its
    next one plays only the losers on its way to the root, one comparison per level.
    """
    n_runs = len(runs)

    def advance(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    winners = [None] * n_runs + [advance(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_done, line, run = winners[1] if runs else (True, "", 0)
    while not is_done:
        yield line
        winner, node = advance(run), (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_done, line, run = winner


class _Page(NamedTuple):
    part: int
    # The last line of the run's page before this one, after which the merge needs this one.
    needed_after: str
    run: int
    number: int
    is_last: bool
    lines: list[str]


def _split_sorted_runs(
    boundaries: list[str], page_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def pages() -> Iterator[_Page]:
        slices = groupby(
            iter_rows(batches), lambda row: (bisect_right(boundaries, row[1]), row[0])
        )
        for (part, run), rows in slices:
            needed_after = ""
            cut = batched((line for _, line in rows), page_lines)
            for number, (lines, following) in enumerate(pairwise(chain(cut, [None]))):
                yield _Page(
                    part, needed_after, run, number, following is None, list(lines)
                )
                needed_after = lines[-1]

    for rows in batched(pages(), 32):
        yield list(zip(*rows))


def _merge_partition(pages: Iterable[_Page]) -> Iterator[str]:
    groups = (group for _, group in groupby(pages, lambda page: page.number == 0))
    first_pages = list(next(groups))
    later_pages = chain.from_iterable(groups)

    def lines_from(page: _Page) -> Iterator[str]:
        yield from page.lines
        while not page.is_last:
            page = next(later_pages)
            yield from page.lines

    return merge_runs([lines_from(page) for page in first_pages])


def _merge_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for part, pages in groupby(
        map(_Page._make, iter_rows(batches)), attrgetter("part")
    ):
        for rows in batched(enumerate(_merge_partition(pages)), 4096):
            yield [[part] * len(rows), *zip(*rows)]


def _sample_partition_boundaries(
    keys: DataFrame, n_captures: int, part_captures: int
) -> list[str]:
    """Sort keys that cut the captures into parts of about equal size, from a bounded sample."""
    n_parts = min(math.ceil(n_captures / part_captures), MAX_PARTITIONS)
    if n_parts <= 1:
        return []
    n_samples = n_parts * _SAMPLES_PER_PARTITION
    drawn = keys.filter(F.pmod(F.xxhash64("key"), F.lit(n_captures)) < n_samples)
    sample = sorted(
        key for (key,) in drawn.orderBy(F.hash("key")).limit(2 * n_samples).collect()
    )
    return [
        sample[len(sample) * part // n_parts] for part in range(1, n_parts) if sample
    ]


def build_index(
    captures: DataFrame,
    part_captures: int = CAPTURES_PER_PARTITION,
    page_lines: int = LINES_PER_PAGE,
) -> DataFrame:
    """Put captures (`url`, `captured_at`, `page_id`) in order of URL key, time and page.

    All columns but `payload` are returned, after the `url_key` and the capture's place in the
    order: its `part`, and its `position` in that part, from 0. A null time or id comes first, and a
    URL that is null or has no host has the key `)/`. Repeated rows all stay, next to each other.
    """
    captures = materialize(
        captures.drop("payload", "part", "position", "url_key"), "captures"
    )
    # With the sign flipped and a fixed width, numbers sort as their text does.
    numbers = [F.unix_micros("captured_at"), F.col("page_id").cast("long")]
    numbers = [
        F.lpad(F.hex(number.bitwiseXOR(-(1 << 63))), 16, "0") for number in numbers
    ]
    url = F.regexp_replace(url_key(F.make_valid_utf8("url")), r"[\x00-\x20]", "%20")
    key = F.concat_ws(" ", url, *[F.coalesce(number, F.lit("-")) for number in numbers])
    boundaries = _sample_partition_boundaries(
        captures.select(key.alias("key")), captures.count(), part_captures
    )

    line = F.concat_ws(" ", key, F.to_json(F.struct("*"), _JSON_OPTIONS)).alias("line")
    runs = captures.select(line).coalesce(MAX_RUNS).sortWithinPartitions("line")
    pages = map_batches(
        runs.select(F.spark_partition_id(), "line"),
        partial(_split_sorted_runs, boundaries, page_lines),
        "part int, needed_after string, run int, number int, is_last boolean, lines array<string>",
    )
    dealt = pages.repartitionById(len(boundaries) + 1, "part")
    ordered = dealt.sortWithinPartitions("part", "needed_after", "run", "number")
    merged = map_batches(
        ordered, _merge_partitions, "part int, position long, line string"
    )
    fields = F.split("line", " ", 4)
    capture = F.from_json(fields[3], captures.schema, _JSON_OPTIONS)
    return merged.select(
        "part", "position", fields[0].alias("url_key"), F.inline(F.array(capture))
    )


def summarize_capture_history(index: DataFrame) -> DataFrame:
    """Per `url_key` of an index: where its captures begin, their numbers and their time span."""
    return index.groupBy("url_key").agg(
        F.min(F.struct("part", "position")).alias("begins_at"),
        F.count("*").alias("n_captures"),
        F.count_if(F.col("record_type") == REVISIT).alias("n_revisits"),
        F.count_distinct("payload_digest").alias("n_versions"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )
