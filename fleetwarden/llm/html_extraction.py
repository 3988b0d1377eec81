"""Extract the main text of web pages using per-host wrapper induction.

A host's wrapper records which nodes of its template contain constant text, links or prose. The
article is the subtree with most of the prose. Scores are aggregated over all pages of the host, so
a one-line article is detected as reliably as a long one. A class or id that only hints at
boilerplate is overridden when the wrapper shows prose that varies across pages.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import (
    Columns,
    map_batches,
    iter_rows,
    small_batches,
    with_text_last,
)
from fleetwarden.llm.markup import FURNITURE, HINT, LAYOUT, MARKS, Block, parse
from fleetwarden.llm.urls import extract_host
from fleetwarden.llm.wrappers import (
    TEXT,
    Wrapper,
    align,
    generalize,
    loads,
    build_wrapper,
)
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.sources.scratch import materialize

# Prose elements. The article search does not descend into these.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset("blockquote dl ol p pre ul".split())
_PROSE_TAGS = _HEADINGS | _PARAGRAPHS | {TEXT}
# Minimum number of pages on which text must be identical to count as template text.
_TEMPLATE_PAGES = 2
# Template text keeps a small weight because all pages of a host may be duplicates. Repeated
# containers (e.g. comments, teasers) and those with a boilerplate marker are also down-weighted.
_TEMPLATE_WEIGHT = 0.05
_RECORD_WEIGHT = 0.3
_MARKED_WEIGHT = 0.5
# Number of groups per host at each level of the tree aggregation that aligns page structures.
_GROUPS_PER_LEVEL = (1024, 32, 1)
_BATCH_BYTES = 8 << 20


def _serialize_wrapper(wrapper: Wrapper) -> bytes:
    return zlib.compress(wrapper.dumps().encode(), 1)


def _deserialize_wrapper(serialized: bytes) -> Wrapper:
    return loads(zlib.decompress(serialized).decode())


def _build_wrappers_by_structure(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Build one wrapper per host and page structure within each batch."""
    for hosts, pages in small_batches(batches, _BATCH_BYTES):
        merged: dict[tuple[str, int], Wrapper] = {}
        for host, html in zip(hosts.to_pylist(), pages.to_pylist()):
            wrapper = build_wrapper(parse(html))
            shape_hash = xxhash.xxh3_64_intdigest(wrapper.shape().encode()) >> 1
            if merged.setdefault((host, shape_hash), wrapper) is not wrapper:
                generalize(merged[host, shape_hash], wrapper)
        yield [
            *zip(*merged),
            [_serialize_wrapper(wrapper) for wrapper in merged.values()],
        ]


def _align_all(samples: Iterable[Wrapper]) -> Wrapper:
    samples = iter(samples)
    wrapper = next(samples)
    for sample in samples:
        generalize(wrapper, sample)
    return wrapper


def _align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    # Deterministic: merging within a shape is order-independent, and the input is sorted by shape.
    def merge_group(rows: Iterable[tuple]) -> bytes:
        by_shape = groupby(rows, itemgetter(2))
        return _serialize_wrapper(
            _align_all(
                _align_all(_deserialize_wrapper(r[3]) for r in group)
                for _, group in by_shape
            )
        )

    merged = (
        (*key, merge_group(rows))
        for key, rows in groupby(iter_rows(batches), itemgetter(0, 1))
    )
    for rows in batched(merged, 100):
        yield list(zip(*rows))


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer a serialized `wrapper` for each `host` from all of its pages.

    Wrappers are combined map-side and then tree-aggregated, so pages are never shuffled and large
    hosts are spread across many tasks. The result is independent of page order.
    """
    schema = "host string, shape long, wrapper binary"
    with_host_df = pages_df.select(extract_host("url").alias("host"), "html")
    wrappers_df = map_batches(
        with_text_last(with_host_df, ["host"], "html"),
        _build_wrappers_by_structure,
        schema,
    )
    for n_groups in _GROUPS_PER_LEVEL:
        group = (F.col("shape") % n_groups).alias("group")
        partitioned_df = wrappers_df.select(
            "host", group, "shape", "wrapper"
        ).repartition("host", "group")
        sorted_df = partitioned_df.sortWithinPartitions("host", "group", "shape")
        wrappers_df = map_batches(sorted_df, _align_groups, schema)
    return wrappers_df.drop("shape")


def wrapper_to_regex(serialized: bytes) -> str:
    """Render a serialized wrapper as a human-readable regular expression over tags."""
    return _deserialize_wrapper(serialized).expression()


class _ContentStats(NamedTuple):
    """Content statistics for a wrapper subtree across all pages, excluding boilerplate."""

    # Content score; higher means the subtree is more likely to be the article.
    weight: float = 0
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0
    titles: int = 0
    articles: int = 0


class _ContentEvidence(NamedTuple):
    """Signals that can override a node's marker. Lengths count only varying, non-link text."""

    text: float = 0
    headings: float = 0
    # Paragraph text length: `prose` excludes repeated containers, `free_prose` LAYOUT nodes.
    prose: float = 0
    free_prose: float = 0
    mains: int = 0
    # Number of non-repeated `article` elements with a heading.
    articles: int = 0
    n_paragraphs: int = 0


def _get_tag(node: Wrapper) -> str:
    return node.label.lstrip(MARKS).partition(".")[0]


def _is_record(node: Wrapper) -> bool:
    return node.repeated and _get_tag(node) not in _PROSE_TAGS


def _slot_content_stats(slot: Wrapper) -> _ContentStats:
    is_template = slot.constant is not None and slot.pages >= _TEMPLATE_PAGES
    weight = (slot.chars - slot.link_chars) * (_TEMPLATE_WEIGHT if is_template else 1)
    return _ContentStats(
        weight, slot.chars, slot.link_chars, 0 if is_template else slot.chars
    )


class _Extractor:
    """Selects a page's content blocks by aligning the page with its host's wrapper."""

    def __init__(self, wrapper: Wrapper):
        self.wrapper = wrapper
        self.contents: WeakKeyDictionary[Wrapper, _ContentStats] = WeakKeyDictionary()
        self.evidence: WeakKeyDictionary[Wrapper, _ContentEvidence] = (
            WeakKeyDictionary()
        )
        self._content(wrapper)

    def _content(self, node: Wrapper) -> _ContentStats:
        if node not in self.contents:
            bottom_up = [*node.walk()][::-1]
            for descendant in bottom_up:
                self.evidence[descendant] = self._gather(descendant)
            for descendant in bottom_up:
                self.contents[descendant] = self._add_up(descendant)
        return self.contents[node]

    def _gather(self, node: Wrapper) -> _ContentEvidence:
        if node.label == TEXT:
            return _ContentEvidence(
                max(_slot_content_stats(node).varying_chars - node.link_chars, 0)
            )
        child_evidence = []
        for child in node.children:
            evidence = self.evidence[child]
            if child.label[0] == FURNITURE and _get_tag(child) != "form":
                evidence = _ContentEvidence(
                    mains=evidence.mains, n_paragraphs=evidence.n_paragraphs
                )
            elif _is_record(child):
                evidence = evidence._replace(prose=0)
            child_evidence.append(
                evidence._replace(free_prose=0)
                if child.label[0] == LAYOUT
                else evidence
            )
        total = _ContentEvidence(*map(sum, zip(*child_evidence)))
        tag = _get_tag(node)
        if tag in _HEADINGS:
            return _ContentEvidence(headings=total.text + total.headings)
        if tag in _PARAGRAPHS:
            total = total._replace(prose=total.text, free_prose=total.text)
        is_article = tag == "article" and total.headings > 0 and not node.repeated
        return total._replace(
            mains=total.mains + (tag == "main"),
            articles=total.articles + is_article,
            n_paragraphs=total.n_paragraphs + (tag == "p"),
        )

    def _add_up(self, node: Wrapper) -> _ContentStats:
        if node.label == TEXT:
            return _slot_content_stats(node)
        child_stats = (
            self.contents[child]
            for child in node.children
            if not self._is_furniture(child)
        )
        total = _ContentStats(*map(sum, zip(*child_stats)))
        tag = _get_tag(node)
        return total._replace(
            weight=total.weight * (_RECORD_WEIGHT if _is_record(node) else 1),
            titles=total.titles + (tag == "h1" and total.varying_chars > 0),
            articles=total.articles
            + (tag in ("article", "main") and not node.repeated),
        )

    def _is_furniture(self, node: Wrapper) -> bool:
        """Return whether a node has a boilerplate marker that its content does not override."""
        marker, tag = node.label[0], _get_tag(node)
        if marker not in MARKS:
            return False
        titles = self._content(node).titles
        subtree = self.evidence[node]
        page = self.evidence[self.wrapper]
        if tag in ("article", "div", "form", "main", "section"):
            has_title = (
                titles and subtree.n_paragraphs and "head" not in node.label.lower()
            )
            if marker == FURNITURE:
                is_sole_article = (
                    subtree.headings
                    and subtree.text
                    and not (page.headings or page.text)
                )
            else:
                is_sole_article = (
                    subtree.articles == page.articles == 1
                    and 2 * subtree.text > page.text
                )
            if has_title or subtree.mains or is_sole_article:
                return False
        if marker == HINT:
            is_main = 2 * subtree.text > page.text and not page.free_prose
            is_prose = (
                subtree.prose
                or subtree.text
                and tag != "div"
                or subtree.headings
                and not subtree.text
            )
            return not (is_main or is_prose)
        # Override a LAYOUT marker only if the page has no prose anywhere else.
        return not (
            marker == LAYOUT and 2 * subtree.prose > page.text and not page.free_prose
        )

    def _weight(self, node: Wrapper) -> float:
        prior = _MARKED_WEIGHT if node.label[0] in MARKS else 1
        return prior * self._content(node).weight / node.pages

    def _children(
        self, page_node: Wrapper, host_node: Wrapper
    ) -> list[tuple[Wrapper, Wrapper]]:
        """Pair each child of a page node with its host wrapper node, or itself if unmatched."""
        matches = align(host_node, page_node, by_tags=True)
        return [(child, matches.get(child, child)) for child in page_node.children]

    def _narrower(
        self, page_node: Wrapper, host_node: Wrapper
    ) -> tuple[Wrapper, Wrapper] | None:
        """Return the aligned child pair that contains the whole article, if any."""
        if _get_tag(page_node) == "article":
            return None
        pairs = [
            pair
            for pair in self._children(page_node, host_node)
            if not self._is_furniture(pair[1])
        ]
        weights = {pair: self._weight(pair[1]) for pair in pairs}
        containers = [pair for pair in pairs if _get_tag(pair[0]) not in _PROSE_TAGS]
        containers.sort(key=weights.get, reverse=True)
        total = sum(weights.values())
        for container in containers:
            if (
                self._content(container[1]).articles
                and weights[container] >= 0.15 * total
            ):
                return container
        # Stop descending if this node starts with the headline or directly contains prose.
        has_title = (
            page_node.label != "body" and pairs and _get_tag(pairs[0][0]) == "h1"
        )
        if (
            has_title
            or sum(weights[container] for container in containers) <= 0.9 * total
        ):
            return None
        for container in containers:
            if (
                self._content(container[1]).titles
                and weights[container] >= 0.5 * weights[containers[0]]
            ):
                return container
        return (
            containers[0]
            if weights[containers[0]] >= 0.6 * total and not containers[0][1].repeated
            else None
        )

    def _article_blocks(
        self, page_node: Wrapper, host_node: Wrapper, content_varies: bool
    ) -> Iterator[Block]:
        queue = [(page_node, host_node)]
        for pair in queue:
            yield from pair[0].blocks
            for child, host_child in self._children(*pair):
                stats = self._content(host_child)
                is_container = (
                    _get_tag(child) in ("div", "section") or "." in child.label
                )
                is_constant = (
                    host_child.pages > _TEMPLATE_PAGES and not stats.varying_chars
                )
                is_link_dense = (
                    stats.link_chars > 0.8 * stats.chars and not stats.titles
                )
                is_aside = is_container and (
                    content_varies and is_constant or is_link_dense
                )
                if not (is_aside or self._is_furniture(host_child)):
                    queue.append((child, host_child))
                elif stats.titles:
                    yield from self._titles(child, host_child)

    def _titles(self, page_node: Wrapper, host_node: Wrapper) -> Iterator[Block]:
        """Yield the page's headline blocks, which may be in a header or next to the article."""
        queue = [(page_node, host_node)]
        for node, host_match in queue:
            if _get_tag(node) == "h1":
                yield from (
                    block for descendant in node.walk() for block in descendant.blocks
                )
            elif (
                node.label[0] not in (FURNITURE, LAYOUT) or "head" in node.label.lower()
            ):
                pairs = self._children(node, host_match)
                queue += [pair for pair in pairs if self._content(pair[1]).titles]

    def main_text(self, html: str) -> str:
        """Return the article's text blocks in document order, one per line."""
        path = [(build_wrapper(parse(html)), self.wrapper)]
        while child_pair := self._narrower(*path[-1]):
            path.append(child_pair)
        stats = self._content(path[-1][1])
        blocks = set(
            self._article_blocks(*path[-1], 2 * stats.varying_chars > stats.chars)
        )
        # Outside the article, it takes two or more pages to tell a headline from the site name.
        if not stats.titles and self.wrapper.pages >= _TEMPLATE_PAGES:
            blocks.update(self._titles(*path[0]))
        return "\n".join(
            block.text for block in sorted(blocks, key=attrgetter("number"))
        )


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and text length (`n_chars`).

    The text is the article with its headline, one block per line, excluding menus, headers,
    footers, sidebars, notices, ads, forms and comments. It is empty if there is no article or
    `html` is null. If two unmarked containers tie for the most prose, both are included.

    Wrappers are inferred from `pages_df` unless `wrappers_df` (from `infer_wrappers`) is provided.
    If a host has no wrapper, one is built from the page itself. Pages without a host in their `url`
    share a single wrapper.
    """
    wrappers_df = (
        materialize(infer_wrappers(pages_df), "wrappers")
        if wrappers_df is None
        else wrappers_df
    )
    with_host_df = pages_df.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    wrappers_df = wrappers_df.select("host", "wrapper")
    joined_df = lookup_join(
        with_host_df,
        wrappers_df,
        ["host"],
        "left",
        spread_by=["page_id"],
        salts=MANY_SALTS,
    )

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_extractor = lru_cache(128)(
            lambda serialized: _Extractor(_deserialize_wrapper(serialized))
        )
        for page_ids, urls, serialized, htmls in small_batches(batches):
            texts = [
                get_extractor(
                    wrapper or _serialize_wrapper(build_wrapper(parse(html)))
                ).main_text(html)
                for wrapper, html in zip(serialized.to_pylist(), htmls.to_pylist())
            ]
            yield [page_ids, urls, texts, [len(text) for text in texts]]

    input_df = with_text_last(joined_df, ["page_id", "url", "wrapper"], "html")
    return map_batches(
        input_df,
        extract_partition,
        "page_id long, url string, text string, n_chars long",
    )
