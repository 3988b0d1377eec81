"""Wrapper induction: learn union-free regular expressions that describe the pages of a host.

Follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001). The first page is the initial wrapper, and
each subsequent page is aligned with it. A text mismatch turns a constant into a slot, and a tag
mismatch makes a node optional or repeated. Alignment produces another wrapper, so wrappers learned
from different pages of a host can be merged in the same way.

All algorithms are iterative, so nesting depth is not bound by the recursion limit.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, groupby, pairwise
from operator import attrgetter

from fleetwarden.llm.markup import Block, Element

TEXT = "#text"

# Classless siblings with these tags may be distinct layout regions rather than list items. They are
# matched by position, unless their count exceeds _MAX_POSITIONS or varies between pages.
_LAYOUT_LABELS = frozenset("center div table td tr".split())
_MAX_POSITIONS = 6
# A name seen on fewer than one in this many of its parent's pages is page-specific, not part of the
# template. Siblings with such names are aligned by their tags, under the wildcard name `*`.
_RARE_NAME_THRESHOLD = 128


@dataclass(slots=True, weakref_slot=True, eq=False)
class Wrapper:
    """An element or text node, with statistics from the pages that contain it.

    Adjacent `repeated` siblings form one repeated group. If a text node always held the same text,
    `constant` is the checksum of that text.
    """

    label: str
    children: list["Wrapper"]
    repeated: bool = False
    optional: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    # The text blocks at this node. Only applies to single-page wrappers.
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator["Wrapper"]:
        """Yield this node and all of its descendants, parents before children."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def shape(self) -> str:
        """Return a signature of the tree structure, excluding content and statistics."""
        return " ".join(
            f"{node.label}{'+' * node.repeated}{'?' * node.optional}/{len(node.children)}"
            for node in self.walk()
        )

    def expression(self) -> str:
        """Render the wrapper in regular expression notation, with `(...)?` and `(...)+`."""
        exprs = {}
        for node in reversed([*self.walk()]):
            parts = []
            for repeated, (*group,) in groupby(node.children, attrgetter("repeated")):
                is_unordered = repeated and len(group) > 1
                formats = (
                    "({})?" if is_unordered or child.optional else "{}"
                    for child in group
                )
                body = "".join(
                    fmt.format(exprs.pop(child)) for fmt, child in zip(formats, group)
                )
                parts.append(f"({body})+" if repeated else body)
            token = "#slot" if node.constant is None else "#constant"
            exprs[node] = (
                token if node.label == TEXT else f"<{node.label}>{''.join(parts)}</>"
            )
        return exprs[self]

    def dumps(self) -> str:
        """Serialize the wrapper to JSON as a flat list of nodes, each with its child count."""
        attrs = attrgetter(*"repeated optional pages chars link_chars constant".split())
        return json.dumps(
            [(node.label, len(node.children), *attrs(node)) for node in self.walk()]
        )


def loads(serialized: str) -> Wrapper:
    """Deserialize a wrapper from the output of `dumps`."""
    stack = []
    for label, n_children, *attrs in reversed(json.loads(serialized)):
        start = len(stack) - n_children
        stack[start:] = [Wrapper(label, stack[start:], *attrs)]
    return stack[0]


def build_wrapper(page: Element) -> Wrapper:
    """Build a single-page wrapper, merging siblings with the same label into repeated groups."""
    queue = [(page, Wrapper(page.label, []))]
    for element, parent in queue:
        for child in element.children:
            if isinstance(child, Block):
                _, text, link_chars = child
                stats = len(text), link_chars, zlib.crc32(text.encode(errors="replace"))
                parent.children.append(
                    Wrapper(TEXT, [], False, False, 1, *stats, [child])
                )
            else:
                parent.children.append(Wrapper(child.label, []))
                queue.append((child, parent.children[-1]))
    for _, parent in reversed(queue):
        if len(parent.children) > 1:
            for label, siblings in _group_by_label(parent).items():
                if len(siblings) > (_MAX_POSITIONS if label in _LAYOUT_LABELS else 1):
                    _merge_siblings(parent, siblings)
    return queue[0][1]


def _group_by_label(wrapper: Wrapper) -> dict[str, list[Wrapper]]:
    groups = defaultdict(list)
    for child in wrapper.children:
        groups[child.label].append(child)
    return groups


def _mark_repeated_between(parent: Wrapper, child_a: Wrapper, child_b: Wrapper) -> None:
    first, last = sorted(map(parent.children.index, (child_a, child_b)))
    for child in parent.children[first : last + 1]:
        child.repeated = True


def _merge_siblings(parent: Wrapper, siblings: list[Wrapper]) -> None:
    """Merge the siblings into the first one, and mark the range they span as a repeated group."""
    _mark_repeated_between(parent, siblings[0], siblings[-1])
    for sibling in siblings[1:]:
        generalize(siblings[0], sibling, same_pages=True)
    merged = set(siblings[1:])
    parent.children = [child for child in parent.children if child not in merged]


def _child_labels(wrapper: Wrapper) -> set[str]:
    return {child.label for child in wrapper.children}


def _tag_only_label(node: Wrapper) -> str:
    """Return a wildcard label built from the tags of a node and its children, ignoring names."""
    tag, _, name = node.label.partition(".")
    child_tags = {child.label.partition(".")[0] for child in node.children}
    return (
        node.label
        if name.startswith("* ")
        else f"{tag}.* {' '.join(sorted(child_tags))}"
    )


def _merge_rare_names(parent: Wrapper) -> None:
    """Merge children with rare names by tag, so page-specific names do not bloat the wrapper."""
    wildcard_nodes, children = {}, []
    for child in parent.children:
        is_rare = (
            "." in child.label and child.pages * _RARE_NAME_THRESHOLD < parent.pages
        )
        if is_rare or ".* " in child.label:
            child.label = _tag_only_label(child)
            if (existing := wildcard_nodes.setdefault(child.label, child)) is not child:
                generalize(existing, child)
                existing.repeated |= child.repeated or existing.pages > parent.pages
                continue
        children.append(child)
    parent.children = children


def _collect_features(wrapper: Wrapper) -> set:
    return {
        feature for node in wrapper.walk() for feature in (node.label, node.constant)
    } - {None}


def _pair_in_order(
    shorter: list[Wrapper], longer: list[Wrapper]
) -> list[tuple[Wrapper, Wrapper]]:
    """Pair `shorter` with the subsequence of `longer` that maximizes total Jaccard similarity."""
    if len(shorter) == len(longer):
        return list(zip(shorter, longer))
    features = {node: _collect_features(node) for node in shorter + longer}

    def total_similarity(candidate: tuple[Wrapper, ...]) -> float:
        pairs = [
            (features[left], features[right]) for left, right in zip(shorter, candidate)
        ]
        return sum(len(left & right) / len(left | right) for left, right in pairs)

    return list(
        zip(shorter, max(combinations(longer, len(shorter)), key=total_similarity))
    )


def align(
    wrapper: Wrapper, sample: Wrapper, by_tags: bool = False
) -> dict[Wrapper, Wrapper]:
    """Map the sample's children to the matching children of the wrapper, omitting unmatched ones.

    With `by_tags`, a name missing from the wrapper falls back to the wildcard node for rare names.
    """
    if _has_same_children(wrapper, sample):
        return dict(zip(sample.children, wrapper.children))
    targets_by_label = _group_by_label(wrapper)
    matches = {}
    for label, sources in _group_by_label(sample).items():
        targets = targets_by_label[label]
        if not targets and by_tags:
            targets = [
                n
                for n in targets_by_label[_tag_only_label(sources[0])]
                if not n.repeated
            ]
        if len(targets) == 1 and targets[0].repeated:
            matches.update(dict.fromkeys(sources, targets[0]))
        elif len(sources) <= len(targets):
            matches.update(_pair_in_order(sources, targets))
        elif targets:
            matches.update(
                (source, target) for target, source in _pair_in_order(targets, sources)
            )
    return matches


def _has_same_children(wrapper: Wrapper, sample: Wrapper) -> bool:
    signature = attrgetter("label", "repeated")
    return list(map(signature, wrapper.children)) == list(
        map(signature, sample.children)
    )


def _resolve_mismatches(wrapper: Wrapper, sample: Wrapper) -> dict[Wrapper, Wrapper]:
    """Restructure the wrapper's children to cover the sample's, and return the matched pairs."""
    targets_by_label = _group_by_label(wrapper)
    for label, sources in _group_by_label(sample).items():
        # Treat similar nodes as a list when their count differs between wrapper and sample.
        targets = targets_by_label[label]
        if targets and len(targets) != len(sources):
            is_list = len(sources) == 1 and sources[0].repeated
            if is_list or all(
                _child_labels(n) == _child_labels(targets[0]) for n in targets + sources
            ):
                _merge_siblings(wrapper, targets)
                targets = targets[:1]
            if len(targets) == 1 < len(sources) and targets[0].repeated:
                _merge_siblings(sample, sources)

    matches, aligned = align(wrapper, sample), []
    for unmatched in {*wrapper.children, *sample.children} - {
        *matches,
        *matches.values(),
    }:
        unmatched.optional = True
    for child in sample.children:
        if child not in matches:
            insert_at = wrapper.children.index(aligned[-1][1]) + 1 if aligned else 0
            neighbours = wrapper.children[max(insert_at - 1, 0) : insert_at + 1]
            child.repeated |= sum(node.repeated for node in neighbours) == 2
            wrapper.children.insert(insert_at, child)
        aligned.append((child, matches.get(child, child)))
        aligned[-1][1].repeated |= child.repeated
    positions = {node: i for i, node in enumerate(wrapper.children)}
    for (source, target), (next_source, next_target) in pairwise(aligned):
        # A union-free expression can only represent reordered nodes within a repeated group.
        if (
            positions[next_target] <= positions[target]
            or source.repeated
            and next_source.repeated
        ):
            _mark_repeated_between(wrapper, target, next_target)
    return matches


def generalize(wrapper: Wrapper, sample: Wrapper, same_pages: bool = False) -> None:
    """Generalize the wrapper in place to also match the sample, which must not be reused."""
    queue, restructured = [(sample, wrapper)], []
    for source, target in queue:
        target.pages = (
            max(target.pages, source.pages)
            if same_pages
            else target.pages + source.pages
        )
        target.optional |= source.optional
        if target.label == TEXT:
            target.chars += source.chars
            target.link_chars += source.link_chars
            target.constant = (
                target.constant if target.constant == source.constant else None
            )
            target.blocks += source.blocks if same_pages else []
        elif _has_same_children(target, source):
            queue += zip(source.children, target.children)
        else:
            queue += _resolve_mismatches(target, source).items()
            restructured.append(target)
    for parent in reversed(restructured):
        _merge_rare_names(parent)
