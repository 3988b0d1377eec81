"""Text expressions with byte-oriented semantics: ASCII-only case folding and LF line endings."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName, as_column

# Up to this many literals, separate substring searches are faster than a single regex.
_SMALL_LITERAL_SET_SIZE = 16

# Dot-separated numbers. Possessive quantifiers prevent a regex stack overflow on very long input.
VERSION_NUMBER = r"[0-9]++(?:\.[0-9]++)*+"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only; `lower` would also convert the Kelvin sign to `k`."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def trim_blanks(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def lines(text: ColumnOrName) -> Column:
    """Split text into lines, stripping one trailing CR from each, and append an empty string."""
    terminated = F.concat(text, F.lit("\n"))
    return F.split(F.replace(terminated, F.lit("\r\n"), F.lit("\n")), "\n")


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace line breaks with spaces to prevent line injection in reports."""
    return F.regexp_replace(text, r"[\r\n]", " ")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern occurs in the text. Null text returns false."""
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


def contains_any_ignore_case(text: ColumnOrName, *words: str) -> Column:
    """Check whether the text contains any of the words, ignoring ASCII case."""
    # Factoring out the common prefix is several times faster than trying each word at each offset.
    prefix = commonprefix(words)
    suffixes = "|".join(re.escape(word.removeprefix(prefix)) for word in words)
    return matches(text, f"(?i){re.escape(prefix)}(?:{suffixes})")


def build_trie_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals, or never matches if there are none.

    Common prefixes are factored out, so thousands of literals cost little more than a few.
    """
    literals = sorted(literals)
    prefix = commonprefix(literals)
    if not literals or literals[0] == prefix:
        return re.escape(prefix) if literals else "(?!)"
    branches = groupby(
        (literal[len(prefix) :] for literal in literals), lambda suffix: suffix[0]
    )
    return f"{re.escape(prefix)}(?:{'|'.join(build_trie_pattern(group) for _, group in branches)})"


def contains_any(text: ColumnOrName, literals: Sequence[str]) -> Column:
    """Check whether the text contains any literal (case-sensitive). Null text returns null."""
    if 0 < len(literals) <= _SMALL_LITERAL_SET_SIZE:
        return any_of([F.contains(text, F.lit(literal)) for literal in literals])
    return F.rlike(text, F.lit(build_trie_pattern(literals)))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions into a balanced OR tree, or return false if there are none."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. No match returns null, unlike an empty match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def null_if_empty(array_col: Column) -> Column:
    """Return the array, or null if it is empty. Unlike `nullif`, this evaluates it only once."""
    return F.get(F.filter(F.array(array_col), lambda arr: F.size(arr) > 0), 0)


def failed_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the space-separated names of the conditions that evaluate to false, in order."""
    return F.concat_ws(
        " ", *[F.when(~condition, name) for name, condition in conditions.items()]
    )


def digest(*values: ColumnOrName) -> Column:
    """Return a hex SHA-256 digest that identifies a tuple of values."""
    return F.sha2(
        F.to_json(F.array(*[as_column(value).cast("string") for value in values])), 256
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Hash text to a 32-byte key for shuffles. Uses SHA-256 because file contents are untrusted."""
    return F.unhex(F.sha2(text, 256))


def version_at_least(version: ColumnOrName, minimum: str) -> Column:
    """Check `version >= minimum`, comparing components numerically. Missing ones count as 0."""
    min_parts = [float(part) for part in minimum.split(".")]
    while len(min_parts) > 1 and min_parts[-1] == 0:
        min_parts.pop()
    return F.split(version, r"\.").cast("array<double>") >= F.lit(min_parts)


def translate_terms(term: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up a term in a small literal map, returning null if the key is missing."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, term)


def tokens(text: ColumnOrName) -> Column:
    """Extract tokens made of ASCII letters, digits and underscores, in order."""
    return F.regexp_extract_all(text, F.lit("[A-Za-z0-9_]+"), 0)


def shingles(words: Column, width: int) -> Column:
    """Return distinct 64-bit hashes of all `width`-word shingles, or null with too few words."""

    def hash_shingles(arr: Column) -> Column:
        n_shingles = F.array_size(arr) - width + 1
        hashes = F.transform(
            F.sequence(F.lit(0), n_shingles - 1),
            lambda start: F.xxhash64(
                *[F.get(arr, start + offset) for offset in range(width)]
            ),
        )
        return F.when(n_shingles > 0, F.array_distinct(hashes))

    # Bind `words` to a lambda variable so it is evaluated once instead of once per shingle.
    return F.get(F.transform(F.array(words), hash_shingles), 0)
