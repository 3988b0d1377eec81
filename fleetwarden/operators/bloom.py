"""A size-bounded Bloom filter for dropping wide rows at scan time, before a shuffle.

The filter has no false negatives, but its false positive rate grows as the keys exceed its
capacity. It must be followed by an exact join, which makes the result independent of filter size.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.sources.scratch import materialize
from fleetwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# 16 MiB, which gives a false positive rate of about 10% at 25 million keys.
MAX_WORDS = 1 << 21
# A hash's low bits select a 64-bit word; the six bits at each offset select a bit in that word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def _word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return key_hash.bitwiseAND(n_words - 1).cast("int"), reduce(Column.bitwiseOR, masks)


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> np.ndarray:
    """Build a Bloom filter from a 64-bit hash of each row. Scans `keys` twice."""
    n_words = min(1 << keys.count().bit_length(), MAX_WORDS)
    word_index, mask = _word_index_and_mask(key_hash, n_words)
    nonzero_words = (
        keys.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed 64-bit hashes that may be in the filter."""
    probed_words = words[hashes & (len(words) - 1)]
    matches = reduce(
        np.bitwise_and,
        (probed_words >> ((hashes >> offset) & 63) for offset in _HASH_BIT_OFFSETS),
    )
    return (matches & 1).astype(bool)


def bloom_predicate(keys: DataFrame, on: Sequence[str], seed: int = 0) -> Column:
    """Build a predicate matching all rows whose `on` columns are in `keys`, plus false positives.

    The columns must have the same types on both sides. Eagerly scans `keys` twice.
    """
    key_hash = F.xxhash64(F.lit(seed), *on)
    words = build_bloom_filter(keys, key_hash)
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    # A scalar subquery sends the filter to each executor once and keeps it out of the plan string.
    filter_subquery = keys.sparkSession.createDataFrame(filter_table).scalar()
    word_index, mask = _word_index_and_mask(key_hash, len(words))
    return F.bitwise_not(F.get(filter_subquery, word_index)).bitwiseAND(mask) == 0


def bloom_cascade_predicate(
    keys: DataFrame, excluded_keys: DataFrame, levels: int = 8
) -> Column | None:
    """Build a predicate matching all `keys` and no `excluded_keys`. The two must be disjoint.

    Each filter in the cascade stores the false positives of the previous level. Returns None if
    there are too many keys for `levels` maximum-size filters to eliminate all false positives.
    """
    if not levels:
        return None
    might_match = bloom_predicate(keys, keys.columns, seed=levels)
    false_positives = materialize(excluded_keys.filter(might_match), "mistaken")
    if false_positives.isEmpty():
        return might_match
    is_false_positive = bloom_cascade_predicate(false_positives, keys, levels - 1)
    return None if is_false_positive is None else might_match & ~is_false_positive
