"""Tests for vectorized operations on text batches against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwarden.llm.batches import chunk_ranges_by_size, map_texts
from fleetwarden.llm.words import ngram_hashes, tokenize_lowercase, split_words
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.text("aab é\n\t\0\u00a0", max_size=40), min_size=1, max_size=6)


def encode_as_ids(values):
    id_by_value = {}
    return [id_by_value.setdefault(value, len(id_by_value)) for value in values]


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5), st.booleans())
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n, include_short_texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected_tokens = [text.encode().split() for text in texts]
    assert words.spelled(np.arange(len(words.starts))).to_pylist() == sum(
        expected_tokens, []
    )
    expected_ngrams = [
        [
            tuple(tokens[i : i + n])
            for i in range(
                max(len(tokens) - n + 1, include_short_texts and bool(tokens))
            )
        ]
        for tokens in expected_tokens
    ]
    hashes, counts = ngram_hashes(words.hashes(), words.counts, n, include_short_texts)
    assert counts.tolist() == [len(ngrams) for ngrams in expected_ngrams]
    assert encode_as_ids(hashes.tolist()) == encode_as_ids(sum(expected_ngrams, []))


def test_long_word_hash_depends_on_every_byte():
    words = ["x" * n + "y" + "x" * (99 - n) for n in range(100)]
    assert len(set(split_words(pa.array(words)).hashes())) == 100


def test_tokenizer_lowercases_and_strips_punctuation_in_any_script():
    words = tokenize_lowercase(pa.array(["«Größe»—2x, ДА。no\u00a0end"]))
    tokens = words.spelled(np.arange(len(words.starts))).cast("large_string")
    assert tokens.to_pylist() == ["größe", "2x", "да", "no", "end"]


def test_chunks_approximate_size_limit_without_splitting_texts():
    assert list(chunk_ranges_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(chunk_ranges_by_size(np.array([], int), 10)) == []


def test_map_texts_preserves_passthrough_columns_and_sanitizes_text(spark):
    # Deliberately inject invalid UTF-8.
    invalid_utf8 = F.when(F.col("doc_id") == 2, F.lit(b"a\xff").cast("string"))
    docs = make_documents(spark, [(1, None), (2, None)]).withColumn(
        "text", invalid_utf8
    )
    result_df = map_texts(
        docs, lambda texts: [texts], "score string", ["doc_id", "a.b", "score"]
    )
    assert collect_sorted_rows(result_df) == [(1, "extra", ""), (2, "extra", "a\ufffd")]
