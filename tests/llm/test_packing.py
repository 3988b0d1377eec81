"""Test token IDs against the reference tokenizer, and packing against naive best fit."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetwarden.llm import token_ids
from fleetwarden.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    pack_pieces,
)
from fleetwarden.llm.queries import packed_pieces
from fleetwarden.llm.tables import (
    TRAINING_TOKENIZER,
    WORD_VOCABULARY,
    read_table,
    tokenizer_path,
)
from fleetwarden.llm.token_ids import Encoder
from fleetwarden.llm.words import TokenizedBatch
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000.,!'<|-7²é字😀\u0301",
    *["  ", "\n\n", "the", " word", "It", "'s", "'ll", "...", "<|endoftext|>"],
]


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, WORD_VOCABULARY])
def encoder_and_tokenizer(request):
    path = tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_splitting_on_word_boundaries_preserves_token_ids(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_word_caching_and_eviction_preserve_token_ids(
    monkeypatch, ids_of, hashes_collide
):
    monkeypatch.setattr(token_ids, "_CACHED_PARTS", 300)
    if hashes_collide:
        monkeypatch.setattr(
            TokenizedBatch, "hashes", lambda batch: batch.lengths.astype(np.uint64)
        )
    rng = Random(4)
    encoder = Encoder(tokenizer_path(TRAINING_TOKENIZER))
    for text in [prose(rng, n_words) for n_words in (0, 1, 200, 200, 0, 900, 50)] * 2:
        assert [*encoder.encode(pa.array([text]))[0], 2] == ids_of(text)


@pytest.mark.parametrize("rule", ["residual", "dot"])
@pytest.mark.parametrize("weights", [(1, 0, 0), (1, 0.5, 2)])
def test_best_fit_matches_naive_implementation(rule, weights):
    rng = Random(1)
    capacity = SequenceCapacity(
        64, pieces=4, attention=2048, weights=weights, rule=rule
    )
    lengths = sorted(
        (rng.choice([rng.randint(1, 45), 2, 3]) for _ in range(400)), reverse=True
    )
    residuals, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        feasible = [
            n for n, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        best = min(
            feasible,
            key=lambda n: capacity.misfit(residuals[n][None], demand),
            default=len(residuals),
        )
        residuals += [] if feasible else [capacity.limits]
        expected.append((best, 64 - residuals[best][0]))
        residuals[best] = residuals[best] - demand
    assert list(zip(*best_fit_decreasing(np.array(lengths), capacity))) == expected
    assert np.min(residuals, axis=0).tolist()[:2] == [0, 0] and np.min(residuals) >= 0


def test_weights_determine_sequence_assignment():
    # The last piece fits in either sequence: [7], which has the higher attention cost, or [4, 4].
    lengths = np.array([7, 4, 4, 1])
    assert best_fit_decreasing(lengths, SequenceCapacity(10, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert best_fit_decreasing(lengths, SequenceCapacity(10, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]
    with pytest.raises(ValueError, match="fits no sequence"):
        best_fit_decreasing(lengths, SequenceCapacity(10, attention=48))


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng, capacity = Random(2), SequenceCapacity(32)
    texts = [prose(rng, rng.randrange(40)) for _ in range(150)]
    texts += [prose(rng, 5000), " a" * 31, " a" * 32, " a" * 63, *EDGE_CASE_TEXTS]
    encoder = Encoder(tokenizer_path(TRAINING_TOKENIZER))
    pieces = tokenize_and_chunk(
        make_documents(spark, enumerate(texts)), encoder, 2, capacity
    )
    packed = pack_pieces(pieces, capacity, group_pieces=200)

    pieces_by_doc = defaultdict(dict)
    for _, data, placements in collect_sorted_rows(assemble_sequences(packed)):
        ids = np.frombuffer(data, "<u4").tolist()
        assert sum(placement["length"] for placement in placements) == len(ids) <= 32
        for offset, length, doc_id, piece in (
            placement.values() for placement in placements
        ):
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    for doc_id, text in enumerate(texts):
        chunks = [
            pieces_by_doc[doc_id][piece] for piece in range(len(pieces_by_doc[doc_id]))
        ]
        assert sum(chunks, []) == ids_of(text)
        assert chunks[0] and all(len(chunk) == 32 for chunk in chunks[1:])
    assert collect_sorted_rows(
        pack_pieces(pieces.repartition(5), capacity, 200)
    ) == collect_sorted_rows(packed)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    encoder = Encoder(tokenizer_path(TRAINING_TOKENIZER))
    pieces = tokenize_and_chunk(
        make_documents(spark, [(None, "a"), (1, "a"), (1, "a")]), encoder, 2
    )
    assert collect_sorted_rows(pack_pieces(pieces), "offset", "doc_id") == [
        (0, 1),
        (2, 1),
        (4, None),
    ]
    assert (
        pack_pieces(tokenize_and_chunk(make_documents(spark, []), encoder, 2)).collect()
        == []
    )


def test_query_packs_efficiently_with_correct_checksums(spark, sample_dir, ids_of):
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs}
    pieces = collect_sorted_rows(packed_pieces(spark, sample_dir))
    for doc_id, _, start, length, checksum, _, offset in pieces:
        assert (
            checksum == zlib.crc32(ids[doc_id][start : start + length])
            and offset + length <= 1024
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece[3] for piece in pieces) == n_tokens
    assert len({piece[5] for piece in pieces}) < 1.01 * n_tokens / 1024
