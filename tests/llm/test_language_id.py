"""Test the lattice against brute-force segmentation, and language ID on held-out texts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetwarden.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from fleetwarden.llm.lattice import Lattice, Pieces
from fleetwarden.llm.queries import document_languages
from fleetwarden.llm.tables import PIECE_VOCABULARY, read_table, tokenizer_path
from tests.llm.support import SYLLABLES, make_documents, prose, table
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
VOCABULARY = [" a", "ab", "aba", "ba", " abab", "bb", "é"]
TOKEN_IDS = {bytes([n]): n for n in range(256)} | {
    piece.encode(): n for n, piece in enumerate(VOCABULARY, 256)
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in TOKEN_IDS:
            yield from (
                [TOKEN_IDS[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:])
            )


def test_forward_backward_sums_over_all_segmentations():
    words = ["a", "ababab", "bbabba", "xéab", "字"]
    pieces = Pieces.of(VOCABULARY)
    p = np.random.default_rng(1).dirichlet(np.ones(pieces.size), 2).T
    lattice = Lattice(pa.array(words), pieces)
    expected_counts = Counter()
    log_p = np.log(p)[lattice.piece]
    log_alpha = lattice.forward(log_p)
    for word, actual in zip(words, log_alpha[lattice.last_cuts]):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        probs = np.array([p[seg].prod(axis=0) for seg in segmentations])
        assert actual == pytest.approx(np.log(probs.sum(axis=0)))
        for seg, posterior in zip(segmentations, probs[:, 0] / probs[:, 0].sum()):
            expected_counts.update(
                {piece: posterior * n for piece, n in Counter(seg).items()}
            )
    counts = np.bincount(
        lattice.piece, lattice.edge_shares(log_p[:, 0], log_alpha[:, 0]), pieces.size
    )
    assert counts == pytest.approx(
        [expected_counts[piece] for piece in range(pieces.size)]
    )


def test_tie_resolves_to_first_language():
    pieces = Pieces.of(VOCABULARY)
    model = LanguageModel(pieces, ("aa", "bb"), np.full((pieces.size, 2), -6.0))
    predicted = model.predict(pa.array(["ab" * 5000]))
    assert [column.to_pylist() for column in predicted] == [["aa"], [0.5]]


def test_predictions_match_brute_force_likelihood_and_mixture_weight():
    pieces, rng = Pieces.of(VOCABULARY), Random(2)
    p = np.random.default_rng(2).dirichlet(np.full(pieces.size, 9), 2).T
    texts = [["".join(rng.choices("abé", k=5)) for _ in range(30)] for _ in range(20)]
    model = LanguageModel(pieces, ("aa", "bb"), np.log(p))
    grid = np.linspace(0, 1, 2001)
    predicted = model.predict(pa.array(map(" ".join, texts)))
    for words, lang, score in zip(texts, *(column.to_pylist() for column in predicted)):
        segmentations = [enumerate_segmentations(f" {word}".encode()) for word in words]
        probs = np.array(
            [
                sum(p[seg].prod(axis=0) for seg in word_segs)
                for word_segs in segmentations
            ]
        )
        best = np.log(probs).sum(axis=0).argmax()
        mixture_probs = np.outer(probs[:, best], grid) + np.outer(
            probs[:, 1 - best], 1 - grid
        )
        assert lang == model.languages[best]
        assert score == pytest.approx(
            grid[np.log(mixture_probs).sum(axis=0).argmax()], abs=0.005
        )


@pytest.mark.parametrize(
    "word", ["".join(Random(3).choices("abé", k=9000)), "ab" * 4000], ids=len
)
def test_blockwise_likelihood_of_long_word_matches_full_lattice(word):
    pieces = Pieces.of(VOCABULARY)
    log_p = np.log(np.random.default_rng(3).dirichlet(np.full(pieces.size, 0.3), 2).T)
    lattice = Lattice(pa.array([word]), pieces)
    actual = LanguageModel(pieces, ("aa", "bb"), log_p).log_likelihoods(
        pa.array([word, "a"])
    )
    assert actual[:, 0] == pytest.approx(
        lattice.forward(log_p[lattice.piece])[-1], rel=1e-10
    )


def test_fit_handles_noisy_high_cardinality_labels(spark):
    labelled = [(n, "xy", f"junk{n}") for n in range(1001)] + [
        (-1, "abab bb " * 50, "aa")
    ]
    model = fit_language_model(
        table(spark, LABELLED_SCHEMA, labelled), Pieces.of(VOCABULARY)
    )
    predicted = identify_languages(make_documents(spark, [(1, "bb abab")]), model)
    assert len(model.languages) == 1002 and collect_sorted_rows(
        predicted, "lang_pred"
    ) == [("aa",)]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))


@pytest.mark.usefixtures("like_a_cluster")
def test_classifies_full_text_across_scripts_and_handles_edge_cases(spark, pieces):
    rng = Random(1)
    labelled = [
        (n, prose(rng, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "en"] * 20)
    ]
    labelled += [
        (None, "and", "en"),
        (90, None, "xx"),
        (91, "words", None),
        *labelled[:3],
    ]
    model = fit_language_model(
        table(spark, LABELLED_SCHEMA, labelled), pieces, docs_per_language=15
    )
    assert model.languages == ("de", "en", "ru")

    cases = [(prose(rng, 8, lang).upper(), lang) for lang in [*SYLLABLES] * 20]
    cases += [(f"{prose(rng, 20_000)} {prose(rng, 80_000, 'de')}", "de")]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15!", "😀 — ²")]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    null_id_row, duplicate_row, *predicted = collect_sorted_rows(
        identify_languages(make_documents(spark, [*rows, rows[0], (None, "")]), model)
    )
    assert [lang for _, lang, _ in predicted] == [lang for _, lang in cases]
    scores = [score for *_, score in predicted]
    assert all(0.9 < score <= 1 for score in scores[:60])
    assert scores[60:] == [pytest.approx(0.8, abs=0.01), 0, 0, 0, 0, 0]
    assert (null_id_row, duplicate_row) == ((None, "und", 0), predicted[0])


def test_empty_training_set_predicts_undetermined(spark, pieces):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, []), pieces)
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    predicted = collect_sorted_rows(document_languages(spark, sample_dir))
    is_correct = [
        true_langs[doc_id] == lang
        for doc_id, held_out, lang, _ in predicted
        if held_out
    ]
    assert len(predicted) == len(true_langs) and len(is_correct) > len(true_langs) / 5
    assert np.mean(is_correct) >= 0.97
