"""Subword lattices for summing over all segmentations of a word with dynamic programming."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from sentencepiece import SentencePieceProcessor

from fleetwarden.llm.words import counts_to_offsets, concat_ranges, to_raw_bytes

_SPACE = ord(" ")
# Bytes per block, small enough that a block's probability cannot underflow.
_BLOCK_SIZE = 16
_MAX_CHUNK_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary stored as a byte trie. Word-initial pieces start with a space.

    `steps[i]` is the transition into node `i + 1`, encoded as `parent * 256 + byte`. `piece_at[i]`
    is the ID of the piece ending at that node, or -1 if the node is only a prefix.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: list[str]) -> "Pieces":
        """Build a vocabulary, prepending all 256 single bytes so any word can be segmented."""
        tokens = [bytes([byte]) for byte in range(256)] + [
            piece.encode() for piece in pieces
        ]
        piece_ids = {token: i for i, token in enumerate(dict.fromkeys(tokens))}
        nodes = {b"": 0}
        for token in piece_ids:
            for end in range(1, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        prefixes = list(nodes)[1:]
        steps = np.array([nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes])
        return cls(
            steps,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes]),
            len(piece_ids),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Pieces":
        """Load a SentencePiece vocabulary, keeping the pieces that can occur in lowercase words."""
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i).replace("▁", " ")
            for i in range(model.get_piece_size())
        ]
        word_pattern = regex.compile(r" ?[\p{L}\p{M}]+")
        return cls.of(
            [p for p in pieces if word_pattern.fullmatch(p) and p == p.lower()]
        )

    @cached_property
    def index(self) -> pd.Index:
        """Hash index for looking up trie transitions."""
        return pd.Index(self.steps)


def _block_transition_matrices(probs: np.ndarray) -> np.ndarray:
    """Return, per block and model, the matrix that advances forward probabilities across the block.

    `probs` holds, per position and model, the probability of the edge from each preceding position.
    """
    n_positions, max_len, n_models = probs.shape
    steps = (
        probs.reshape(-1, min(_BLOCK_SIZE, n_positions), max_len, n_models)
        .transpose(1, 2, 0, 3)
        .copy()
    )
    alpha = np.zeros((max_len + len(steps), *steps.shape[1:]))
    alpha[:max_len] = np.eye(max_len)[:, :, None, None]
    for pos, step in enumerate(steps):
        alpha[max_len + pos] = np.einsum(
            "l...,lk...->k...", step, alpha[pos : max_len + pos]
        )
    return alpha[-max_len:].transpose(2, 3, 0, 1).copy()


def _scaled_matrix_product(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose each model's matrices in order, returning the rescaled product and its log scale."""
    log_scale = np.zeros(matrices.shape[1])
    while True:
        scale = matrices.max(axis=(2, 3))
        matrices = matrices / scale[..., None, None]
        log_scale = log_scale + np.log(scale).sum(0)
        if len(matrices) == 1:
            return matrices[0], log_scale
        n_paired = len(matrices) // 2 * 2
        matrices = np.concatenate(
            [matrices[1::2] @ matrices[:n_paired:2], matrices[n_paired:]]
        )


class Lattice:
    """A segmentation lattice of all piece matches in a batch of words, each prefixed with a space.

    The words are concatenated into one array. A *position* (or cut) is the boundary after a byte
    and has that byte's index. A padding slot before each word serves as its start position. An
    *edge* is a piece between two positions.
    """

    def __init__(self, words: pa.Array, pieces: Pieces):
        data, offsets = to_raw_bytes(words)
        lengths = np.diff(offsets) + 1
        data = np.insert(data, np.repeat(offsets[:-1], 2), _SPACE)
        depth = concat_ranges(0, lengths + 1)
        self.word_at = np.repeat(np.arange(len(words)), lengths + 1)
        self.last_cuts = counts_to_offsets(lengths + 1)[1:] - 1
        has_next = depth < lengths[self.word_at]

        start = np.argsort(depth, kind="stable")
        end, node, edges = start, np.zeros_like(start), []
        while len(start):
            active = np.flatnonzero(has_next[end])
            step = pieces.index.get_indexer(node[active] * 256 + data[end[active] + 1])
            active, step = active[step >= 0], step[step >= 0]
            start = start[active]
            end = end[active] + 1
            node = step + 1
            piece = pieces.piece_at[step]
            edges.append(np.stack([start, end, piece]).compress(piece >= 0, axis=1))

        # Edges ending at the same offset within their words are independent and form one layer.
        edges = np.concatenate(edges, axis=1)
        order = np.argsort(depth[edges[1]] * len(data) + edges[1], kind="stable")
        self.start, self.end, self.piece = edges.take(order, axis=1)
        self._layer_starts = counts_to_offsets(np.bincount(depth[self.end])[1:])

    @cached_property
    def _layers(self) -> list[slice]:
        return [
            slice(start, stop) for start, stop in pairwise(self._layer_starts.tolist())
        ]

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Compute the log probability of each word prefix, summed over all its segmentations.

        `log_p` has shape (edges, models) and the result has shape (positions, models).
        """
        log_alpha = np.zeros((len(self.word_at), log_p.shape[1]))
        is_group_start = np.diff(self.end, prepend=-1) != 0
        for layer in self._layers:
            end = self.end[layer]
            offsets = np.flatnonzero(is_group_start[layer])
            # Rescale by the previous position to stay numerically stable at any word length.
            log_scale = log_alpha.take(end - 1, axis=0)
            terms = np.exp(
                log_alpha.take(self.start[layer], axis=0) + log_p[layer] - log_scale
            )
            log_alpha[end[offsets]] = log_scale[offsets] + np.log(
                np.add.reduceat(terms, offsets)
            )
        return log_alpha

    def long_word_total(self, log_p: np.ndarray) -> np.ndarray:
        """Compute the final `forward` value for a single word without iterating byte by byte.

        `log_p` has one row per piece. The forward probabilities at the last few positions form a
        state vector, which is multiplied by one transition matrix per block of bytes. Computing
        these matrices is vectorized across blocks.
        """
        max_len = (self.end - self.start).max()
        n_models = log_p.shape[1]
        n_positions = self.last_cuts[0]
        chunk_size = _BLOCK_SIZE * max(
            _MAX_CHUNK_ELEMENTS // (_BLOCK_SIZE * max_len**2 * n_models), 1
        )
        state = np.tile(np.eye(max_len)[:, -1:], (n_models, 1, 1))
        log_likelihood = np.zeros(n_models)
        for lo, hi in pairwise(
            sorted(
                {
                    0,
                    *range(n_positions % _BLOCK_SIZE, n_positions, chunk_size),
                    n_positions,
                }
            )
        ):
            edges = slice(*np.searchsorted(self.end, [lo, hi], "right"))
            probs = np.zeros((hi - lo, max_len, n_models))
            end = self.end[edges]
            probs[end - lo - 1, max_len - end + self.start[edges]] = np.exp(
                log_p[self.piece[edges]]
            )
            matrix, log_scale = _scaled_matrix_product(
                _block_transition_matrices(probs)
            )
            state = matrix @ state
            log_likelihood += log_scale + np.log(state[:, -1, 0])
            state = state / state[:, -1:]
        return log_likelihood

    def edge_shares(self, log_p: np.ndarray, log_alpha: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge under a single model."""
        posteriors = np.exp(log_alpha[self.start] + log_p - log_alpha[self.end])
        position_posteriors = np.zeros(len(log_alpha))
        position_posteriors[self.last_cuts] = 1
        for layer in reversed(self._layers):
            posteriors[layer] *= position_posteriors[self.end[layer]]
            np.add.at(position_posteriors, self.start[layer], posteriors[layer])
        return posteriors
