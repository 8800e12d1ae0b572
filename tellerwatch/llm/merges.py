"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

A token sequence is the encoding of its word if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe 2023). The encoder proposes greedy longest matches, checks
all token boundaries in bulk, and falls back to iterative merging for words that fail the check.

Token ids here are ranks: the 256 bytes come first, followed by one token per merge, in order.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tellerwatch.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    get_row_indices,
    row_sums,
    to_binary,
)

NUM_BYTE_TOKENS = 256
_NO_MERGE_RANK = np.iinfo(np.int32).max

# Longer words almost always fail verification and would stall the vectorised loops.
_MAX_SPECULATION_LENGTH = 256


class MergeTable:
    """The BPE merges of a vocabulary, given as pairs of byte strings in rank order.

    Attributes:
        spellings: The bytes of each token.
    """

    def __init__(self, pairs: Sequence[tuple[bytes, bytes]]) -> None:
        ranks = {bytes([byte]): byte for byte in range(NUM_BYTE_TOKENS)}
        children = [(byte, byte) for byte in range(NUM_BYTE_TOKENS)]
        for left, right in pairs:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    "each merge must make a new token out of two older ones"
                )
            children.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        self.spellings = list(ranks)
        self._lefts, self._rights = np.array(children, np.int64).T.copy()
        self._made_of = {
            pair: rank
            for rank, pair in enumerate(children[NUM_BYTE_TOKENS:], NUM_BYTE_TOKENS)
        }
        self._pairs = pd.Index(
            (self._lefts * len(ranks) + self._rights)[NUM_BYTE_TOKENS:]
        )

        # A token that is not the encoding of its own bytes is unreachable in any encoding.
        encoded, offsets = from_binary(
            self.merge(pa.array(self.spellings, pa.binary())), np.int32
        )
        is_reachable = encoded[offsets[:-1]] == np.arange(len(ranks))
        nodes = {b"": 0}
        edges = []
        for token_bytes in np.array(self.spellings, object)[is_reachable]:
            for length in range(1, len(token_bytes) + 1):
                if token_bytes[:length] not in nodes:
                    edges.append(
                        nodes[token_bytes[: length - 1]] * NUM_BYTE_TOKENS
                        + token_bytes[length - 1]
                    )
                    nodes[token_bytes[:length]] = len(nodes)
        tokens = np.array([ranks.get(prefix, -1) for prefix in nodes], np.int32)
        self._trie_edges = pd.Index(edges)
        self._trie_tokens = np.where(is_reachable[tokens], tokens, -1)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each binary word as packed 32-bit token ids. Words must be non-empty."""
        is_long = np.diff(from_binary(words)[1]) > _MAX_SPECULATION_LENGTH
        short_rows = np.flatnonzero(~is_long)
        long_rows = np.flatnonzero(is_long)
        proposals = self.propose(words.take(short_rows))
        invalid_rows = short_rows[~self.verify(proposals)]
        long_encodings = pa.array(
            map(self.merge_long, words.take(long_rows).to_pylist()), pa.binary()
        )
        results = pa.concat_arrays(
            [proposals, long_encodings, self.merge(words.take(invalid_rows))]
        )
        result_indices = np.empty(len(words), np.int64)
        result_indices[np.concatenate((short_rows, long_rows))] = np.arange(len(words))
        result_indices[invalid_rows] = np.arange(len(words), len(results))
        return results.take(result_indices)

    def propose(self, words: pa.Array) -> pa.Array:
        """Tokenise each word by greedy longest-prefix matching."""
        data, offsets = from_binary(words)
        token_at = np.full(len(data), -1, np.int32)
        starts, stops = offsets[:-1], offsets[1:]
        while len(starts):
            match_ends = starts.copy()
            active = np.arange(len(starts))
            positions = starts
            nodes = np.zeros(len(starts), np.int64)
            while len(active):
                nodes = (
                    self._trie_edges.get_indexer(
                        nodes * NUM_BYTE_TOKENS + data[positions]
                    )
                    + 1
                )
                tokens = self._trie_tokens[nodes]
                positions = positions + 1
                matched = np.flatnonzero(tokens >= 0)
                token_at[starts[active[matched]]] = tokens[matched]
                match_ends[active[matched]] = positions[matched]
                remaining = np.flatnonzero((nodes > 0) & (positions < stops[active]))
                active = active[remaining]
                positions = positions[remaining]
                nodes = nodes[remaining]
            starts = match_ends[match_ends < stops]
            stops = stops[match_ends < stops]
        return _pack_tokens(token_at, offsets)

    def verify(self, proposals: pa.Array) -> np.ndarray:
        """Return whether each proposal is the correct BPE encoding of its word."""
        tokens, offsets = from_binary(proposals, np.int32)
        word_indices = get_row_indices(offsets)
        boundaries = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_valid = np.ones(len(proposals), bool)
        is_valid[
            word_indices[
                boundaries[~self.compatible(tokens[boundaries], tokens[boundaries + 1])]
            ]
        ] = False
        return is_valid

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check, for each token pair, that BPE would not merge across its boundary.

        Merges are undone from the highest rank down. At each step, the two tokens at the boundary
        must have no merge of lower rank than the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_ids), bool)
        active = np.arange(len(left_ids))
        rank_limit = np.full(len(left_ids), _NO_MERGE_RANK)
        while len(active):
            crosses_boundary = self._merged(left_ids, right_ids) < rank_limit
            is_compatible[active[crosses_boundary]] = False
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_ids, right_ids) >= NUM_BYTE_TOKENS)
            )
            active = active[remaining]
            left_ids = left_ids[remaining]
            right_ids = right_ids[remaining]
            split_left = left_ids > right_ids
            rank_limit = np.where(split_left, left_ids, right_ids + 1)
            left_ids = np.where(split_left, self._rights[left_ids], left_ids)
            right_ids = np.where(split_left, right_ids, self._lefts[right_ids])
        return is_compatible

    def merge(self, words: pa.Array) -> pa.Array:
        """Run exact BPE, merging all occurrences of each word's lowest-rank pair on every pass."""
        data, offsets = from_binary(words)
        token_at = data.astype(np.int32)
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        ranks = self._merged(token_at, np.roll(token_at, -1))
        while len(positions):
            active_offsets = lengths_to_offsets(lengths)
            ranks[active_offsets[1:] - 1] = _NO_MERGE_RANK
            min_ranks = np.minimum.reduceat(ranks, active_offsets[:-1])
            is_active = np.repeat(min_ranks < _NO_MERGE_RANK, lengths)
            matches = _drop_overlapping_matches(
                np.flatnonzero(is_active & (ranks == np.repeat(min_ranks, lengths)))
            )
            token_at[positions[matches]], token_at[positions[matches + 1]] = (
                ranks[matches],
                -1,
            )
            changed = np.zeros(len(positions), bool)
            changed[matches], is_active[matches + 1] = True, False

            lengths = row_sums(is_active, active_offsets)[min_ranks < _NO_MERGE_RANK]
            positions = positions[is_active]
            ranks = ranks[is_active]
            changed = changed[is_active]
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._merged(
                token_at[positions[stale]], token_at[positions[stale + 1]]
            )
        return _pack_tokens(token_at, offsets)

    def merge_long(self, word: bytes) -> bytes:
        """Encode a single word like `merge`, using a heap of candidate merges instead of passes."""
        tokens, size = list(word), len(word)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def get_merge_rank(pos: int) -> int:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == size:
                return _NO_MERGE_RANK
            return self._made_of.get(
                (tokens[pos], tokens[next_pos[pos]]), _NO_MERGE_RANK
            )

        heap = sorted((get_merge_rank(pos), pos) for pos in range(size))
        while heap[0][0] < _NO_MERGE_RANK:
            token, pos = heapq.heappop(heap)
            if token == get_merge_rank(pos):
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = token, -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for affected_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_merge_rank(affected_pos), affected_pos))
        return np.array([token for token in tokens if token >= 0], np.int32).tobytes()

    def _merged(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(
            left_ids.astype(np.int64) * len(self.spellings) + right_ids
        )
        return np.where(indices < 0, _NO_MERGE_RANK, indices + NUM_BYTE_TOKENS).astype(
            np.int32
        )


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. match in each run of consecutive positions, as in ``aaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
    )
    return matches[(matches - run_start) % 2 == 0]


def _pack_tokens(token_at: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each word's tokens, given the token starting at each byte (-1 if there is none)."""
    positions = np.flatnonzero(token_at >= 0)
    return to_binary(token_at[positions], positions.searchsorted(offsets))
