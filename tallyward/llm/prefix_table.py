"""Byte-pair encoding (BPE) using a table of each prefix's last token instead of iterative merging.

Two tokens are *compatible* if encoding their concatenation returns the same two tokens. A token sequence is the
encoding of its text if and only if all adjacent tokens are compatible (van Antwerpen and Neubeck, 2024). So of the
tokens ending at a position, found with an Aho-Corasick automaton, exactly one is compatible with the last token of the
preceding prefix. A forward pass stores that token for every prefix, and backtracking recovers the token ids.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pandas as pd

from tallyward.llm.arrays import RaggedArray, lengths_to_offsets

UNKNOWN = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Each vectorized step advances all words by one character. With fewer words left than this, scalar loops are faster.
_MIN_VECTORIZED_BATCH = 48


class _PairMap:
    """A mapping from integer pairs to integers with vectorized lookup."""

    def __init__(self, entries: Mapping[tuple[int, int], int], missing: int) -> None:
        self._index = pd.Index(
            [left << 32 | right for left, right in entries], np.int64
        )
        self._values = np.array([*entries.values(), missing])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[
            self._index.get_indexer(left.astype(np.int64) << 32 | right)
        ]


class _Automaton:
    """An Aho-Corasick automaton over code points. State 0 is the root."""

    def __init__(self, ids: Mapping[str, int]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves = {
            (states[prefix[:-1]], ord(prefix[-1])): states[prefix]
            for prefix in prefixes[1:]
        }
        self._move = _PairMap(self._moves, missing=0)
        self._fallback = np.array(
            [_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self.longest_match = np.array(
            [_longest_suffix(prefix, ids) for prefix in prefixes]
        )
        self.shorter_match = np.full(max(ids.values()) + 1, UNKNOWN)
        self.shorter_match[list(ids.values())] = [
            _longest_suffix(piece[1:], ids) for piece in ids
        ]

    def step_all(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        next_states = self._move(states, code_points)
        unmatched = np.flatnonzero((next_states == 0) & (states != 0))
        if len(unmatched):
            next_states[unmatched] = self.step_all(
                self._fallback[states[unmatched]], code_points[unmatched]
            )
        return next_states

    def step(self, state: int, code_point: int) -> int:
        while state and (state, code_point) not in self._moves:
            state = self._fallback.item(state)
        return self._moves.get((state, code_point), 0)


class PrefixTableEncoder:
    """A BPE encoder equivalent to repeatedly merging the highest-scoring adjacent pair, leftmost first on ties."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = {
            (ids[a], ids[b]): self._ranks[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self._merge_rank = _PairMap(merges, missing=_NO_MERGE_RANK)

        # Merge history of each token encoded in isolation: its first part, last part and next merge rank at every step.
        shape = max(ids.values()) + 1, max(map(len, ids))
        self._first_part, self._last_part, self._next_rank = (
            np.zeros(shape, np.int32) for _ in range(3)
        )
        self._pieces = {}
        for piece, token in ids.items():
            history = self._merge_history(piece)
            if history[-1][0] == [piece]:
                self._pieces[token] = piece
                self._first_part[token, : len(piece)] = [
                    ids[parts[0]] for parts, _ in history
                ]
                self._last_part[token, : len(piece)] = [
                    ids[parts[-1]] for parts, _ in history
                ]
                self._next_rank[token, : len(piece)] = [rank for _, rank in history]

        self._automaton = _Automaton(
            {piece: token for token, piece in self._pieces.items()}
        )
        self._lengths = np.ones(shape[0] + 1, np.int64)
        self._lengths[list(self._pieces)] = list(map(len, self._pieces.values()))
        self._is_compatible = lru_cache(1 << 17)(self._merges_back)

    def encode(self, code_points: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Encode non-empty words, returning a flat token array and the index of each token's last code point.

        Out-of-vocabulary characters are encoded as ``UNKNOWN``.
        """
        table = self._last_tokens(code_points, offsets)
        is_end = np.zeros(len(code_points), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            is_end[positions] = True
            positions = positions - self._lengths[table[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        for position, start in zip(positions.tolist(), starts.tolist()):
            while position >= start:
                is_end[position] = True
                position -= self._lengths.item(table.item(position))
        return table[is_end], np.flatnonzero(is_end)

    def _last_tokens(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the prefix table, which holds the last token in the encoding of every word prefix."""
        table = np.empty(len(code_points), np.int64)
        starts = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(offsets) - 1, np.int64)
        prefix_len = 0
        while len(starts) >= _MIN_VECTORIZED_BATCH:
            positions = starts + prefix_len
            states = self._automaton.step_all(states, code_points[positions])
            tokens = self._automaton.longest_match[states]
            while len(positions):
                table[positions] = tokens
                # Skip the compatibility check for single characters (the last candidate) and tokens that start a word.
                lengths = self._lengths[tokens]
                needs_check = (lengths > 1) & (lengths <= prefix_len)
                positions = positions[needs_check]
                tokens = tokens[needs_check]
                lengths = lengths[needs_check]
                incompatible = ~self._are_compatible(table[positions - lengths], tokens)
                positions = positions[incompatible]
                tokens = self._automaton.shorter_match[tokens[incompatible]]
            prefix_len += 1
            active = starts + prefix_len < ends
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        for start, end, state in zip(starts.tolist(), ends.tolist(), states.tolist()):
            self._finish_word(
                code_points[start:end], table[start:end], prefix_len, state
            )
        return table

    def _finish_word(
        self, code_points: np.ndarray, table: np.ndarray, prefix_len: int, state: int
    ) -> None:
        for position in range(prefix_len, len(code_points)):
            state = self._automaton.step(state, code_points.item(position))
            token = self._automaton.longest_match.item(state)
            while 1 < (length := self._lengths.item(token)) <= position:
                if self._is_compatible(table.item(position - length), token):
                    break
                token = self._automaton.shorter_match.item(token)
            table[position] = token

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each token pair's merges in rank order and check that no cross-boundary merge takes priority."""
        pair_indices, pairs = pd.factorize(left << 32 | right)
        compatible = np.ones(len(pairs), bool)
        pending = np.flatnonzero(pairs >= 0)
        width = self._next_rank.shape[1]
        left = (pairs[pending] >> 32) * width
        right = (pairs[pending] & 0xFFFFFFFF) * width
        while len(pending):
            left_rank = self._next_rank.take(left)
            right_rank = self._next_rank.take(right)
            boundary_rank = self._merge_rank(
                self._last_part.take(left), self._first_part.take(right)
            )
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return compatible[pair_indices]

    def _merges_back(self, left: int, right: int) -> bool:
        if left == UNKNOWN:
            return True
        pair = [self._pieces[left], self._pieces[right]]
        return self._merge_history("".join(pair))[-1][0] == pair

    def _merge_history(self, text: str) -> list[tuple[list[str], int]]:
        """Run BPE on a short text and return ``(parts, next merge rank)`` for each step, including the final state."""
        parts, history = list(text), []
        while True:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in zip(parts, parts[1:])
            ]
            best_rank = min(ranks, default=_NO_MERGE_RANK)
            history.append((parts, best_rank))
            if best_rank == _NO_MERGE_RANK:
                return history
            i = ranks.index(best_rank)
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]


def decode_code_points(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode UTF-8 words, returning the code points, the word offsets into them, and each code point's byte offset."""
    is_lead_byte = data & 0xC0 != 0x80
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return (
        code_points,
        lengths_to_offsets(is_lead_byte)[offsets],
        np.append(np.flatnonzero(is_lead_byte), len(data)),
    )


def _longest_suffix(text: str, ids: Mapping[str, int]) -> int:
    return next(
        (ids[text[start:]] for start in range(len(text) + 1) if text[start:] in ids),
        UNKNOWN,
    )
