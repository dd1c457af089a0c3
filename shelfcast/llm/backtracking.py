"""Byte-pair encoding by backtracking instead of replaying merges, vectorized across text pieces.

A sequence of tokens is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding just the pair's bytes yields the same two tokens. The encoder therefore tries
the longest match at the current position, falls back to shorter ones if it is incompatible with the
previous token, and backtracks if none is compatible. Dead-end positions are never revisited, which
keeps the running time linear.

Tokens are represented as strings with one character per byte, and every single byte is a token.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from shelfcast.llm.blocks import expand_segment_indices

NO_TOKEN = -1

_LANE_BYTES = 128
_FEWEST_IN_STEP = 32
_PAIR_SLOTS = 2_097_143  # Prime, so that pairs hash evenly across slots.


class PairCompatibilityCache:
    """Checks whether token pairs are compatible and caches the results.

    Results are computed lazily and stored in a fixed-size, direct-mapped cache.
    ``tokens`` holds the vocabulary entries that are reachable through merges.
    """

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        self.n_ids = n_ids = max(vocabulary.values()) + 1
        self.tokens = tokens = {byte: vocabulary[byte] for byte in map(chr, range(256))}
        self._rank_of_pair: dict[int, int] = {}
        self._rank = [-1] * n_ids
        self._halves = [(NO_TOKEN, NO_TOKEN)] * n_ids
        for rank, (left, right) in enumerate(merges):
            if left in tokens and right in tokens:
                pair_key = tokens[left] * n_ids + tokens[right]
                if self._stay_apart(pair_key):
                    token = tokens[left + right] = vocabulary[left + right]
                    self._rank_of_pair[pair_key] = self._rank[token] = rank
                    self._halves[token] = tokens[left], tokens[right]
        # Each slot packs the pair key into its upper bits and the result into its lowest bit.
        self._slots = np.full(_PAIR_SLOTS, -1, np.int64)

    def is_compatible(self, left: int, right: int) -> bool:
        """Return whether a single token pair is compatible."""
        pair_key = left * self.n_ids + right
        entry = self._slots.item(pair_key % _PAIR_SLOTS)
        if entry >> 1 != pair_key:
            entry = self._slots[pair_key % _PAIR_SLOTS] = (
                pair_key << 1 | self._stay_apart(pair_key)
            )
        return bool(entry & 1)

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the compatible token pairs."""
        pair_keys = left.astype(np.int64) * self.n_ids + right
        entries = self._slots.take(pair_keys % _PAIR_SLOTS)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            codes, new_keys = pd.factorize(pair_keys[misses])
            computed = new_keys << 1 | np.fromiter(
                map(self._stay_apart, new_keys.tolist()), bool
            )
            self._slots[new_keys % _PAIR_SLOTS], entries[misses] = (
                computed,
                computed[codes],
            )
        return (entries & 1).astype(bool)

    def _stay_apart(self, pair_key: int) -> bool:
        """Check that no merge crosses the pair's boundary, undoing adjacent merges latest first."""
        left, right = divmod(pair_key, self.n_ids)
        undone_rank = math.inf
        while (
            self._rank_of_pair.get(left * self.n_ids + right, math.inf) >= undone_rank
        ):
            if self._rank[left] > self._rank[right]:
                undone_rank = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one crossing the boundary.
                undone_rank = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class TokenAutomaton:
    """An Aho-Corasick automaton that scans backwards to find the tokens starting at each byte.

    Its states are token suffixes. ``shorter`` maps each token id to the longest token that is a
    proper prefix of it.
    """

    def __init__(self, tokens: Mapping[str, int]) -> None:
        suffixes = sorted(
            {token[i:] for token in tokens for i in range(len(token) + 1)}, key=len
        )
        state_by_suffix = {suffix: state for state, suffix in enumerate(suffixes)}
        edges, fallback, longest = [-1], [0], [NO_TOKEN]
        for suffix in suffixes[1:]:
            prefix = suffix[:-1]
            while prefix not in state_by_suffix:
                prefix = prefix[:-1]
            edges.append(state_by_suffix[suffix[1:]] << 8 | ord(suffix[0]))
            fallback.append(state_by_suffix[prefix])
            longest.append(tokens.get(suffix, longest[fallback[-1]]))
        self._moves = pd.Index(np.array(edges, np.int64))
        self._reach = len(suffixes[-1])
        self._fallback = np.array(fallback, np.int32)
        self._longest = np.array(longest, np.int32)
        self.shorter = np.full(max(tokens.values()) + 1, NO_TOKEN, np.int32)
        token_states = [state_by_suffix[token] for token in tokens]
        self.shorter[list(tokens.values())] = self._longest[
            self._fallback[token_states]
        ]

    def longest_matches(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and ends within the same piece.

        Long pieces are scanned in parallel lanes that overlap by the maximum token length.
        """
        piece, lane = expand_segment_indices(-(-np.diff(offsets) // _LANE_BYTES))
        lane_start = offsets[piece] + lane * _LANE_BYTES
        pos = np.minimum(lane_start + _LANE_BYTES + self._reach, offsets[piece + 1]) - 1
        state = np.zeros(len(pos), np.int64)
        state_by_pos = np.zeros(len(content) + 1, np.int32)
        while len(pos):
            next_state = self._moves.get_indexer(state << 8 | content.take(pos))
            # Failed transitions are overwritten on retry. Overlap positions write to a dummy slot.
            state_by_pos[np.where(pos < lane_start + _LANE_BYTES, pos, -1)] = next_state
            state = np.where(next_state < 0, self._fallback.take(state), next_state)
            pos -= next_state >= 0
            if len(active := np.flatnonzero(pos >= lane_start)) < len(pos):
                pos = pos[active]
                lane_start = lane_start[active]
                state = state[active]
        return self._longest.take(state_by_pos[:-1])


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces of text."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        self._pairs = PairCompatibilityCache(vocabulary, merges)
        self._automaton = TokenAutomaton(self._pairs.tokens)
        self._length = np.zeros(self._pairs.n_ids, np.int32)
        self._length[list(self._pairs.tokens.values())] = list(
            map(len, self._pairs.tokens)
        )

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces, returning the token ids and each piece's offsets into them.

        All pieces advance in lockstep. The last few long pieces are finished in a scalar loop,
        which is cheaper than vectorized calls on such small arrays.
        """
        longest = self._automaton.longest_matches(content, offsets)
        # Both are indexed by a token's last byte: the token ending there, and a dead-end flag.
        chosen = np.full(len(content), NO_TOKEN, np.int32)
        dead_end = np.zeros(len(content), bool)
        pos = offsets[:-1]
        start = offsets[:-1]
        end = offsets[1:]
        token = longest[offsets[:-1]]
        while len(pos) >= _FEWEST_IN_STEP:
            last_pos = pos + self._length[token] - 1
            prev_token = chosen[pos - 1]
            valid = ~dead_end[last_pos]
            to_check = np.flatnonzero(valid & (pos > start))
            valid[to_check] = self._pairs.are_compatible(
                prev_token[to_check], token[to_check]
            )
            chosen[last_pos[valid]] = token[valid]

            pos = np.where(valid, last_pos + 1, pos)
            token = np.where(
                valid, longest.take(pos, mode="clip"), self._automaton.shorter[token]
            )
            backtrack = np.flatnonzero(token == NO_TOKEN)
            dead_end[pos[backtrack] - 1], chosen[pos[backtrack] - 1] = True, NO_TOKEN
            token[backtrack] = prev_token[backtrack]
            pos[backtrack] -= self._length[prev_token[backtrack]]

            active = np.flatnonzero(pos < end)
            pos = pos[active]
            start = start[active]
            end = end[active]
            token = token[active]

        views = [memoryview(array) for array in (longest, chosen, dead_end)]
        for piece_state in np.column_stack([pos, start, end, token]).tolist():
            self._finish(views, *piece_state)
        token_ends = np.flatnonzero(chosen != NO_TOKEN)
        return chosen[token_ends].view(np.uint32), np.searchsorted(token_ends, offsets)

    def _finish(
        self, views: list[memoryview], pos: int, start: int, end: int, token: int
    ) -> None:
        longest, chosen, dead_end = views
        length = memoryview(self._length)
        shorter = memoryview(self._automaton.shorter)
        while pos < end:
            last_pos = pos + length[token] - 1
            prev_token = chosen[pos - 1]
            if not dead_end[last_pos] and (
                pos == start or self._pairs.is_compatible(prev_token, token)
            ):
                chosen[last_pos], pos = token, last_pos + 1
                token = longest[min(pos, end - 1)]
            elif (token := shorter[token]) == NO_TOKEN:
                dead_end[pos - 1], chosen[pos - 1] = True, NO_TOKEN
                token, pos = prev_token, pos - length[prev_token]
