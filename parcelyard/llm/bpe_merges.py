"""Apply ranked BPE merge rules and validate proposed tokens against them."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

_NO_MERGE_RANK = 2**30
_POSITION_BITS = 32
_MAX_VECTORIZED_WORD_LENGTH = 128


class Merges:
    """A BPE merge table. The rule of rank `r` merges `left[r]` and `right[r]` into `merged[r]`, lowest rank first.

    Multiple words are passed as a flat `tokens` array with `word_ids`, the non-decreasing word index of each token.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        merged: np.ndarray,
        vocabulary_size: int,
    ):
        self._left = left
        self._right = right
        self._made = merged
        self._size = vocabulary_size
        self._pairs = pd.Index(left * vocabulary_size + right)
        ranks = np.arange(len(merged))
        self._birth = np.full(vocabulary_size, -1)
        self._birth[merged] = ranks
        if (
            len(np.unique(merged)) < len(merged)
            or (np.maximum(self._birth[left], self._birth[right]) >= ranks).any()
        ):
            raise ValueError(
                "each token must come from a single merge, of tokens that were made before it"
            )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each token pair, whether applying BPE to its concatenated bytes reproduces the same two tokens.

        Merges next to the token boundary are undone in reverse rank order. A pair is incompatible if, at any step, the
        two subtokens at the boundary would have merged with each other before either merged within its own token.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            ranks = np.maximum(self._birth[left], self._birth[right])
            active = ~crosses_boundary & (ranks >= 0)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            ranks = ranks[active]
            undo_right = self._birth[right] == ranks
            left = np.where(undo_right, left, self._right[ranks])
            right = np.where(undo_right, self._left[ranks], right)
            # Equal ranks apply leftmost first, so a merge across the boundary precedes one in the right token.
            rank_limit = ranks + undo_right
        return is_compatible

    def apply(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply exact BPE to each word. Merged tokens are stored at their first input position, with -1 elsewhere."""
        result = np.full(len(tokens), -1)
        starts, sizes = _find_runs(word_ids)
        is_long = sizes > _MAX_VECTORIZED_WORD_LENGTH
        positions = np.flatnonzero(np.repeat(~is_long, sizes))
        result[positions] = self._apply_in_lockstep(
            tokens[positions], word_ids[positions]
        )
        ranks = (
            dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            if is_long.any()
            else {}
        )
        for start, end in zip(starts[is_long], (starts + sizes)[is_long]):
            result[start:end] = self._apply_by_heap(tokens[start:end].tolist(), ranks)
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _apply_in_lockstep(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Run BPE vectorized across words, applying each unfinished word's lowest-rank merge per iteration."""
        result = np.full(len(tokens), -1)
        positions = np.arange(len(tokens))
        ranks = np.append(
            np.where(
                word_ids[:-1] == word_ids[1:],
                self._ranks(tokens[:-1], tokens[1:]),
                _NO_MERGE_RANK,
            ),
            _NO_MERGE_RANK,
        )
        while len(tokens):
            starts, sizes = _find_runs(word_ids)
            best_merges = np.minimum.reduceat(
                ranks << _POSITION_BITS | np.arange(len(ranks)), starts
            )
            has_merge = best_merges >> _POSITION_BITS < _NO_MERGE_RANK
            idx = best_merges[has_merge] & (2**_POSITION_BITS - 1)
            keep_mask = np.repeat(has_merge, sizes)
            result[positions[~keep_mask]] = tokens[~keep_mask]
            tokens[idx], ranks[idx], keep_mask[idx + 1] = (
                self._made[ranks[idx]],
                _NO_MERGE_RANK,
                False,
            )
            idx_with_prev = idx[idx > starts[has_merge]]
            idx_with_next = idx[idx + 2 < (starts + sizes)[has_merge]]
            ranks[idx_with_prev - 1] = self._ranks(
                tokens[idx_with_prev - 1], tokens[idx_with_prev]
            )
            ranks[idx_with_next] = self._ranks(
                tokens[idx_with_next], tokens[idx_with_next + 2]
            )
            active = np.flatnonzero(keep_mask)
            tokens = tokens[active]
            ranks = ranks[active]
            word_ids = word_ids[active]
            positions = positions[active]
        return result

    def _apply_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Run BPE on one long word using a min-heap, since the vectorized version would take quadratic time."""
        n_tokens = len(tokens)
        next_pos = list(range(1, n_tokens + 1))
        prev_pos = list(range(-1, n_tokens))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == n_tokens:
                return None
            return ranks.get(tokens[pos] * self._size + tokens[next_pos[pos]])

        heap = [
            rank * n_tokens + pos
            for pos in range(n_tokens)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), n_tokens)
            if get_pair_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._made[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heappush(heap, rank * n_tokens + neighbour)
        return tokens


def _find_runs(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(word_ids, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(word_ids))
