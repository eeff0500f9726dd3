"""Bin packing over a histogram of chunk lengths, so plan size scales with the capacity rather than the corpus.

Chunks of equal length are interchangeable, as are identically filled sequences. Both are processed in runs, which
gives the same packing as placing chunks individually (see Krell et al., "Efficient Sequence Packing", 2021).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of `pieces` chunks of one `length`, from `first_piece`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_sequence_packing(
    histogram: Mapping[int, int], capacity: int
) -> list[Placement]:
    """Pair up chunks longer than a third of the capacity, then pack the rest using best-fit decreasing."""
    plan = _PackingPlan(histogram, capacity)
    plan.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length)
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._unplaced = dict(histogram)
        self._capacity = capacity
        self._by_gap: list[_SequenceRun] = []
        self._opened = 0

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest chunk with the longest other chunk that fits. This yields a maximum matching."""
        while lengths:
            longest = lengths[-1]
            num_fitting = bisect_right(
                lengths,
                self._capacity - longest,
                hi=len(lengths) - (self._unplaced[longest] == 1),
            )
            group = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            run = self._open(
                min(self._unplaced[length] // group.count(length) for length in group)
            )
            for length in group:
                run = self._place(length, run, per_sequence=1)
                if not self._unplaced[length]:
                    lengths.remove(length)
            self._offer(run)

    def best_fit(self, length: int) -> None:
        """Place all chunks of `length` in the smallest gaps that fit them, opening new sequences as needed."""
        while remaining := self._unplaced[length]:
            best_index = bisect_left(self._by_gap, (length,))
            if best_index < len(self._by_gap):
                run = self._by_gap.pop(best_index)
            else:
                run = self._open(max(remaining // (self._capacity // length), 1))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.sequences, remaining // per_sequence)
            self._offer(
                self._place(length, run._replace(sequences=num_used), per_sequence)
            )
            self._offer(
                _SequenceRun(run.gap, run.first + num_used, run.sequences - num_used)
            )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _place(self, length: int, run: _SequenceRun, per_sequence: int) -> _SequenceRun:
        first_chunk = self._histogram[length] - self._unplaced[length]
        num_chunks = run.sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                first_chunk,
                num_chunks,
                run.first,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self._unplaced[length] -= num_chunks
        return run._replace(gap=run.gap - length * per_sequence)

    def _offer(self, run: _SequenceRun) -> None:
        if run.gap and run.sequences:
            insort(self._by_gap, run)
