"""Patience diff: align two sequences on the items that occur once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]
PositionIndex = dict[Hashable, list[int]]


def build_position_index(items: Sequence[Hashable], start: int = 0) -> PositionIndex:
    """Map each item to its positions in ascending order, numbered from `start`."""
    index = defaultdict(list)
    for position, item in enumerate(items, start):
        index[item].append(position)
    return index


def align(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_index: PositionIndex | None = None,
) -> list[Match]:
    """Return the position pairs of matching items, increasing in both sequences.

    The common prefix and suffix are matched first. The longest common subsequence of the items that are unique
    on both sides is matched next, and the gaps between these anchors are aligned the same way. Given a
    `left_index` from `build_position_index`, the cost depends only on the length of the right sequence.
    """
    left_index = build_position_index(left) if left_index is None else left_index
    matches: list[Match] = []
    gaps = [(0, 0, len(left), len(right))]
    while gaps:
        i, j, left_end, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i == left_end or j == right_end:
            continue
        if anchors := _longest_increasing_subsequence(
            _find_candidate_matches(
                left_index, i, left_end, build_position_index(right[j:right_end], j)
            )
        ):
            matches += anchors
            boundaries = [(i - 1, j - 1), *anchors, (left_end, right_end)]
            gaps += [(a + 1, b + 1, *end) for (a, b), end in pairwise(boundaries)]
    return sorted(matches)


def find_matching_blocks(matches: Sequence[Match]) -> list[range]:
    """Return the right-side position range of each run of matches that is contiguous in both sequences."""
    blocks, previous = [], None
    for i, j in matches:
        start = blocks.pop().start if previous == (i - 1, j - 1) else j
        blocks.append(range(start, j + 1))
        previous = i, j
    return blocks


def _find_candidate_matches(
    left_index: PositionIndex, start: int, end: int, right_index: PositionIndex
) -> list[Match]:
    """Match the items unique on both sides. If there are none, pair each item's n-th occurrences instead."""
    unique_matches, fallback_matches = [], []
    for item, right_positions in right_index.items():
        left_positions = left_index.get(item, ())
        lo = bisect_left(left_positions, start)
        hi = bisect_left(left_positions, end)
        pairs = zip(
            left_positions[lo : min(hi, lo + len(right_positions))],
            right_positions,
            strict=False,
        )
        (
            unique_matches if hi - lo == len(right_positions) == 1 else fallback_matches
        ).extend(pairs)
    return sorted(unique_matches or fallback_matches)


def _longest_increasing_subsequence(candidates: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence whose right positions also increase, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in candidates:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]
