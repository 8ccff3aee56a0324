"""Suffix array construction with GSACA, based on Baier, "Linear-time suffix sorting: a new approach" (2016).

Phase one sorts suffixes into groups with the same longest Lyndon prefix. It first groups them by leading
symbol, then processes the groups in descending order. Each member's prefix is appended to that of its previous
smaller suffix, which moves to a new group directly above its old one. Phase two scans the suffixes in
ascending order. At each step, every suffix whose prefix ends immediately before the current suffix is
assigned the next free slot in its group. The algorithm needs neither symbol renaming nor recursion.

Both phases are sequential within a text, so the implementation is vectorized across texts. All texts
advance in lockstep, and each step takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from tillwright.llm.arrays import concat_ranges, find_runs

_LOW_32_MASK = 2**32 - 1


def build_suffix_arrays(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build suffix arrays for the texts concatenated in ``symbols``, with exclusive end offsets ``ends``.

    Each text must end with a 0 sentinel and contain no other 0. Its suffix array holds offsets into
    ``symbols`` and occupies the same range in the result as the text does in ``symbols``.
    """
    starts = np.append(0, ends[:-1])
    group_ids, next_smaller = _lyndon_groups(symbols, starts, ends)
    return _order_within_groups(group_ids, next_smaller, starts, ends)


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(keys << 32 | positions)
    return packed >> 32, packed & _LOW_32_MASK


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is identified by its first slot in the suffix array."""

    def __init__(self, keys: np.ndarray) -> None:
        size = len(keys)
        self.of, self._size, self._ending_at = (
            np.empty(size, np.int64) for _ in range(3)
        )
        # Each group owns a slice of this buffer. Deletion is lazy: suffixes that change group are skipped on read.
        self._list = np.empty(2 * size, np.int64)
        self._listed = 0
        self._list_start = np.empty(size, np.int64)
        self._list_size = np.empty(size, np.int64)
        keys, members = _sort_by_key(keys, np.arange(size))
        starts, sizes = find_runs(keys)
        self._create(starts, members, starts, sizes)

    def below(self, groups: np.ndarray) -> np.ndarray:
        """Return the immediate predecessor of each group."""
        return self._ending_at[groups - 1]

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups."""
        sizes = self._list_size[groups]
        entries = self._list[concat_ranges(self._list_start[groups], sizes)]
        return entries[self.of[entries] == groups.repeat(sizes)]

    def lift(self, suffixes: np.ndarray) -> None:
        """Split each affected group, moving the given suffixes into one new group directly above it."""
        groups, suffixes = _sort_by_key(self.of[suffixes], suffixes)
        starts, sizes = find_runs(groups)
        old_groups = groups[starts]
        self._size[old_groups] = n_remaining = self._size[old_groups] - sizes
        self._ending_at[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        self._create(old_groups + n_remaining, suffixes, starts, sizes)

    def _create(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = groups.repeat(sizes)
        self._size[groups] = self._list_size[groups] = sizes
        self._ending_at[groups + sizes - 1] = groups
        self._list_start[groups] = self._listed + starts
        self._list[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _lyndon_groups(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group and its next smaller suffix, where its longest Lyndon prefix ends."""
    text_indices = np.repeat(np.arange(len(ends)), ends - starts)
    groups = _SuffixGroups(text_indices * (int(symbols.max()) + 1) + symbols)
    # Doubly linked list of unprocessed suffixes. By the time a suffix is processed, it lies between smaller ones.
    prev_link = np.arange(-1, len(symbols) - 1)
    next_link = np.arange(1, len(symbols) + 1)
    prev_link[starts] = ends - 1

    current_groups = ends.copy()
    pending = np.zeros(0, np.int64)
    while True:
        is_ready = current_groups > starts + 1
        is_ready[text_indices[pending]] = False
        if not len(pending) and not is_ready.any():
            return groups.of, next_link
        current_groups[is_ready] = next_groups = groups.below(current_groups[is_ready])
        members = groups.members(next_groups)
        # Adjacent suffixes in the same group share a previous smaller suffix and are appended to it one per step.
        active = np.concatenate(
            [members[groups.of[prev_link[members]] != groups.of[members]], pending]
        )
        prev_smaller = prev_link[active]
        successors = next_link[active]
        next_link[prev_smaller], prev_link[successors] = successors, prev_smaller
        pending = successors[groups.of[successors] == groups.of[active]]
        groups.lift(prev_smaller)


def _order_within_groups(
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    size = len(group_ids)
    suffix_array = np.empty(size, np.int64)
    next_free_slot = np.arange(size)
    suffix_array[group_ids] = np.arange(size)
    (tied,) = (np.bincount(group_ids, minlength=size)[group_ids] > 1).nonzero()
    parents, children = _sort_by_key(next_smaller[tied], tied)
    n_children = np.bincount(parents, minlength=size)
    child_offsets = n_children.cumsum() - n_children

    cursors = starts
    while len(cursors):
        suffixes = suffix_array[cursors]
        induced = children[concat_ranges(child_offsets[suffixes], n_children[suffixes])]
        groups = group_ids[induced]
        suffix_array[next_free_slot[groups]] = induced
        next_free_slot[groups] += 1
        has_next = cursors + 1 < ends
        cursors = cursors[has_next] + 1
        ends = ends[has_next]
    return suffix_array
