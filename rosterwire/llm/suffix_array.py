"""Suffix array construction by grouping, without recursion or renaming (Baier, "Linear-time Suffix Sorting", 2016).

Phase 1 sorts the suffixes into groups that share their longest Lyndon prefix. It starts with one group per first
byte and processes the groups in descending order. Each member's prefix is appended to that of its previous smaller
suffix, which then moves to a new group just above its old one. Phase 2 scans the suffix array in ascending order to
sort each group: a suffix is placed in its group's next free slot when the scan reaches its next smaller suffix.

Both phases are sequential within a text, so they are vectorized across texts: each numpy call advances all texts in
the batch.
"""

import numpy as np

from rosterwire.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    find_runs,
)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``. Keys must fit in 31 bits."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


class _SuffixGroups:
    """Suffix groups for a batch of texts, each terminated by a sentinel 0. A group's id is its lowest slot."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self._is_sentinel = symbols == 0
        self._bounds = offsets
        positions = np.arange(len(symbols))
        keys = parent_row_indices(np.diff(offsets)) * 257 + symbols
        self._order = _stable_argsort(keys)
        run_starts, sizes = find_runs(keys[self._order])
        self._slot, self._group, self._size = (
            np.zeros_like(positions) for _ in range(3)
        )
        self._slot[self._order] = positions
        self._group[self._order] = run_starts.repeat(sizes)
        self._size[run_starts] = sizes
        # Unprocessed suffixes form a doubly linked list. When a suffix is unlinked, its neighbours are the previous
        # suffix in the same or a lower group, and the next smaller suffix.
        self._previous = positions - 1
        self._next = positions + 1

    def refine(self) -> None:
        """Group the suffixes by their longest Lyndon prefix (phase 1)."""
        starts = self._bounds[:-1] + 1
        ends = self._bounds[1:]
        while (is_active := ends > starts).any():
            starts, ends = starts[is_active], ends[is_active]
            groups = self._group[self._order[ends - 1]]
            members = self._order[concat_ranges(groups, ends - groups)]
            members.sort()
            ends = groups

            # Members that are adjacent in the linked list share the same previous smaller suffix.
            successors = self._next[members]
            is_boundary = np.ones(len(members) + 1, bool)
            is_boundary[1:-1] = successors[:-1] != members[1:]
            run_offsets = is_boundary.nonzero()[0]
            prev_smaller = self._previous[members[run_offsets[:-1]]]
            successors = successors[run_offsets[1:] - 1]
            self._next[prev_smaller], self._previous[successors] = (
                successors,
                prev_smaller,
            )
            in_text = ~self._is_sentinel[prev_smaller]
            self._promote(
                prev_smaller[in_text], (run_offsets[1:] - run_offsets[:-1])[in_text]
            )

    def _promote(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Move suffixes into new groups in the highest slots of their old groups, ordered by ascending ``n_appended``."""
        keys = self._group[suffixes] << 32 | n_appended
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        old_groups = keys >> 32
        run_starts, n_moved = find_runs(old_groups)
        split_groups = old_groups[run_starts]
        self._size[split_groups] = n_remaining = self._size[split_groups] - n_moved
        slots = concat_ranges(split_groups + n_remaining, n_moved)
        split_points = (split_groups + n_remaining).repeat(n_moved)

        run_starts, sizes = find_runs(keys)
        new_groups = slots[run_starts]
        self._size[new_groups] = sizes
        self._group[suffixes] = new_groups.repeat(sizes)

        displaced = self._order[slots]
        freed_slots = self._slot[suffixes]
        displaced = displaced[self._group[displaced] < split_points]
        freed_slots = freed_slots[freed_slots < split_points]
        self._order[freed_slots], self._slot[displaced] = displaced, freed_slots
        self._order[slots], self._slot[suffixes] = suffixes, slots

    def emit(self) -> np.ndarray:
        """Sort the suffixes within each group and return the suffix array (phase 2).

        Suffixes with the same next smaller suffix are always in different groups.
        """
        next_smaller = np.where(self._is_sentinel, len(self._next), self._next)
        dependents = _stable_argsort(next_smaller)
        dependent_groups = self._group[dependents]
        dependent_offsets = lengths_to_offsets(np.bincount(next_smaller))
        next_free = np.arange(len(dependents))

        lengths = np.diff(self._bounds)
        starts_longest_first = self._bounds[:-1][np.argsort(-lengths, kind="stable")]
        for rank, n_texts in enumerate(
            len(lengths) - np.bincount(lengths).cumsum()[:-1]
        ):
            current_suffixes = self._order[starts_longest_first[:n_texts] + rank]
            starts = dependent_offsets[current_suffixes]
            ready_indices = concat_ranges(
                starts, dependent_offsets[current_suffixes + 1] - starts
            )
            groups = dependent_groups[ready_indices]
            slots = next_free[groups]
            self._order[slots], next_free[groups] = dependents[ready_indices], slots + 1
        return self._order


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts delimited by ``offsets``, as positions in ``data``.

    A suffix stops at the end of its text and sorts before any longer suffix that starts with it.
    """
    # The sentinel before the first text is treated as a separate empty text.
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    groups = _SuffixGroups(
        symbols, np.append(0, offsets + np.arange(1, len(offsets) + 1))
    )
    groups.refine()
    order = groups.emit()
    return order[symbols[order] > 0] - 1 - parent_row_indices(np.diff(offsets))
