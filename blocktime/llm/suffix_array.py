"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a block of text within a single task.

Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. The order of the
remaining L-type suffixes is induced in a single scan over the first-byte buckets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blocktime.llm.arrays import expand_ranges, is_run_start, find_run_starts

_ALPHABET_SIZE = 256
_KEY_BYTES = 128


def pack_uint64_words(text: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset into a zero-padded uint64, and append a final 0 word."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray(len(text) + 1, ">u8", padded, strides=1).astype(np.uint64)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, whose last byte must be non-zero."""
    run_starts = find_run_starts(text)
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    is_s_type = np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))
    sorted_s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type))
    return _induced_sort(text, is_s_type, sorted_s_suffixes)


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each entry and its predecessor."""
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.concatenate(([size], suffix_array[:-1]))
    # A reducible LCP value continues the match at the previous position, so both end together.
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == text.take(previous[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(np.concatenate(([True], ~is_reducible)))
    lengths = _common_prefix_lengths(
        pack_uint64_words(text), irreducible, previous[irreducible]
    )
    match_ends = irreducible + np.minimum(
        lengths, size - np.maximum(irreducible, previous[irreducible])
    )
    return (
        np.repeat(match_ends, np.diff(irreducible, append=size))[suffix_array]
        - suffix_array
    )


def _sort_directly(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then break ties on the following bytes."""
    words = pack_uint64_words(text)
    order = suffixes[np.argsort(words[suffixes])]
    key_windows = sliding_window_view(np.pad(text, (0, _KEY_BYTES)), _KEY_BYTES)
    unresolved = np.arange(len(order))
    is_group_start = is_run_start(words[order])
    depth = 8
    while not is_group_start.all():
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unresolved = unresolved[is_tied]
        # Start each key four bytes early and overwrite those compared bytes with the group id.
        keys = key_windows[np.minimum(order[unresolved] + depth - 4, len(text))]
        keys.view(">u4")[:, 0] = np.cumsum(is_group_start[is_tied])
        key_order = np.argsort(keys.view(f"S{_KEY_BYTES}").ravel(), kind="stable")
        order[unresolved] = order[unresolved[key_order]]
        is_group_start = is_run_start(
            keys.view(f"V{_KEY_BYTES}").ravel().take(key_order)
        )
        depth += _KEY_BYTES - 4
    return order


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Fill the front of each bucket with its L-type suffixes, ordered by their successors."""
    bucket_sizes = np.bincount(text, minlength=_ALPHABET_SIZE)
    s_type_counts = np.bincount(text[sorted_s_suffixes], minlength=_ALPHABET_SIZE)
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[expand_ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        sorted_s_suffixes
    )
    follows_l_type = np.concatenate(([False], ~is_s_type))

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=_ALPHABET_SIZE)
        suffix_array[expand_ranges(next_free, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce_predecessors(np.array([len(text)]))
    for bucket in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[bucket] - bucket_sizes[bucket]
        # A run of identical bytes adds entries to the bucket currently being scanned.
        while scan_start < (scan_end := next_free[bucket]):
            induce_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(suffix_array[scan_start : bucket_ends[bucket]])
    return suffix_array


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    byte_thresholds = np.uint64(_ALPHABET_SIZE) ** np.arange(8, dtype=np.uint64)
    lengths = np.zeros(len(left), np.int64)
    matching = np.arange(len(left))
    depth = 0
    while len(matching):
        diff_bits = words.take(left[matching] + depth, mode="clip")
        diff_bits ^= words.take(right[matching] + depth, mode="clip")
        lengths[matching] += 8 - np.searchsorted(
            byte_thresholds, diff_bits, side="right"
        )
        matching = matching[diff_bits == 0]
        depth = depth + 8
    return lengths
