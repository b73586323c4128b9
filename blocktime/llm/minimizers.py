"""Split texts into overlapping pieces so that equal windows fall in pieces with the same anchor.

A window is a fixed-length byte sequence, and its anchor is the minimum hash of the shorter k-grams
inside it (a minimizer; Roberts et al., 2004). A piece spans consecutive windows with one anchor.
"""

from typing import NamedTuple

import numpy as np

from blocktime.llm.arrays import expand_ranges, is_run_start, splitmix64
from blocktime.llm.suffix_array import pack_uint64_words

MIN_WINDOW_BYTES = 8

# The anchor never changes in periodic text, so pieces are capped at this many windows.
_WINDOWS_PER_PIECE = 128
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Piece ``i`` holds ``windows[i]`` windows of text ``owners[i]``, starting at byte ``starts[i]``.

    ``recurs`` flags pieces whose anchor repeats, which it must if two of their windows are equal.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray

    def select(self, indexer: np.ndarray) -> "Pieces":
        """Select pieces by boolean mask or index array."""
        return Pieces(*(column[indexer] for column in self))

    def split(self, max_windows: int) -> "Pieces":
        """Split the pieces so that each holds at most ``max_windows`` windows."""
        split_counts = -(-self.windows // max_windows)
        repeated = self.select(np.repeat(np.arange(len(split_counts)), split_counts))
        window_offsets = (
            expand_ranges(np.zeros_like(split_counts), split_counts) * max_windows
        )
        windows = np.minimum(repeated.windows - window_offsets, max_windows)
        return repeated._replace(
            starts=repeated.starts + window_offsets, windows=windows
        )


class HashedTexts:
    """Concatenated texts, with a hash of the k-gram that starts at each byte."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int) -> None:
        self.offsets, self.window = offsets, window
        # About a third of the window: longer k-grams repeat less by chance but produce more pieces.
        kgram_bytes = 8 * max(window // 24, 1)
        self.runs_per_window = window - kgram_bytes + 1
        word_hashes = splitmix64(
            pack_uint64_words(np.concatenate((data, np.zeros(window, np.uint8))))
        )
        self.hashes = word_hashes[: len(data) + self.runs_per_window].copy()
        for shift in range(8, kgram_bytes, 8):
            self.hashes *= _ODD_MULTIPLIER
            self.hashes += word_hashes[shift : shift + len(self.hashes)]

    def pieces(self) -> Pieces:
        """Return pieces that cover each window of each text exactly once."""
        min_hashes, span = self.hashes, 1
        while span < self.runs_per_window:
            step = min(span, self.runs_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step

        past_last_window = np.maximum(
            self.offsets[1:] - self.window + 1, self.offsets[:-1]
        )
        is_boundary = is_run_start(min_hashes)
        is_boundary[self.offsets] = is_boundary[past_last_window] = True
        boundaries = np.flatnonzero(is_boundary)
        anchor_repeats = np.flatnonzero(
            (self.hashes[self.runs_per_window - 1 :] == min_hashes) & ~is_boundary
        )
        recurs = np.zeros(len(boundaries) - 1, bool)
        recurs[np.searchsorted(boundaries, anchor_repeats) - 1] = True

        starts = boundaries[:-1]
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        pieces = Pieces(
            text_indices,
            starts,
            np.diff(boundaries),
            min_hashes[starts].view(np.int64),
            recurs,
        )
        return pieces.select(starts < past_last_window[text_indices]).split(
            _WINDOWS_PER_PIECE
        )

    def digests(self, pieces: Pieces) -> np.ndarray:
        """Return a hash of the full contents of each piece."""
        prefix_sums = np.cumulative_sum(self.hashes, include_initial=True)
        ends = pieces.starts + pieces.windows + self.runs_per_window - 1
        return splitmix64(prefix_sums[ends] - prefix_sums[pieces.starts]).view(np.int64)
