"""NumPy and Arrow helpers for the work that tasks do on batches of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are some tens of times the size of the text that they describe.
CHUNK_BYTES = 1024 * 1024


class TokenizedTexts(NamedTuple):
    """The words of several texts: word ``i`` is ``distinct[codes[i]]``, in text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of about ``max_bytes`` each. A longer text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """A column function that hands ``compute`` one bounded chunk of whole texts at a time."""

    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[chunk]) for chunk in iter_chunks(texts)])

    return arrow_udf(by_chunk, result_type)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets from 0 that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    present = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    owners = np.repeat(np.arange(len(texts)), lengths)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[present], owners[present]
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position of each run of equal values."""
    return np.flatnonzero(is_run_start(*columns))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = find_run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
