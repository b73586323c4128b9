"""Word shingling and Jaccard similarity between shingle sets.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle size produces a single shingle of all its words, and a text with no words produces none.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from blocktime.llm.arrays import (
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    split_words,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """The shingle size in ``words`` and the Jaccard ``threshold`` for two texts to be similar."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    def reached[N: (int, np.ndarray, Column)](self, intersection: N, union: N) -> N:
        """Check whether ``intersection / union`` meets the threshold, using exact integer maths."""
        fraction = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * fraction.denominator >= union * fraction.numerator

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's distinct shingles as tuples of words."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct 64-bit shingle hashes of each text in ascending order."""
        vocabulary, word_ids, doc_idx = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[word_ids]
        offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
        words_remaining = offsets[1:][doc_idx] - np.arange(len(word_hashes))

        hashes = word_hashes
        for shift in range(1, self.words):
            hashes = splitmix64(hashes) + np.roll(word_hashes, -shift) * (
                words_remaining > shift
            )
        is_shingle_start = (words_remaining >= self.words) | is_run_start(doc_idx)
        hashes = splitmix64(hashes[is_shingle_start]).view(np.int64)
        doc_idx = doc_idx[is_shingle_start]

        offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first_occurrence = is_run_start(doc_idx, hashes)
        return to_list_array(
            hashes[is_first_occurrence],
            np.bincount(doc_idx[is_first_occurrence], minlength=len(texts)),
        )
