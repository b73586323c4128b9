"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning the pair's bytes would encode to those same two tokens in isolation. Every prefix of a word
therefore has exactly one possible last token: among the tokens that end there, the one that is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens
that end at each byte, and the lengths of the last tokens serve as backpointers for recovering the
encoding. Merges are never replayed, so encoding takes linear time even for multi-megabyte words.

All three operators preserve the input rows and other columns, overwrite existing columns with the
same names as their outputs, and need no shuffle.
"""

import json
import math
import os
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from blocktime.llm.arrays import (
    iter_chunks,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
)
from blocktime.llm.corpus import unique_column_name, text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level pre-tokenization pattern, which splits text into independently encoded words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The tokenizers library treats them as symbols.
_NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Per-task limit, applied separately to the word cache and the token pair cache.
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merge ranks, and the merge behind each merged token."""

    spellings: list[bytes]
    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file, by default ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = [b""] * (
            max([*token_to_id.values(), *special_tokens.values()]) + 1
        )
        for text, token_id in (token_to_id | special_tokens).items():
            id_to_bytes[token_id] = (
                text.encode()
                if text in special_tokens
                else bytes(map(char_to_byte.get, text))
            )
        ranks, id_to_merge = {}, {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if token_to_id[left + right] in id_to_merge:
                raise ValueError(f"{path} has two merges that make {left + right!r}")
            ranks[token_to_id[left], token_to_id[right]] = rank
            id_to_merge[token_to_id[left + right]] = (
                rank,
                token_to_id[left],
                token_to_id[right],
            )
        return cls(id_to_bytes, ranks, id_to_merge, special_tokens)

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge with a rank below ``rank_limit`` crosses the two tokens' boundary.

        Merges are undone in reverse order, checking each pair that was adjacent at the boundary.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins.get(left, (-1, None, None))
            right_rank, right_prefix, _ = self.origins.get(right, (-1, None, None))
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one crossing the boundary.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that matches reachable tokens, as (id, length), in Latin-1 decoded bytes."""
        reachable = {
            token_id
            for token_id, token_bytes in enumerate(self.spellings)
            if len(token_bytes) == 1
        }
        for token_id, (rank, left, right) in self.origins.items():
            if (
                left in reachable
                and right in reachable
                and self.compatible(left, right, rank)
            ):
                reachable.add(token_id)
        automaton = ahocorasick.Automaton()
        for token_id in reachable:
            token_bytes = self.spellings[token_id]
            automaton.add_word(
                token_bytes.decode("latin-1"), (token_id, len(token_bytes))
            )
        automaton.make_automaton()
        return automaton


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null or empty text yields an empty list.

    Special tokens in the text are encoded to their ids; none are added automatically.
    """

    def encode(codec: _Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in iter_chunks(texts):
            yield _unpack_ids(codec.encode(texts[chunk]))

    return docs.withColumn(
        "ids", _make_codec_udf(docs, vocabulary, encode, "array<int>")(text_or_empty())
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """

    def decode(codec: _Codec, ids: pa.Array) -> Iterator[pa.Array]:
        yield codec.decode(ids)

    return df.withColumn(
        "decoded", _make_codec_udf(df, vocabulary, decode, "string")("ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, with the semantics of ``encode_texts`` and ``decode_ids``.

    Adds ``decoded`` and ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    """

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in iter_chunks(texts):
            packed_ids = codec.encode(texts[chunk])
            yield pa.StructArray.from_arrays(
                [packed_ids, codec.decode(_unpack_ids(packed_ids))], field_names
            )

    field_names = ["packed_ids", "decoded"]
    result_col = unique_column_name(docs, "result")
    round_trip_udf = _make_codec_udf(
        docs, vocabulary, encode_and_decode, "packed_ids binary, decoded string"
    )
    result_df = docs.withColumn(result_col, round_trip_udf(text_or_empty()))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(result_col)


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when it is full."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self.compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


class _Codec:
    """A per-task BPE encoder and decoder."""

    def __init__(
        self, vocabulary: Vocabulary, automaton: ahocorasick.Automaton
    ) -> None:
        self.automaton = automaton
        self.special = vocabulary.special
        self.spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())
        self.compatible = _BoundedCache(lambda pair: vocabulary.compatible(*pair))
        self.encoded = _BoundedCache(self._encode_word)
        ranges = (entry.split("-") for entry in _NEWER_UNICODE_CODE_POINTS.split())
        self.newer = f"[{''.join('-'.join(chr(int(bound, 16)) for bound in bounds) for bounds in ranges)}]"
        unicode16_pattern = regex.sub(
            r"\\p\{.\}", lambda match: f"[{match[0]}--{self.newer}]", WORD_PATTERN
        )
        # The second pattern is slower, so it is used only for the rare texts with newer characters.
        self.patterns = regex.compile(WORD_PATTERN), regex.compile(
            unicode16_pattern, regex.V1
        )
        longest_first = sorted(self.special, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self.split_at_special = regex.compile(f"({special_pattern})").split

    def encode(self, texts: pa.Array) -> pa.Array:
        has_newer_chars = pc.match_substring_regex(texts, self.newer).to_pylist()
        patterns = (self.patterns[flag] for flag in has_newer_chars)
        return pa.array(
            list(map(self._encode_text, texts.to_pylist(), patterns)), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = flatten_to_bytes(self.spellings.take(ids))
        text_offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _encode_text(self, text: str, pattern: "regex.Pattern") -> bytes:
        packed_ids = []
        for index, part in enumerate(self.split_at_special(text)):
            if index % 2:
                packed_ids.append(self.special[part].to_bytes(4, "little"))
            else:
                words = pattern.findall(part, concurrent=False)
                packed_ids.extend(map(self.encoded.__getitem__, words))
        return b"".join(packed_ids)

    def _encode_word(self, word: str) -> bytes:
        byte_chars = word.encode().decode("latin-1")
        compatible = self.compatible
        last_tokens: list[tuple[int, int] | None] = [None] * len(byte_chars)
        for end, match in self.automaton.iter(byte_chars):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or compatible[last_tokens[end - length][0], token_id]:
                    last_tokens[end] = match
        reversed_ids, end = [], len(byte_chars) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            reversed_ids.append(token_id.to_bytes(4, "little"))
            end -= length
        return b"".join(reversed(reversed_ids))


def _make_codec_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    process_batch: Callable[[_Codec, pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF with one codec per task. The broadcast size scales with the vocabulary."""
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(
        (vars(vocabulary), vocabulary.automaton())
    )

    def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_fields, automaton = vocab_broadcast.value
        codec = _Codec(Vocabulary(**vocab_fields), automaton)
        for batch in batches:
            yield from process_batch(codec, batch)

    return arrow_udf(apply_codec, return_type)


def _unpack_ids(packed_ids: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(packed_ids)
    return to_list_array(data.view("<i4"), np.diff(offsets) // 4)


def _build_byte_alphabet() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Printable non-space Latin-1 bytes represent themselves; the others are numbered from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
