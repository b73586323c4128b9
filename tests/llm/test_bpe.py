import os
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from blocktime.llm.bpe import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    decode_ids,
    encode_texts,
    round_trip,
)
from blocktime.llm.queries import token_digests
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    read_sample_columns,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'LL   go\t\n\n  now ",
    "a<|endoftext|> b <|endoftext|><|endoftext|> <|endoftext",
    "naïve 日本語 🙂🙂 \x00\x1c\x85\xa0᠎  ½²٣",
    "a" * 100_001,
    "=" * 777 + " " * 333 + "\n" * 99 + "0" * 555,
    "so long " * 150_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def assert_encoding_matches(tokenizer, spark, vocabulary, texts):
    result = decode_ids(
        encode_texts(make_documents(spark, enumerate(texts)), vocabulary), vocabulary
    )
    result = result.toArrow().sort_by("doc_id")
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    cases = zip(texts, result["ids"].to_pylist(), expected, strict=True)
    assert [text[:40] for text, ids, encoding in cases if ids != encoding.ids] == []
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_edge_case_and_long_texts_match_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    assert_encoding_matches(tokenizer, spark, vocabulary, EDGE_CASE_TEXTS)


def test_concatenated_tokens_are_split_by_merge_rules(spark, vocabulary, tokenizer):
    rng = random.Random(1)
    tokens = [
        token_bytes.decode(errors="ignore").strip()
        for token_bytes in vocabulary.spellings
    ]
    concatenated = ["".join(rng.choices(tokens, k=6)) for _ in range(10_000)]
    repetitive = ["".join(rng.choices("aab-", k=40)) for _ in range(2_000)]
    assert_encoding_matches(tokenizer, spark, vocabulary, concatenated + repetitive)


def test_character_classes_match_reference_tokenizer(spark, vocabulary, tokenizer):
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    # A contraction is a single pre-token only after a letter, a digit or whitespace.
    probes = [
        f"a{chr(code_point)}'s 1{chr(code_point)}\n" for code_point in code_points
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    assert_encoding_matches(tokenizer, spark, vocabulary, texts)


def test_decoding_invalid_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    id_lists = [[rng.randrange(300) for _ in range(9)] for _ in range(300)] + [
        [5, 99_999, 50_256]
    ]
    df = create_local_dataframe(
        spark, enumerate([*id_lists, None, [None, -1, 64]]), "n long, ids array<int>"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert rows(decode_ids(df, vocabulary).select("n", "decoded")) == list(
        enumerate(expected)
    )


def test_round_trip_preserves_duplicates_null_ids_and_extra_columns(spark, vocabulary):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (1, "a"), (None, "a")]), "decoded"
    )
    result = round_trip(docs, vocabulary)
    assert rows(result.select("doc_id", "packed_ids", "decoded")) == [
        (doc_id, struct.pack("<I", 64), "a") for doc_id in (None, 1, 1)
    ]
    assert_conflicting_columns_preserved(result)
    assert round_trip(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference_tokenizer_in_single_pass(
    spark, full_dir, tokenizer
):
    expected = []
    for doc_id, text in read_sample_columns(full_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(content).hexdigest() for content in contents))
        )
    result = token_digests(spark, full_dir)
    assert rows(result) == sorted(expected)
    assert physical_plan(result).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(result)
