import random
from statistics import mean

import pytest

from blocktime.llm.bpe import Vocabulary, decode_ids
from blocktime.llm.corpus import TABLE_SCHEMAS, materialise_to_parquet
from blocktime.operators.frames import create_local_dataframe
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    random_prose,
    read_sample_columns,
    with_conflicting_columns,
)
from tests.support import collect_records, rows


def apply_stages(spark, docs, data_dir):
    """Run the pipeline stages in order and return the output document IDs by stage name."""
    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes or name == STAGES[-1][0]
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs.select("doc_id"))]
    return ids_by_stage


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    trusted_labels = [(n, 1, 0) for n in (*range(0, 200, 2), 400, 401, 402)] + [
        (None, None, None)
    ]
    create_local_dataframe(
        spark, trusted_labels, TABLE_SCHEMAS["labels"]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_is_applied_and_handles_edge_case_rows(spark, labels_dir):
    rng = random.Random(1)
    texts = {n: random_prose(rng) for n in (*range(200), None)}
    # Add synthetic spam, an exact duplicate, a near-duplicate and edge-case texts.
    texts |= {n: f"BUY!! NOW!! $$$ {n} " * 20 for n in range(200, 230)}
    texts |= {300: texts[0].replace(" ", "  "), 301: texts[1] + " Extra."}
    texts |= {400: None, 401: "", 402: random_prose(rng, 20_000)}
    records = [
        (n, text, None, None if n == 5 else "web", None)
        for n, text in [*texts.items(), (2, texts[2])]
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, records, TABLE_SCHEMAS["documents"]),
        "score",
        "copy",
        "ids",
    )

    ids_by_stage = apply_stages(spark, docs, labels_dir)
    assert ids_by_stage["quality"] == [
        None,
        *sorted([2, *range(200), 300, 301, 400, 401, 402]),
    ]
    assert ids_by_stage["exact_dedup"] == [None, *range(200), 301, 400, 402]
    assert ids_by_stage["near_dedup"] == [None, *range(200), 400, 402]
    assert (
        set(ids_by_stage["mix"]) < set(ids_by_stage["near_dedup"])
        and ids_by_stage["mix"].count(5) > 10
    )
    assert ids_by_stage["tokenise"] == ids_by_stage["mix"]


def test_empty_input_returns_no_rows(spark, labels_dir):
    ids_by_stage = apply_stages(
        spark, create_local_dataframe(spark, [], TABLE_SCHEMAS["documents"]), labels_dir
    )
    assert not any(ids_by_stage.values())


def test_pipeline_filters_deduplicates_and_tokenises_sample_corpus(spark, full_dir):
    texts = dict(read_sample_columns(full_dir, "documents", "doc_id", "text"))
    quality_labels = dict(read_sample_columns(full_dir, "labels", "doc_id", "quality"))
    mixed = collect_records(decode_ids(run(spark, full_dir), Vocabulary.load()))
    assert all(row["decoded"] == (texts[row["doc_id"]] or "") for row in mixed)
    assert all(row["n_tokens"] == len(row["ids"]) for row in mixed)
    sampled_ids = {row["doc_id"] for row in mixed}
    assert (
        len({texts[doc_id] for doc_id in sampled_ids})
        == len(sampled_ids)
        > 0.35 * len(texts)
    )
    assert mean(quality_labels.get(doc_id) == 0 for doc_id in sampled_ids) < 0.01
