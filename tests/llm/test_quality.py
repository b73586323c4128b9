import random
import zlib
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from blocktime.llm.corpus import assign_fold, read_corpus_table
from blocktime.llm.quality import drop_low_quality, fit_quality_model, score_quality
from blocktime.llm.queries import quality_scores
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_prose,
    read_sample_columns,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def generate_low_quality_text(rng, kind):
    """Generate synthetic low-quality text: all caps (0), pipe-delimited (1) or repetitive (2)."""
    tokens = words(rng, 60)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), f"{tokens[0]} " * 60][kind]


def make_trusted_ids(spark, ids):
    return create_local_dataframe(spark, [(doc_id,) for doc_id in ids], "doc_id long")


@pytest.fixture(scope="module")
def web(spark):
    """Return a synthetic corpus in which 30% of the documents are low quality."""
    rng = random.Random(1)
    texts = [
        (
            generate_low_quality_text(rng, n % 10)
            if n % 10 < 3
            else random_prose(rng, 1 + n % 9)
        )
        for n in range(2000)
    ]
    return with_conflicting_columns(make_documents(spark, enumerate(texts)), "trusted")


@pytest.fixture(scope="module")
def model(spark, web):
    positive_ids = [n for n in range(500) if n % 10 >= 3]
    return fit_quality_model(
        web, make_trusted_ids(spark, [*positive_ids, *positive_ids, None, 99_999])
    )


def test_detects_low_quality_text_without_negative_labels(web, model):
    assert model.prior == pytest.approx(0.7, abs=0.03)
    scored = rows(score_quality(web, model).select("doc_id", "predicted"))
    assert scored == [(n, int(n % 10 >= 3)) for n in range(2000)]
    filtered_df = drop_low_quality(web, model)
    assert filtered_df.columns == web.columns
    assert rows(filtered_df.select("doc_id")) == [
        (n,) for n, predicted in scored if predicted
    ]


def test_weights_do_not_diverge_with_overestimated_prior(spark, web, model):
    positives = make_trusted_ids(spark, [n for n in range(500) if n % 10 >= 3])
    high_prior_model = fit_quality_model(web, positives, prior=0.9)
    assert abs(high_prior_model.weights).max() <= 2 * abs(model.weights).max()


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rng = random.Random(2)
    mostly_spam = random_prose(rng, 100) + generate_low_quality_text(rng, 0) * 3000
    records = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "日本語"),
        (3, random_prose(rng, 20_000)),
        (4, mostly_spam),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents(spark, records), "score"), model
    )
    scores = dict(rows(scored_df.select("doc_id", "score")))
    assert scored_df.count() == len(records) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[4] < 0.3 < scores[3]
    assert_conflicting_columns_preserved(scored_df)


def test_keeps_all_documents_without_training_data(spark, web):
    assert (
        drop_low_quality(
            web, fit_quality_model(web, make_trusted_ids(spark, []))
        ).count()
        == 2000
    )
    empty_df = make_documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_trusted_ids(spark, [1]))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, full_dir):
    true_labels = dict(read_sample_columns(full_dir, "labels", "doc_id", "quality"))
    scored = rows(quality_scores(spark, full_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, held_out, *_ in scored
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored)
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            mean(
                predicted == label
                for n, held_out, _, predicted in scored
                if held_out and true_labels.get(n) == label
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = when(assign_fold(5) == 0, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == rows(
        quality_scores(spark, sample_dir)
    )
