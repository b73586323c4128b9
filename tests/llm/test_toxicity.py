import random
from statistics import mean

import numpy as np
import pytest

from blocktime.llm.corpus import assign_fold, read_corpus_table
from blocktime.llm.queries import toxicity_grades
from blocktime.llm.toxicity import (
    fit_toxicity_model,
    grade_by_density,
    sample_examples,
    score_toxicity,
    select_terms,
)
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
    words,
)
from tests.support import collect_records, rows

# Synthetic placeholders for toxic terms.
INSULTS = ["zorblax", "Zorblaxes!", "quuxhead"]


def generate_toxic_text(rng, grade):
    return " ".join(words(rng, 80) + rng.choices(INSULTS, k=(0, 2, 8, 30)[grade]))


def labels(spark, records):
    return create_local_dataframe(spark, records, "doc_id long, grade int")


def fit(examples):
    return fit_toxicity_model(examples, select_terms(examples))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    grades = [max(n % 10 - 6, 0) for n in range(600)]
    docs = make_documents(
        spark, enumerate(generate_toxic_text(rng, grade) for grade in grades)
    )
    return fit(sample_examples(docs, labels(spark, enumerate(grades))))


def test_ordinal_model_separates_four_grades(spark, model):
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    rng = random.Random(2)
    docs = make_documents(
        spark, [(n, generate_toxic_text(rng, n % 4)) for n in range(200)]
    )
    scored = collect_records(score_toxicity(docs, model))
    assert mean(row["grade"] == row["doc_id"] % 4 for row in scored) >= 0.95
    assert mean(abs(row["severity"] - row["doc_id"] % 4) for row in scored) < 0.1
    assert all(
        row["toxic"] == (row["p_toxic"] > 0.5) == (row["doc_id"] % 4 > 0)
        for row in scored
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = "kalo " * 300_000 + "«ZORBLAX»,quuxhead " * 10_000
    records = [(1, None), (2, ""), (2, ""), (None, "!!!"), (3, long_text)]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents(spark, records), "toxic", "grade"),
        model,
    )
    assert rows(scored_df.select("doc_id", "toxic")) == [
        (n, n == 3) for n in (None, 1, 2, 2, 3)
    ]
    assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_sample_is_bounded_and_has_one_example_per_id(spark):
    docs = make_documents(
        spark, [(n // 2, "text") for n in range(100)] + [(None, "text")]
    )
    edge_case_labels = labels(
        spark, [(1, 0), (1, 2), (2, None), (3, -1), (None, 1), (777, 1)]
    )
    assert rows(
        sample_examples(with_conflicting_columns(docs, "grade"), edge_case_labels)
    ) == [(1, 2, "text")]
    assert (
        sample_examples(
            docs, labels(spark, [(n, 0) for n in range(50)]), most=7
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    ("grades", "toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_prediction_is_constant_with_empty_or_single_class_labels(spark, grades, toxic):
    docs = make_documents(spark, [(0, "zorblax"), (1, "kalo")])
    model = fit(sample_examples(docs, labels(spark, enumerate(grades))))
    assert rows(score_toxicity(docs, model).select("toxic")) == [(toxic,)] * 2


def test_converts_binary_labels_to_grades_by_term_density(spark):
    records = [
        (n, int(n > 0), "kalo " * (100 - n) + "zorblax " * n) for n in (0, 1, 4, 20)
    ]
    examples = create_local_dataframe(
        spark, [*records, (30, 1, "")], "doc_id long, grade int, text string"
    )
    graded_df = grade_by_density(examples, ["zorb"]).select("doc_id", "grade")
    assert rows(graded_df) == [(0, 0), (1, 1), (4, 2), (20, 3), (30, 1)]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    binary_labels = read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    examples = sample_examples(docs, binary_labels.filter(assign_fold(4) != 0))
    terms = select_terms(examples)
    scored_df = score_toxicity(
        docs, fit_toxicity_model(grade_by_density(examples, terms), terms)
    )
    predictions = rows(
        scored_df.select("doc_id", "toxic").join(
            binary_labels.filter(assign_fold(4) == 0), "doc_id"
        )
    )
    assert mean(toxic for _, toxic, label in predictions if label) >= 0.7
    assert mean(toxic for _, toxic, label in predictions if not label) <= 0.02


def test_query_grades_every_document(spark, full_dir):
    scored = collect_records(toxicity_grades(spark, full_dir))
    assert len(scored) == read_corpus_table(spark, full_dir, "documents").count()
    assert all(0 <= row["p_toxic"] <= row["severity"] <= 3 for row in scored)
    assert {0, 1, 2} <= {row["grade"] for row in scored}
