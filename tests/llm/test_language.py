import random
import zlib
from collections import Counter
from statistics import mean

from pyspark.sql.functions import col, when

from blocktime.llm.corpus import assign_fold, read_corpus_table
from blocktime.llm.language import fit_language_profiles, identify_languages
from blocktime.llm.queries import document_languages
from blocktime.operators.frames import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    read_sample_columns,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows

# Syllables for three synthetic languages.
LANGUAGES = {"aa": "ka lo mi ne", "bb": "ka ür sch ei", "cc": "да ну ка 𐐨"}


def make_labelled_df(spark, records):
    return create_local_dataframe(
        spark, records, "lang string, text string"
    ).repartition(3)


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in "".join(
        c if c.isalpha() else " " for c in " ".join(texts).lower()
    ).split():
        counts.update(word)
        counts.update(
            f" {word} "[i : i + n] for n in (2, 3) for i in range(len(word) + 3 - n)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_distances_match_brute_force(spark):
    rng = random.Random(1)
    records = [
        (lang, ", ".join(words(rng, 30, syllables)).title())
        for lang, syllables in [*LANGUAGES.items()] * 20
    ]
    train, test = records[:45], records[45:]
    profiles = {
        lang: build_ngram_profile([text for label, text in train if label == lang], 40)
        for lang in LANGUAGES
    }
    expected = []
    for n, (lang, text) in enumerate(test):
        lang_profile, doc_profile = profiles[lang], build_ngram_profile([text], 25)
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 40
            for rank, ngram in enumerate(doc_profile)
        )
        expected.append((n, lang, 1 - distance / (40 * len(doc_profile))))
    docs = make_documents(spark, enumerate(text for _, text in test))
    result_df = identify_languages(
        docs, fit_language_profiles(make_labelled_df(spark, train), 40), 25
    )
    assert_rows(result_df.drop("text"), expected)


def test_handles_edge_cases_ties_and_long_text_without_truncation(spark):
    train = [
        ("b", "kalo"),
        ("a", "kalo"),
        ("c", "дану"),
        ("c", "дану"),
        (None, "xyz"),
        ("d", None),
        ("e", "1"),
    ]
    profiles = fit_language_profiles(
        with_conflicting_columns(make_labelled_df(spark, train), "gram")
    )
    assert profiles.languages == ["a", "b", "c"]
    texts = {
        1: None,
        2: "",
        3: "12 ?! ²",
        4: "Kalo",
        5: "kalo " * 20_000 + "дану " * 200_000,
        None: "д",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*texts.items(), (4, "Kalo")]), "score", "lang"
    )
    result_df = identify_languages(docs, profiles)
    expected = [
        (None, "c"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "a"),
        (4, "a"),
        (5, "c"),
    ]
    assert rows(result_df.select("doc_id", "lang_pred")) == expected
    assert rows(result_df.filter("lang_pred = 'und'").select("score").distinct()) == [
        (0.0,)
    ]
    assert_conflicting_columns_preserved(result_df)


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, []))
    assert rows(identify_languages(make_documents(spark, [(1, "kalo")]), profiles)) == [
        (1, "kalo", "und", 0.0)
    ]
    assert identify_languages(make_documents(spark, []), profiles).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, full_dir):
    true_labels = {
        row[0]: row[1]
        for row in read_sample_columns(full_dir, "documents", "doc_id", "lang", "text")
        if all(row[1:])
    }
    predictions = rows(document_languages(spark, full_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 4 == 2) and 0 <= score <= 1
        for n, held_out, _, score in predictions
    )
    assert (
        mean(
            lang == true_labels[n]
            for n, held_out, lang, _ in predictions
            if held_out and n in true_labels
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = read_corpus_table(spark, sample_dir, "documents")
    mislabelled_df = docs.withColumn(
        "lang", when(assign_fold(4) == 2, "zz").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(document_languages(spark, str(tmp_path))) == rows(
        document_languages(spark, sample_dir)
    )
