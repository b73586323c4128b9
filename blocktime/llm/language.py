"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, in descending frequency.
N-grams are extracted from lower-cased text, with each run of non-letters collapsed to one space.
The out-of-place distance between a document and a language sums the rank differences of the
document's n-grams; an n-gram missing from the language's profile is penalised by the profile size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from blocktime.llm.arrays import iter_chunks, count_values, make_text_udf
from blocktime.llm.corpus import unique_column_name, text_or_empty

UNDETERMINED_LANGUAGE = "und"

# The model stores a rank per language and profiled n-gram, so fitting rejects more languages than this.
MAX_LANGUAGES = 256

_SPACE_CODE_POINT = ord(" ")
_BITS_PER_CHARACTER = 21
_COUNT_CHUNK_BYTES = 64 * 1024
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in the profile of ``languages[l]``, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum possible distance``."""
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        doc_profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(doc_profile_size, self.size)]
        ]
        ngram_indices = np.searchsorted(self.grams, doc_profile).clip(
            max=len(self.grams) - 1
        )
        ranks = self.ranks[ngram_indices]
        is_known = (self.grams[ngram_indices] == doc_profile)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(doc_profile))[:, None])
        distances = np.where(is_known, rank_diffs, self.size).sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.size * len(doc_profile)
        )


def fit_language_profiles(
    docs: DataFrame, profile_size: int = 1000
) -> LanguageProfiles:
    """Build a profile for each non-null ``lang`` from the full ``text`` of all its documents.

    Duplicate rows are each counted. Frequency ties are broken by length and then by code points.
    Counts are pre-aggregated map-side, so a dominant language does not skew the shuffle.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams = totals.withColumn("place", rank).filter(col("place") <= profile_size)
    entries = top_ngrams.limit(MAX_LANGUAGES * profile_size + 1).toArrow()

    languages = sorted(entries["lang"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, ngram_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_indices, language_indices] = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages, ngrams, ranks, profile_size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if there are
    no profiles. Ties go to the language that sorts first. Rows and other columns are preserved;
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.nearest(text, doc_profile_size) for text in texts.to_pylist()
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    result_col = unique_column_name(docs, "result")
    prediction = make_text_udf(predict, "lang_pred string, score double")(
        text_or_empty()
    )
    output_columns = {name: col(result_col)[name] for name in _PREDICTION_TYPE.names}
    return (
        docs.withColumn(result_col, prediction)
        .withColumns(output_columns)
        .drop(result_col)
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, each as code points packed into an integer, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    unigrams = np.where(is_letter, code_points, _SPACE_CODE_POINT)[keep_mask].astype(
        np.int64
    )
    bigrams = unigrams[:-1] << _BITS_PER_CHARACTER | unigrams[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | unigrams[2:]
    in_word = unigrams != _SPACE_CODE_POINT
    return count_values(
        np.concatenate((unigrams[in_word], bigrams, trigrams[in_word[1:-1]]))
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            text_chunks = (
                " ".join(texts[chunk].to_pylist())
                for chunk in iter_chunks(texts, _COUNT_CHUNK_BYTES)
            )
            ngrams, counts = map(np.concatenate, zip(*map(_count_ngrams, text_chunks)))
            unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(ngram_indices, counts).astype(np.int64)
            columns = {
                "lang": pa.repeat(language, len(unique_ngrams)),
                "gram": unique_ngrams,
                "n": totals,
            }
            yield pa.record_batch(columns)
