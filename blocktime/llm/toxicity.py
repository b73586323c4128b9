"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

The probability that a text's grade exceeds ``k`` is ``sigmoid(w . x - threshold[k])``, with one
weight vector shared by all the ordered thresholds. The sparse features ``x`` are log-scaled term
frequencies of words and of their four- to six-character prefixes, which act as language-independent
stems. Only terms that are clearly more frequent in toxic texts get a weight, and weights are
non-negative, so adding harmless vocabulary cannot offset an insult.

The model is fitted on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from blocktime.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    count_values,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    split_words,
    make_text_udf,
)
from blocktime.llm.corpus import (
    materialise_to_parquet,
    unique_column_name,
    text_or_empty,
)
from blocktime.llm.descent import minimise_with_adam, sigmoid

# Upper limits on the training sample size and the vocabulary size.
MAX_EXAMPLES = 30_000
MAX_TERMS = 512

_STEM_LENGTHS = (4, 5, 6)
# Smoothing added to each text's word count, so that one word cannot dominate a very short text.
_PADDING_WORDS = 20
_PREDICTION_SCHEMA = "toxic boolean, p_toxic double, grade int, severity double"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Ordinal regression model with one weight per term and ascending grade thresholds."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and threshold ``k``."""
        rows, columns, values = _extract_features(texts, self.terms)
        scores = np.bincount(rows, values * self.weights[columns], len(texts))
        return sigmoid(scores[:, None] - self.thresholds)


def sample_examples(
    docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``most`` labelled documents by id hash, with their ``text`` and ``grade``.

    Grade 0 means harmless. Labels with a null id or a null or negative grade are ignored. Rows are
    deduplicated by id, keeping the highest grade and the text that sorts last.
    """
    max_grades = labels.filter("doc_id IS NOT NULL AND grade >= 0").groupBy("doc_id")
    max_grades = max_grades.agg(F.max("grade").cast("int").alias("grade"))
    sampled_labels = max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(most)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialise_to_parquet(
        examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text")), "examples"
    )


def select_terms(
    examples: DataFrame, most: int = MAX_TERMS, min_llr: float = 2.5
) -> list[str]:
    """Select up to ``most`` terms that best predict a grade above 0, by log-likelihood ratio (LLR).

    A term needs an LLR above ``min_llr``, and most of its total frequency must come from toxic
    texts. A trailing space marks a term as a whole word.
    """
    (toxic_rate,) = examples.agg(avg((col("grade") > 0).cast("double"))).first()
    if toxic_rate is None or not 0 < toxic_rate < 1:
        return []
    term_sums = examples.mapInArrow(
        _aggregate_by_term, "term string, toxic double, clean double"
    )
    term_sums = term_sums.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = greatest("clean", lit(1e-9))
    total = toxic + clean
    llr = toxic * log(toxic / (total * toxic_rate)) + clean * log(
        clean / (total * (1 - toxic_rate))
    )
    candidates = term_sums.filter(
        (toxic / total > max(toxic_rate, 0.5)) & (llr > min_llr)
    )
    return [row.term for row in candidates.orderBy(F.round(-llr, 6), "term").take(most)]


def grade_by_density(
    examples: DataFrame,
    terms: Sequence[str],
    bin_edges: Sequence[float] = (0.025, 0.06),
) -> DataFrame:
    """Convert binary toxicity labels to ordinal grades by binning term density.

    Density is the fraction of a text's words that match one of ``terms``. A toxic example gets
    grade 1 plus the number of ``bin_edges`` its density reaches. Grade 0 is unchanged.
    """

    def compute_density(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        matches = pc.is_in(_extract_terms(words.distinct), pa.array(terms, pa.string()))
        is_match = np.asarray(matches).reshape(len(_STEM_LENGTHS) + 1, -1).any(axis=0)
        match_counts = np.bincount(words.owners, is_match[words.codes], len(texts))
        return pa.array(
            match_counts / np.bincount(words.owners, minlength=len(texts)).clip(min=1)
        )

    density = make_text_udf(compute_density, "double")("text")
    grade = sum(((density >= edge).cast("int") for edge in bin_edges), lit(1))
    return examples.withColumn("grade", when(col("grade") > 0, grade).otherwise(0))


def fit_toxicity_model(
    examples: DataFrame, terms: Sequence[str], l1_penalty: float = 0.2
) -> ToxicityModel:
    """Fit the model to a bounded sample by maximum likelihood with L1 regularisation.

    If the sample is empty or has no toxic examples, the model scores every text as harmless.
    """

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            rows, columns, values = _extract_features(docs["text"], terms)
            lengths = np.bincount(rows, minlength=len(docs))
            arrays = [columns.astype(np.int32), values.astype(np.float32)]
            arrays = [to_list_array(items, lengths) for items in arrays]
            yield pa.record_batch(
                [docs["grade"], *arrays], ["grade", "columns", "values"]
            )

    encoded = examples.mapInArrow(
        encode_features, "grade int, columns array<int>, values array<float>"
    )
    grades, columns, values = (c.combine_chunks() for c in encoded.toArrow().columns)
    grades = grades.to_numpy()
    rows = pc.list_parent_indices(columns).to_numpy()
    columns, values = columns.flatten().to_numpy(), values.flatten().to_numpy()
    if not grades.any():
        return ToxicityModel([], np.zeros(0), np.array([np.inf]))
    features = rows, columns, values
    return ToxicityModel(
        list(terms), *_maximise_likelihood(features, grades, len(terms), l1_penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full ``text`` and add ``toxic``, ``p_toxic``, ``grade`` and ``severity`` columns.

    ``severity`` is the expected grade and ``grade`` is the median. ``p_toxic`` is the probability
    of a grade above 0, and ``toxic`` is true when it exceeds 0.5. Null text is scored as empty text,
    which has no terms. Existing columns with these names are overwritten; all rows and other
    columns are preserved.
    """
    output_columns = ["toxic", "p_toxic", "grade", "severity"]

    def predict(texts: pa.Array) -> pa.Array:
        p_above = model.chances_above(texts)
        grades = (p_above > 0.5).sum(axis=1, dtype=np.int32)
        predictions = [grades > 0, p_above[:, 0], grades, p_above.sum(axis=1)]
        return pa.StructArray.from_arrays(predictions, output_columns)

    result_column = unique_column_name(docs, "result")
    scored = docs.withColumn(
        result_column, make_text_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())
    )
    return scored.withColumns(
        {name: col(result_column)[name] for name in output_columns}
    ).drop(result_column)


def _maximise_likelihood(
    features: tuple[np.ndarray, ...],
    grades: np.ndarray,
    n_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised log-likelihood."""
    (rows, columns, values), n_thresholds = features, grades.max()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the loss gradient for ``params``: first threshold, threshold gaps, weights."""
        cutpoints = np.concatenate(
            ([-np.inf], np.cumsum(params[:n_thresholds]), [np.inf])
        )
        scores = np.bincount(rows, values * params[n_thresholds:][columns], len(grades))
        p_below = sigmoid(cutpoints[grades] - scores)
        p_above = sigmoid(scores - cutpoints[grades + 1])
        gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
        cutpoint_grad = np.bincount(grades, p_below + gap_term, n_thresholds + 2)
        cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, n_thresholds + 2)
        weight_grad = (
            np.bincount(columns, values * (p_above - p_below)[rows], n_features)
            + l1_penalty
        )
        return np.concatenate(
            (np.cumsum(cutpoint_grad[n_thresholds:0:-1])[::-1], weight_grad)
        )

    initial_params = np.concatenate((np.ones(n_thresholds), np.zeros(n_features)))
    lower_bounds = np.concatenate(
        ([-np.inf], np.full(n_thresholds - 1, 1e-3), np.zeros(n_features))
    )
    params = minimise_with_adam(compute_gradient, initial_params, lower_bounds)
    return params[n_thresholds:], np.cumsum(params[:n_thresholds])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, running the slow regex on distinct tokens."""
    tokens = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+", " "
    )
    subtokens = split_words(normalised.cast(pa.string()))
    counts = np.bincount(subtokens.owners, minlength=len(normalised))
    positions = expand_ranges(
        lengths_to_offsets(counts)[tokens.codes], counts[tokens.codes]
    )
    doc_indices = np.repeat(tokens.owners, counts[tokens.codes])
    return TokenizedTexts(subtokens.distinct, subtokens.codes[positions], doc_indices)


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all whole-word terms, then the stems of each length (null if a word is too short)."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(words, "", " "), *stems])


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, ...]:
    words = _tokenize(texts)
    return _compute_term_frequencies(
        words, pc.index_in(_extract_terms(words.distinct), pa.array(terms, pa.string()))
    )


def _compute_term_frequencies(
    words: TokenizedTexts, term_columns: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return log-scaled term frequencies as sparse COO arrays: rows, columns and values.

    ``term_columns`` holds each term's feature index, or null if the term has none.
    """
    packed_indices = []
    for columns in (
        term_columns.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    ):
        columns = columns[words.codes]
        packed_indices.append(words.owners[columns >= 0] << 32 | columns[columns >= 0])
    packed_indices, counts = count_values(np.concatenate(packed_indices))
    rows, columns = np.divmod(packed_indices, 1 << 32)
    percentages = 100 * counts / (np.bincount(words.owners)[rows] + _PADDING_WORDS)
    return rows, columns, np.log1p(percentages)


def _aggregate_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"], 2**21)
    ):
        words = _tokenize(docs["text"])
        terms = _extract_terms(words.distinct).dictionary_encode()
        rows, columns, values = _compute_term_frequencies(words, terms.indices)
        is_toxic = docs["grade"].to_numpy()[rows] > 0
        sums = np.bincount(
            2 * columns + is_toxic, values, 2 * len(terms.dictionary)
        ).astype(float)
        yield pa.record_batch(
            {"term": terms.dictionary, "toxic": sums[1::2], "clean": sums[::2]}
        )
