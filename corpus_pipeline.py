"""From raw documents to a shuffled, tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the previous stage's full output. All but the last preserve the input columns, including
any extra ones. Every stage treats null text as empty and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from blocktime.llm.bpe import Vocabulary, encode_texts
from blocktime.llm.corpus import read_corpus_table, materialise_to_parquet
from blocktime.llm.exact_dedup import drop_exact_duplicates
from blocktime.llm.mixing import mix_sources, compute_sampling_rates
from blocktime.llm.near_dedup import drop_near_duplicates
from blocktime.llm.quality import drop_low_quality, fit_quality_model
from blocktime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike the high-quality examples in ``labels``. Keep all if there are none."""
    positive_labels = read_corpus_table(spark, sf_dir, "labels").filter("quality = 1")
    return drop_low_quality(docs, fit_quality_model(docs, positive_labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts sharing 80% of their five-word shingles and keep the smallest ID in each."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its volume.

    A document may be sampled several times or not at all, and its copies keep its ID.
    """
    return mix_sources(docs, compute_sampling_rates(docs), numbered=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and token count, keeping every row."""
    return (
        encode_texts(docs, Vocabulary.load())
        .withColumn("n_tokens", size("ids"))
        .drop("text")
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result to Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
