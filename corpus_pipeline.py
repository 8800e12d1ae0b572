"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last filters the documents and preserves their schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.llm.conventions import pack_with_checksums, read_corpus_table
from tellerwatch.llm.languages import LanguageModel, filter_by_language_score
from tellerwatch.llm.near_duplicates import drop_near_duplicates
from tellerwatch.llm.quality import filter_by_quality
from tellerwatch.sources.folders import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled languages and drop documents where none of them is dominant.

    Documents with null text or no letters are dropped. Rows with a null label are only excluded
    from training; with no labels at all, every row is kept. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and block sources whose documents mostly fail the rules.

    Null and empty texts are dropped. A null source is never blocked. Duplicate rows get the same
    result.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Rows with no words or a null id are kept. One row is kept for each duplicated id.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token ids into pieces and pack them into sequences that match the corpus source mix.

    Every row is packed. Null or empty text yields only the end-of-text token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
