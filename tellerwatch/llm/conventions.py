"""Table readers, holdout splits and tokenizer settings shared by the corpus jobs and pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm.packing import pack_documents
from tellerwatch.llm.tokenizing import read_tokenizer
from tellerwatch.sources.tables import get_table_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(get_table_folder(spark, data_dir, name).path)


def is_held_out(num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the holdout fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)


def pack_with_checksums(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences that each match the corpus source mix.

    Returns one row per document piece, with a CRC32 checksum of its token ids.
    """
    tokenizer = read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs_df, tokenizer, PACKING_END_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
