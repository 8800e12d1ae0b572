"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm import warc
from tellerwatch.llm.bpe import BytePairTokenizer
from tellerwatch.llm.conventions import (
    BYTE_TOKENIZER,
    is_held_out,
    pack_with_checksums,
    read_corpus_table,
)
from tellerwatch.llm.languages import LanguageModel
from tellerwatch.llm.licences import scan_licences
from tellerwatch.llm.minmax import SimilaritySettings
from tellerwatch.llm.near_duplicates import find_near_duplicates
from tellerwatch.llm.neighbours import VectorIndex
from tellerwatch.llm.ngram_scoring import score_documents
from tellerwatch.llm.quality import evaluate_quality
from tellerwatch.llm.tokenizing import read_tokenizer
from tellerwatch.llm.urls import (
    ALLOW,
    BLOCK,
    Reputation,
    UrlRule,
    evaluate_urls,
    url_path,
)
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import resolve_output_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% four-word shingle similarity, keeping the first of each."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    return pack_with_checksums(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages with a model trained on three quarters of the corpus."""
    docs_df = read_corpus_table(spark, data_dir)
    held_out = is_held_out(4)
    prediction = LanguageModel.fit(docs_df.filter(~held_out)).identify(spark, "text")
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "array_join(found.languages, ',') AS languages",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    Reputation is fitted on pages joined to labels by the document id at the end of the URL path.
    A page counts as bad if its document is labelled low-quality or toxic.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:\.html|/)?\z", 1).try_cast(
        "bigint"
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "CAST(doc_id AS bigint)", "quality = 0 OR toxic = 1 AS is_bad"
    )
    labelled_urls_df = join_skewed(
        pages_df.select("url", doc_id.alias("doc_id")).dropna(), labels_df, ["doc_id"]
    )
    return evaluate_urls(pages_df, Reputation.fit(labelled_urls_df), URL_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``<output>/archives``, then read back and describe the records."""
    chunks = warc.pages_to_chunks(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_archives(
        chunks, resolve_output_folder(spark, output), "archives"
    )
    return warc.describe_records(warc.read_chunks(archives))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six sevenths of the corpus."""
    return score_documents(read_corpus_table(spark, data_dir), is_held_out(7))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the k nearest neighbours of those whose id is divisible by 100."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.fit(embeddings_df, k).search(
        embeddings_df.filter("vec_id % 100 = 0"), k
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that fail or whose source mostly fails."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the matching sentences."""
    joined_columns = {
        name: F.array_join(name, " ") for name in ("licences", "sentence_ids")
    }
    return scan_licences(read_corpus_table(spark, data_dir)).withColumns(joined_columns)


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the ids and decoded text."""
    tokenizer = BytePairTokenizer(spark, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    docs_df = read_corpus_table(spark, data_dir)
    return docs_df.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )
