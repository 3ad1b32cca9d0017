"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from shelfledger.llm.embedding_dedup import near_duplicate_vectors
from shelfledger.llm.language_id import LanguageModel
from shelfledger.llm.line_dedup import dedup_lines
from shelfledger.llm.mixing import SourceMix, cyclic_weights
from shelfledger.llm.packing import pack_sequences
from shelfledger.llm.quality_classifier import Featurizer, QualityClassifier
from shelfledger.llm.quality_rules import evaluate_documents
from shelfledger.llm.simhash import find_near_duplicate_groups
from shelfledger.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from shelfledger.llm.warc.reader import read_archive
from shelfledger.llm.warc.writer import write_archive
from shelfledger.sources import files
from shelfledger.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))

URL_RULES = (
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
)

QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its duplicate group, and whether it is kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks_df = pack_sequences(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return (
        SourceMix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
        .report()
        .drop("budget")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest document id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    ).drop("key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rule-labelled URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored_df = QualityClassifier.fit(
        docs, labels, Featurizer(metadata=("n_chars",))
    ).score(docs)
    prediction = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility, quality filter result and rejection reason."""
    evaluated_df = evaluate_documents(read_table(spark, data_dir, "documents"))
    first_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return evaluated_df.select(
        *first_cols, *evaluated_df.drop(*first_cols, "key").columns
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in scratch space by default) and read back the record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).drop("payload")
