"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate, mask secrets and tokenise.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last return the documents table schema, with `n_chars` matching the updated text; extra
input columns are dropped. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from casetally.llm.bpe import TokenizerFile, encode_texts
from casetally.llm.corpus import read_corpus_table
from casetally.llm.decontamination import find_leaks
from casetally.llm.jaccard import JaccardJoin
from casetally.llm.line_rules import clean_corpus
from casetally.llm.markov import generate_training_samples, train_randomness_model
from casetally.llm.secret_scan import find_secrets, redact_spans
from casetally.sources.workspace import materialise_and_release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty texts."""
    valid_docs = clean_corpus(docs.select(*COLUMNS)).filter("kept")
    return _with_text(valid_docs, col("clean_text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per duplicated id.

    Documents with no words or a null id are never treated as duplicates and are retained.
    """
    return JaccardJoin(docs.select(*COLUMNS)).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    scanned = find_leaks(
        docs.select(*COLUMNS), read_corpus_table(spark, data_dir, "benchmark")
    )
    return scanned.filter(~col("contaminated")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with `[SECRET]`. All rows are retained, and null texts stay null."""
    scanned = find_secrets(
        docs.select(*COLUMNS), train_randomness_model(generate_training_samples(docs))
    )
    return _with_text(scanned, redact_spans(col("text"), col("secrets")))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text, treating null as empty."""
    return encode_texts(
        docs.select(*COLUMNS), TokenizerFile(spark), decode=True
    ).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's output is materialised as Parquet in the shared directory, so losing an executor
    requires recomputing at most part of one stage.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_and_release(stage(spark, docs, data_dir))
    return docs


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_docs = docs.withColumn("text", text)
    return updated_docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *COLUMNS
    )
