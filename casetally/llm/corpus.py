"""Corpus table schemas, and the id and label handling shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from casetally.sources.tables import table_path

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

_SAMPLE_HASH_RANGE = 1 << 52


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def deduplicate_docs(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, so that documents can be compared with each other.

    For duplicate ids, a row with the lexicographically greatest text is kept. Ids are normally
    unique, so scanning that column first usually avoids shuffling the text.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    max_text_row = max_by(struct("*"), coalesce("text", lit(""))).alias("row")
    return valid_docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic training sample of at most `max_rows` rows by hashing `key`."""
    uniform = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    return (
        df.filter(uniform * df.count() < max_rows).orderBy(uniform, key).limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_docs` labelled ids.

    `labels` has `doc_id` and `label`. Rows with a null in either are dropped, and the maximum label
    per id is used. The size limit allows a broadcast join, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = bounded_sample(valid_labels, "doc_id", max_docs)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
