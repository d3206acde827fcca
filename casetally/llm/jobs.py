"""Jobs that run each operator on a directory of corpus tables, returning one row per input row.

Where a job can be fully expressed in SQL, it is followed by a DuckDB query for its default options.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    to_json,
    transform,
)

from casetally.llm.bpe import TokenizerFile, encode_texts
from casetally.llm.corpus import labelled_sample, read_corpus_table
from casetally.llm.decontamination import find_leaks
from casetally.llm.expressions import typed_literal
from casetally.llm.importance import gumbel_top_k, importance_weights
from casetally.llm.jaccard import JaccardJoin
from casetally.llm.licences import UNKNOWN, find_licences, train_licence_model
from casetally.llm.line_rules import clean_corpus
from casetally.llm.markov import generate_training_samples, train_randomness_model
from casetally.llm.repeats import remove_duplicate_substrings
from casetally.llm.secret_scan import LEARNT_KIND, PATTERNS, find_secrets
from casetally.llm.shingles import Similarity
from casetally.llm.toxicity import learn_lexicon, score_toxicity
from casetally.llm.urls import apply_url_rules

# Default URL rules. Each is an action followed by a host and a path prefix.
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def _lower_ascii_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the underlying metrics."""
    return clean_corpus(_texts(spark, data_dir)).drop("text", "clean_text")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return JaccardJoin(
        _texts(spark, data_dir), Similarity(threshold, shingle_words)
    ).components()


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_lower_ascii_sql("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS via FROM sizes
    UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = via
)
SELECT doc_id, size AS n_shingles, min(via) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with evidence for each document's best match."""
    leaks = find_leaks(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    best_match = get(
        "leaks", array_position("leaks.lcs_share", array_max("leaks.lcs_share")) - 1
    )
    evidence = [
        best_match[name].alias(name)
        for name in ("item_id", "lcs_share", "answer_found")
    ]
    return leaks.select(
        "doc_id", "contaminated", _array_size("leaks").alias("n_items"), *evidence
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = _texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    lexicon = learn_lexicon(
        docs, labels.filter(~is_held_out).withColumnRenamed("toxic", "label")
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        _array_size("hits").alias("n_hits"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        _texts(spark, data_dir), TokenizerFile(spark, tokenizer), decode=True
    )
    token_ids_csv = btrim(to_json("token_ids"), lit("[]"))
    return encoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_resample(
    spark: SparkSession,
    data_dir: str,
    share: float | None = None,
    max_target_docs: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Use importance resampling to select documents that resemble those labelled high quality.

    `share` is the sampling fraction. It defaults to the fraction of labelled documents that are
    high quality, so that sampling acts as a quality filter, or to 1.0 if there are no labels.
    """
    docs = _texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    is_high_quality = col("label") == 1
    if share is None:
        share = labels.agg(
            coalesce(avg(is_high_quality.cast("int")), lit(1.0))
        ).first()[0]
    target_docs = labelled_sample(docs, labels.filter(is_high_quality), max_target_docs)
    weighted_docs = importance_weights(docs, target_docs).drop("text")
    return gumbel_top_k(weighted_docs, round(share * docs.count()), seed)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, with spans formatted as `kind:start:end`.

    `base_sha256` is a digest of the pattern-matched spans and is independent of the trained model.
    """
    docs = _texts(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return _array_size(F.filter("secrets", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    pattern_spans = F.filter("secrets", lambda span: span.kind != LEARNT_KIND)
    return find_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(count_secrets(kind) for kind in PATTERNS if kind != LEARNT_KIND),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(LEARNT_KIND),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licence families, the first such family, and all notices."""
    docs = _texts(spark, data_dir)
    families = array_distinct(
        F.filter("notices", lambda notice: notice.confirmed).family
    )
    return find_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        coalesce(get(families, 0), lit(UNKNOWN)).alias("licence"),
        families.alias("families"),
        "notices",
    )


def repeated_bytes(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Count each document's bytes that duplicate earlier documents, and hash the remainder."""
    return remove_duplicate_substrings(_texts(spark, data_dir), width).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Mark each page as allowed or blocked using rules such as `block example.org/es/`."""
    lines = spark.range(1, numPartitions=1).select(
        explode(typed_literal(rules, "array<string>"))
    )
    fields = (
        regexp_extract("col", r"^(\w+) +([^/]+)(.*)", group_idx)
        for group_idx in (1, 2, 3)
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, lines.select(*fields).toDF("action", "host", "path")
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written_host,
        {_lower_ascii_sql("written_host")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules AS (
    SELECT unnest(regexp_extract(line, '([a-z]+) ([^/]+)(.*)', ['action', 'domain', 'start']))
    FROM unnest({list(URL_RULES)}) AS lines(line)
)
SELECT page_id, host, path, domain || start AS rule, coalesce(action, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

JOBS = {
    job.__name__: job
    for job in (
        quality_report,
        near_duplicate_groups,
        benchmark_leaks,
        toxicity_scores,
        token_digests,
        quality_resample,
        secret_report,
        licence_report,
        repeated_bytes,
        url_verdicts,
    )
}


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")
