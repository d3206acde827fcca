"""End-to-end tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from statistics import mean
from unittest import mock

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casetally.llm import jobs, latent
from casetally.llm.bpe import TokenizerFile
from casetally.llm.corpus import TABLES
from casetally.sources.workspace import materialise
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_prose
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    scale_dir,
)


def write_corpus(output_dir, **tables) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.url_verdicts])
def test_job_matches_reference_sql(spark, sample_dir, job):
    query = getattr(jobs, f"{job.__name__.upper()}_SQL")
    assert_matches_sql(job(spark, sample_dir), query, sample_dir)


def test_quality_rules_match_labels(spark, sample_dir):
    report = collect_by_id(jobs.quality_report(spark, sample_dir))
    for doc_id, is_good in column_by_id(sample_dir, "labels", "quality").items():
        assert report[doc_id].kept == (is_good and not report[doc_id].base_failed)


def test_resampling_selects_high_quality_held_out_documents(
    spark, sample_dir, tmp_path
):
    labels = column_by_id(sample_dir, "labels", "quality")
    texts = column_by_id(sample_dir, "documents", "text")
    train_labels = [(doc_id, label) for doc_id, label in labels.items() if doc_id % 3]
    data_dir = write_corpus(tmp_path, documents=texts.items(), labels=train_labels)
    results = collect_by_id(jobs.quality_resample(spark, data_dir))
    is_correct = [
        results[doc_id].selected == label
        for doc_id, label in labels.items()
        if doc_id % 3 == 0
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_labels(spark):
    data_dir = scale_dir("sf0.1")
    scores = collect_by_id(jobs.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    is_toxic, is_good = (
        column_by_id(data_dir, "labels", name) for name in ("toxic", "quality")
    )
    held_out = [
        row for doc_id, row in scores.items() if row.held_out and doc_id in is_toxic
    ]
    toxic_rows = [row for row in held_out if is_toxic[row.doc_id]]
    assert mean(is_toxic[row.doc_id] for row in held_out if row.predicted) >= 0.95
    assert mean(row.predicted for row in toxic_rows if is_good[row.doc_id]) >= 0.98
    # Some low-quality documents are labelled toxic even though no abusive words remain in them.
    assert mean(row.predicted for row in toxic_rows) >= 0.9


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    def normalise(texts: dict) -> dict:
        return {
            key: " ".join(re.findall(r"[^\W_]+", text.lower()))
            for key, text in texts.items()
        }

    items, texts = (
        normalise(column_by_id(sample_dir, t, "text"))
        for t in ("benchmark", "documents")
    )
    flagged_df = jobs.benchmark_leaks(spark, sample_dir).filter("contaminated")
    expected = [
        (doc_id, item_id)
        for doc_id in sorted(texts)
        for item_id, item in items.items()
        if item in texts[doc_id]
    ]
    assert collect_sorted_rows(flagged_df, "doc_id", "item_id") == expected


def test_digest_columns(spark, tmp_path):
    # The token is a dummy test value.
    passage = random_prose(random.Random(1), 2)
    secret = "token=" + "0f" * 16
    texts = {1: f"é {secret}", 2: passage, 3: f"<{passage}>", 4: None}
    data_dir = write_corpus(tmp_path, documents=texts.items())

    secrets = collect_by_id(jobs.secret_report(spark, data_dir))
    assert secrets[1][:5] == (1, 1, 0, 1, sha256("assign:2:40,hex:8:40"))
    assert secrets[1].spans == "assign:2:40,hex:8:40,random:8:40"
    assert secrets[4][:6] == (4, 0, 0, 0, sha256(""), "")

    repeats = collect_by_id(jobs.repeated_bytes(spark, data_dir))
    assert repeats[3] == (3, len(passage) + 2, len(passage), 1, sha256("<>"))
    assert repeats[4] == (4, 0, 0, 0, sha256(""))

    tokenizer = Tokenizer.from_str(TokenizerFile(spark).content)
    for doc_id, row in collect_by_id(jobs.token_digests(spark, data_dir)).items():
        ids = tokenizer.encode(text := texts[doc_id] or "").ids
        assert row == (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    all_jobs = [corpus_pipeline.run, *jobs.JOBS.values()]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), all_jobs))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(2)
    clean, original, item, leak_prefix, secret_prefix = (
        random_prose(rng, n) for n in (5, 12, 3, 6, 4)
    )
    # The password is a dummy test value.
    texts = [clean, f"Home | News | Shop\n{original}", original.replace(".", "!", 1)]
    texts += [
        "SALE!! " * 30,
        f"{leak_prefix} {item}",
        f"{secret_prefix} password=hunter2hunter2 end.",
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=[(1, item)])

    tokenizer = Tokenizer.from_str(TokenizerFile(spark).content)
    tokenised = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in tokenised} == {
        0: clean,
        1: original,
        5: f"{secret_prefix} [SECRET] end.",
    }
    assert all(row.round_trips for row in tokenised)


def test_pipeline_fits_latent_space_on_all_documents(spark, tmp_path):
    rng = random.Random(4)
    texts = [random_prose(rng, 2) for _ in range(2_500)]
    docs = make_df(spark, TABLES["documents"], enumerate(texts))
    data_dir = write_corpus(tmp_path, benchmark=[(1, texts[0])])
    with mock.patch.object(
        latent, "right_singular_vectors", wraps=latent.right_singular_vectors
    ) as svd_spy:
        clean_docs = collect_by_id(
            corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir)
        )
    assert sorted(clean_docs) == list(range(1, len(texts)))
    assert svd_spy.call_args.args[0].count() == len(texts) + 1


def test_decontamination_leaves_no_basis_copies_in_shuffle_files(spark, tmp_path):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[str]:
        local_dirs = map(Path, disk_manager.localDirsString())
        return {
            path.name
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*")
        }

    rng = random.Random(5)
    texts = [random_prose(rng, 20) for _ in range(200)]
    docs = make_df(spark, TABLES["documents"], enumerate(texts))
    data_dir = write_corpus(tmp_path, benchmark=[(1, texts[0])])
    files_before = list_shuffle_files()
    assert (
        corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir).count()
        == len(texts) - 1
    )
    assert (
        sum(
            disk_manager.getFile(name).length()
            for name in list_shuffle_files() - files_before
        )
        < 1 << 20
    )


@pytest.mark.parametrize(
    "stage, n_left", list(zip(dict(corpus_pipeline.STAGES), (3, 10, 11, 11, 11)))
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, stage, n_left
):
    text = random_prose(random.Random(3), 4)
    rows = [(doc_id, text, None, None, len(text)) for doc_id in (None, -1, -1)]
    extra_cols = "kept INT, component_id INT, leaks INT, secrets INT, decoded INT"
    docs = make_df(
        spark,
        f"{TABLES['documents']}, {extra_cols}",
        rows + list(enumerate(EDGE_CASE_TEXTS)),
    )
    result_df = materialise(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, write_corpus(tmp_path))
    )
    assert result_df.count() == n_left
    assert (
        stage == "bpe"
        or result_df.dtypes == make_df(spark, TABLES["documents"], []).dtypes
    )
