"""Tests for the predefined queries and the corpus pipeline on sample and edge-case tables."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from hingeworks.llm import queries
from hingeworks.storage.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, data_folder, create_df


@pytest.fixture(scope="module")
def sample() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def docs(spark, sample) -> list:
    return collect_sorted_by_id(queries.read_documents(spark, sample))


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_nearest_vectors_match_reference_sql(spark, sample):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample), queries.NEAREST_VECTORS_SQL, sample
    )


def test_near_duplicates_match_reference_sql(spark, sample):
    groups_df = queries.group_near_duplicates(spark, sample)
    assert_matches_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, sample)


def test_tokenization_and_sharding_preserve_text(spark, sample, docs):
    digests = [sha256(doc.text) for doc in docs]
    tokenized = collect_sorted_by_id(queries.tokenize_documents(spark, sample))
    assert [row.decoded_sha256 for row in tokenized] == digests
    assert [
        row.text_sha256
        for row in collect_sorted_by_id(queries.shard_documents(spark, sample))
    ] == digests


def test_language_model_trains_only_on_training_split(spark, sample, docs):
    rows = collect_sorted_by_id(queries.score_documents(spark, sample))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % d.doc_id) % 7 == 2 for d in docs
    ]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mix_meets_every_target(spark, sample, docs):
    rows = collect_sorted_by_id(queries.mix_sources(spark, sample))
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    assert [row.size for row in rows] == [len(words_of(doc.text)) for doc in docs]
    assert all(abs(words_by_source[row.source] - row.target) <= 0.5 for row in rows)
    assert all(row.taken <= 3 * row.size for row in rows)


def test_license_mentions_match_regex_search(spark, sample, docs):
    pattern = re.compile(
        "(?<= )(gnu general public license|apache license|cc by|mit license) "
    )
    rows = collect_sorted_by_id(queries.document_licenses(spark, sample))
    for doc, row in zip(docs, rows, strict=True):
        text = re.sub(
            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", f" {' '.join(words_of(doc.text))} "
        )
        starts = [text.count(" ", 1, match.start()) for match in pattern.finditer(text)]
        assert row.n_base == len(starts) and row.n_words == text.count(" ") - 1
        assert row.first_word == min(starts, default=None)
        assert row.last_word == max(starts, default=None)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert {"gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} <= {row.labels for row in rows}


def test_language_id_is_accurate_on_held_out_documents(spark, sample, docs):
    rows = collect_sorted_by_id(queries.document_languages(spark, sample))
    correct = [
        row.lang_pred == doc.lang for doc, row in zip(docs, rows) if row.held_out
    ]
    assert sum(correct) / len(correct) > 0.96


def test_each_pipeline_stage_transforms_its_input(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    junk_df = create_df(spark, DOCUMENT_SCHEMA, [(-1, "12 34 !!", "en", "src0", 8)])
    results = [docs_df.union(junk_df)]
    for name, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], sample), name))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    raw, identified, deduplicated, mixed, encoded = (df.collect() for df in results)
    assert 0.98 * len(raw) < len(identified) and all(
        row.doc_id >= 0 for row in identified
    )
    assert (
        len({row.text for row in deduplicated}) == len(deduplicated) < len(identified)
    )
    assert {row.doc_id for row in mixed} < {row.doc_id for row in deduplicated}
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (deduplicated, mixed)
    )
    assert abs(words_after - words_before) <= 10 and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert Counter(row.decoded_sha256 for row in encoded) == Counter(
        sha256(r.text) for r in mixed
    )


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (n, generate_text(rng, 30), "aa", "web", 0) for n in (None, *range(20, 40))
    ] * 2
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "1 AS score", "2 AS epoch", "3 AS kept"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert encoded and all(row.n_tokens > 0 for row in encoded)
    assert {row.doc_id for row in encoded}.isdisjoint({0, 1, 2, 5, 8})


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
