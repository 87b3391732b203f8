"""Every job with reference SQL, compared with DuckDB on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from quire.plans import growth_jobs, oracle_sql, passenger_jobs, text_jobs

JOBS = {
    **{name: getattr(text_jobs, name) for name in (
        "corpus_lines", "corpus_line_totals", "corpus_token_totals", "line_preview", "split_document_lines",
        "typed_tokens", "typed_token_preview", "token_counts", "word_counts", "token_counts_by_shard",
        "forward_pairs", "adjacent_pair_counts", "word_pair_counts", "number_word_pair_counts", "term_counts",
        "pair_distance_profile",
        "words_with_target_count", "word_pairs_with_target_count", "top_words", "top_number_word_pairs",
        "frequency_report", "frequency_report_sign_extra", "report_task_counts", "frequency_report_per_shard",
        "stripes_long_form", "stripe_top_neighbors", "pair_relative_frequency", "word_pair_pmi",
        "dialect_task_count_comparison", "report_term_articles")},
    **{name: getattr(growth_jobs, name) for name in (
        "corpus_growth_report", "growth_summary", "vocabulary_growth", "target_match_churn",
        "top_word_rank_changes", "late_file_report", "redelivered_files", "orphan_line_check",
        "latest_article_revisions", "article_token_totals", "top_words_per_article", "doc_headers_from_lines",
        "shard_sizes", "incremental_token_count_merge", "report_stability",
        "shard_vocabulary_overlap")},
    **{name: getattr(passenger_jobs, name) for name in (
        "latest_passenger_records", "passenger_preview", "median_age", "median_age_by_voyage",
        "above_median_passengers", "older_than_voyage_median", "fare_by_survival", "fare_by_survival_and_class",
        "survival_rate_by_class_and_sex", "voyage_fare_summary", "fare_difference_test", "travel_groups")},
}

TABLES = ("article_lines", "articles", "shards", "passengers", "voyages", "documents")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = _rows(JOBS[name](spark, sf001).collect())
    expected = _rows(duck.execute(getattr(oracle_sql, f"{name.upper()}_SQL")).fetchall())
    assert got == expected
