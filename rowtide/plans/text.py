"""Keyword jobs over lines of text files (corpus_lines: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import text
from rowtide.operators.failures import classify_failures
from rowtide.session import read_table


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every corpus line with their positions."""
    return text.tokenize(corpus_lines(spark, tables_dir), keep=["file_name", "line_no"])


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the corpus that are exactly one of the keywords."""
    return text.keyword_filter(tokenize(spark, tables_dir), text.TECH_KEYWORDS)


def failure_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry, ignore or fail for every failed index write (bulk_failures)."""
    return classify_failures(read_table(spark, tables_dir, "bulk_failures"))


# Expected-result SQL (DuckDB) for the token and failure jobs.
TOKENIZE_SQL = """
SELECT file_name, line_no, (generate_subscripts(toks, 1) - 1)::INT AS token_index, unnest(toks) AS token
FROM (SELECT file_name, line_no, list_filter(string_split(value, ' '), lambda x: x <> '') AS toks FROM corpus_lines)
"""
KEYWORD_FILTER_SQL = "SELECT * FROM (" + TOKENIZE_SQL + ") WHERE token IN (" + ", ".join(
    "'" + k + "'" for k in text.TECH_KEYWORDS) + ")"
FAILURE_DISPOSITIONS_SQL = """
SELECT action_id,
  CASE WHEN len(list_filter(causes, lambda c: suffix(split_part(c, ': ', 1), 'EsRejectedExecutionException'))) > 0
         THEN 'retry'
       WHEN len(list_filter(causes, lambda c: suffix(split_part(c, ': ', 1), 'SocketTimeoutException'))) > 0
         THEN 'ignore'
       ELSE 'fail' END AS disposition
FROM bulk_failures
"""
