"""Ready-made corpus jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each takes a session and the folder that holds the tables.  Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (byte_pairs, exact_duplicates, mixing, near_duplicates, quality, spelling_variants, token_alignment,
                         token_counts, token_store, top_scores, toxicity, vector_links)
from rowtide.llm.labelled import held_out
from rowtide.session import new_work_path, read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return _scored(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return _scored(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")), toxicity.THRESHOLD)


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, component and the one kept of each component."""
    return vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from every document."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: set size, component and the one kept of each component."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's tokens, as read back from a token store written first."""
    path = new_work_path(spark, "token-store")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    found = byte_pairs.encode_and_decode(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all other vectors."""

    def whole(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))  # null for infinite and NaN

    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return top_scores.top_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents equal but for white space: the one that stays, and how many there are."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common its correspondences are."""
    return token_alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                            _tokenizer("piece_bpe_32k.model"))


def spelling_variant_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their near words, and the frequent form that each is a variant of."""
    return spelling_variants.spelling_variants(read_table(spark, tables_dir, "documents"))
