"""Corpus jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.llm import (
    archives,
    bpe,
    fill_in_middle,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    secrets,
    toxicity,
    vector_codes,
)
from drivestats.tables import load_table

#: Vocabulary file in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "documents")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    mixed = mixing.mix_sources(mixing.document_sizes(_documents(spark, tables)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC and report each record from the merged capture index."""
    return archives.capture_index(load_table(spark, tables, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts and positions."""
    return secrets.secret_digest(secrets.scan_secrets(_documents(spark, tables)))


def grade_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, from a model fitted on the labelled ones."""
    docs = _documents(spark, tables)
    model = toxicity.labelled_sample(docs, load_table(spark, tables, "labels"))
    return toxicity.grade_toxicity(docs.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    tokens = bpe.encode_texts(_documents(spark, tables), ranks_path())
    return bpe.token_digest(bpe.decode_texts(tokens, ranks_path()))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.quality_rules(_documents(spark, tables))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(load_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates_by_word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(_documents(spark, tables), width=2)


def remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that stand in earlier text."""
    return repeats.remove_repeats(_documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = load_table(spark, tables, "pages")
    texts = main_text.extract_main_text(pages, main_text.labeller_for(pages))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def compress_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every vector, its error and that of its label."""
    coded = vector_codes.compress_vectors(load_table(spark, tables, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that every document names."""
    return licenses.license_digest(licenses.scan_licenses(_documents(spark, tables)))


def fill_in_middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, as digests."""
    return fill_in_middle.example_digest(fill_in_middle.fill_in_middle(_documents(spark, tables)))
