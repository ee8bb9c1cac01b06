"""Prepare a corpus for training: toxic texts go, near copies go, secrets are masked, sources are mixed, texts are encoded.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame; all but
the last return the columns of ``docs``.  :func:`run` writes every result
as Parquet below the shared job folder and reads it for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestats.llm import bpe, jobs, mixing, near_duplicates, secrets, toxicity
from drivestats.llm.common import stored
from drivestats.tables import load_table

#: Columns that stages add for a while; documents have none of these names.
ROW, FOUND = "_pipeline_row", "_pipeline_found"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the severity model does not reject."""
    model = toxicity.labelled_sample(load_table(spark, tables, "documents"), load_table(spark, tables, "labels"))
    rest = F.struct(F.lit(0).alias(ROW), *[c for c in docs.columns if c != "text"])
    graded = toxicity.grade_toxicity(docs.select(rest.alias(FOUND), "text"), model).where(~F.col("toxic"))
    return graded.select(*[F.col("text") if c == "text" else F.col(FOUND)[c].alias(c) for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, so that NULL or repeated ids lose no document."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


def _by_row(keyed: DataFrame) -> DataFrame:
    """What the operators read of a document, named by its row."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text", "source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = _keyed(docs)
    copies = near_duplicates.near_duplicates(_by_row(keyed)).where("NOT kept").select(F.col("doc_id").alias(ROW))
    return keyed.join(copies, ROW, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    keyed = _keyed(docs)
    found = secrets.scan_secrets(_by_row(keyed)).where(F.size("spans") > 0).select(
        F.col("doc_id").alias(ROW), F.col("spans").alias(FOUND))
    text = F.when(F.col(FOUND).isNull(), F.col("text")).otherwise(secrets.masked(F.col("text"), F.col(FOUND)))
    return keyed.join(found, ROW, "left").withColumn("text", text).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    keyed = _keyed(docs)
    copies = mixing.mix_sources(mixing.document_sizes(_by_row(keyed))).where("copies > 0").select(
        F.col("doc_id").alias(ROW), F.sequence(F.lit(1), "copies").alias(FOUND))
    return keyed.join(copies, ROW).select(*docs.columns, F.explode(FOUND).alias(ROW)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of every document of the mix."""
    return bpe.encode_texts(docs, jobs.ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = load_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
