"""Document collections: one document per result row.

Two backends:

* ``json`` (default): a collection is a JSON Lines folder
  ``<root>/<database>/<collection>``.  Overwrite replaces the folder,
  append adds new part files, so writing twice in append mode holds two
  copies of every document, as a document store would.
* ``mongodb``: Spark's MongoDB connector (``format("mongodb")`` with
  ``database`` and ``collection`` options).  The connector is not bundled;
  pass its connection settings through ``options`` and add the package
  to the session.

Reading always applies the collection's schema, since JSON inference
would reorder fields and widen INT to BIGINT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODES = ("overwrite", "append")


def collection_path(root: str, collection: str, database: str = "spark") -> str:
    return f"{root.rstrip('/')}/{database}/{collection}"


def save_documents(
    df: DataFrame,
    root: str,
    collection: str,
    mode: str = "overwrite",
    database: str = "spark",
    backend: str = "json",
    options: dict[str, str] | None = None,
) -> None:
    """Save ``df`` as collection ``collection``, in overwrite or append mode."""
    if mode not in MODES:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    if backend == "mongodb":
        writer = df.write.format("mongodb").mode(mode).option("database", database).option("collection", collection)
        writer.options(**(options or {})).save()
    elif backend == "json":
        df.write.mode(mode).options(**(options or {})).json(collection_path(root, collection, database))
    else:
        raise ValueError(f"backend must be 'json' or 'mongodb', not {backend!r}")


def load_documents(
    spark: SparkSession,
    root: str,
    collection: str,
    schema: T.StructType,
    database: str = "spark",
    backend: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read collection ``collection`` back with ``schema``."""
    if backend == "mongodb":
        reader = spark.read.format("mongodb").schema(schema).option("database", database).option("collection", collection)
        return reader.options(**(options or {})).load()
    if backend != "json":
        raise ValueError(f"backend must be 'json' or 'mongodb', not {backend!r}")
    return spark.read.schema(schema).options(**(options or {})).json(collection_path(root, collection, database))
