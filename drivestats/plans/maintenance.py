"""Maintenance of saved document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from drivestats.operators.saved import dedupe_documents, dedupe_report
from drivestats.sources.documents import save_documents


def dedupe_collections(
    saved_daily: DataFrame,
    saved_models: DataFrame,
    saved_vaults: DataFrame,
    out_root: str,
    database: str = "spark",
) -> DataFrame:
    """Rewrite the three collections without append-mode copies.

    Each collection is written to ``out_root`` (document sink, overwrite)
    keeping the smallest ``doc_id`` of each group of copies.  Returns the
    per-run report of documents, kept and removed.
    """
    for name, saved in (("query_1", saved_daily), ("query_2_1", saved_models), ("query_2_2", saved_vaults)):
        save_documents(dedupe_documents(saved), out_root, name, mode="overwrite", database=database)
    return dedupe_report(saved_daily, saved_models, saved_vaults)
