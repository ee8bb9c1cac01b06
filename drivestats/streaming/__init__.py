"""Structured Streaming versions of the failure queries and of ingest.

Landed files are read with :func:`landed_stream` as they arrive.  Every
query keeps its progress in a checkpoint folder, so a stopped query
restarted on the same folders resumes where it left off, with no row
counted twice or lost.  None uses a watermark: late readings for any
earlier day are always accepted, which is affordable because the state
of the aggregates is bounded by their groups (days × vaults, models,
vaults), not by the readings.
"""

from drivestats.streaming.source import landed_stream, run_until_caught_up

__all__ = ["landed_stream", "run_until_caught_up"]
