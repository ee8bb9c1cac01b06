"""drivestats: hard-disk failure analytics on Spark.

The package reads daily drive readings as they land from upstream CSV
exports, validates and curates them, answers failure questions (which
days and vaults had 2 to 4 failures, which models and vaults fail most),
publishes the results as CSV folders or document collections and
queries, de-duplicates and reconciles saved results of earlier runs.

Everything is expressed with Spark's DataFrame API, so the same code
runs on ``local[*]`` and on a cluster.  Operators are pure
``DataFrame -> DataFrame`` functions; only the pipelines in
:mod:`drivestats.plans` and :mod:`drivestats.streaming` run actions.
"""

__version__ = "0.1.0"
