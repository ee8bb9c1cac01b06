"""Command line: ``python -m drivestats <command> ...`` (or via spark-submit).

Commands:

* ``ingest LANDED OUT``: validate landed readings (Parquet) and write the
  curated Parquet, Avro and CSV copies plus the quarantine below ``OUT``.
* ``save CURATED OUT --sink files|documents [--mode overwrite|append]``:
  compute the daily result and both rankings from a curated copy and
  publish them below ``OUT``.
* ``check LANDED``: compare lenient and strict preparation of landed
  readings and print the keys that disagree.
* ``compare LANDED CURATED_ROOT``: compare the curated CSV, Avro and
  Parquet copies and the landed readings with the Parquet results.
* ``query NAME TABLES [--show N] [--out PATH]``: run any query over a
  folder of tables and show it or write it as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from drivestats import jobs
from drivestats.operators.prepare import clean_readings
from drivestats.plans import checks, ingest, publish
from drivestats.sources.files import load_dataset, read_landed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="drivestats", description="Hard-disk failure analytics on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("ingest", help="curate landed readings")
    a.add_argument("landed")
    a.add_argument("out")
    a.add_argument("--formats", default="parquet,avro,csv")
    s = sub.add_parser("save", help="publish the three results")
    s.add_argument("curated")
    s.add_argument("out")
    s.add_argument("--sink", choices=("files", "documents"), default="files")
    s.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    c = sub.add_parser("check", help="lenient against strict preparation")
    c.add_argument("landed")
    m = sub.add_parser("compare", help="curated copies against Parquet")
    m.add_argument("landed")
    m.add_argument("curated_root")
    q = sub.add_parser("query", help="run one query over a folder of tables")
    q.add_argument("name")
    q.add_argument("tables")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"drivestats-{args.command}").getOrCreate()
    if args.command == "ingest":
        formats = tuple(f.strip() for f in args.formats.split(",") if f.strip())
        ingest.ingest(spark, read_landed(spark, args.landed), args.out, formats=formats, with_drive_days=True)
    elif args.command == "save":
        readings = load_dataset(spark, args.curated)
        if args.sink == "files":
            publish.publish_files(readings, args.out)
        else:
            publish.publish_documents(readings, args.out, mode=args.mode)
    elif args.command == "check":
        result = checks.cross_check(read_landed(spark, args.landed))
        print(*result.columns, sep="\t")
        for row in result.filter("status != 'match'").orderBy("result", "key_text").toLocalIterator():
            print(*row, sep="\t")
    elif args.command == "compare":
        raw = read_landed(spark, args.landed)
        paths = ingest.curated_paths(args.curated_root)
        inputs = {"csv": paths["csv"], "avro": paths["avro"], "parquet": paths["parquet"], "raw": clean_readings(raw)}
        checks.compare_sources(spark, inputs).orderBy("input", "result").show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 2
        df = job(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
