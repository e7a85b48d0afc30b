"""Command-line jobs, each one Spark application that exits non-zero when any step fails.

    python -m shelfline enrich  --input <raw table folder> --output <table store>
    python -m shelfline refresh --landing <CSV landing folder> --specs <folder with check_specs.parquet> --output <table store>

The session comes from `spark-submit` (master, resources and `spark.checkpoint.dir` included);
nothing here sets a master.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _enrich(spark: SparkSession, args) -> dict:
    from shelfline.plans.refresh import enrich_table

    load, rows_read = enrich_table(spark, args.input, args.output)
    return {"table": "sales_enrichment", "path": load.path, "rows_read": rows_read, "rows_written": load.rows, "schema": load.schema}


def _refresh(spark: SparkSession, args) -> dict:
    from shelfline.operators.quality import checks_from_specs
    from shelfline.plans.refresh import full_refresh
    from shelfline.sources import tables

    checks = checks_from_specs(tables.check_specs(spark, args.specs))
    report = full_refresh(spark, args.landing, args.output, checks).collect()
    return {"outputs": [r.asDict() for r in report]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfline")
    sub = parser.add_subparsers(dest="command", required=True)
    enrich = sub.add_parser("enrich", help="type and enrich the raw sales table, replacing the processed table")
    enrich.add_argument("--input", required=True)
    enrich.add_argument("--output", required=True)
    refresh = sub.add_parser("refresh", help="load, enrich, build, check and publish everything")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--specs", required=True)
    refresh.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfline-{args.command}").getOrCreate()
    try:
        result = {"enrich": _enrich, "refresh": _refresh}[args.command](spark, args)
    except Exception as err:
        print(json.dumps({"command": args.command, "status": "failed", "error": str(err)}), file=sys.stderr)
        return 1
    print(json.dumps({"command": args.command, "status": "succeeded", **result}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
