"""Command line for the writing jobs and reports.

    python -m tallyhouse.cli run-all --raw /data/shop --raw-format parquet --out /data/out
    python -m tallyhouse.cli clean --input /data/raw/transactions --input-format csv --output /data/out
    python -m tallyhouse.cli enrich --cleaned /data/out/processed/transactions --raw /data/out --out /data/out
    python -m tallyhouse.cli aggregate --enriched /data/out/processed/enriched --out /data/out
    python -m tallyhouse.cli land --raw /data/shop --out /data/landing
    python -m tallyhouse.cli load-csv --lines /data/shop/landing_lines.parquet --out /data/parsed
    python -m tallyhouse.cli incremental --history /data/shop/purchases.parquet \\
        --batches /data/shop/purchase_batches.parquet --table /data/sales
    python -m tallyhouse.cli withdraw --load load-2025-01-10 --history /data/shop/purchases.parquet \\
        --batches /data/shop/purchase_batches.parquet --table /data/sales
    python -m tallyhouse.cli publish --out /data/out --database shop
    python -m tallyhouse.cli generate --out /data/synthetic --transactions 1000000
    python -m tallyhouse.cli report daily_sales --raw /data/shop --output /data/reports/daily_sales

The same file works with ``spark-submit``. ``--raw`` with ``--raw-format parquet`` names a
folder holding purchases.parquet, customers.parquet and products.parquet; with ``csv`` a
storage root holding raw/transactions, raw/customers and raw/products.
"""

from __future__ import annotations

import argparse
import sys

from tallyhouse import jobs
from tallyhouse.plans import incremental, pipeline
from tallyhouse.plans.pipeline import RawZone
from tallyhouse.schemas import LANDING_LINES, PURCHASE_BATCHES, TRANSACTIONS
from tallyhouse.session import build_session
from tallyhouse.sources.landing import landing_file_counts, parse_landed_lines


def _zone(path: str, fmt: str) -> RawZone:
    return RawZone.parquet_tables(path) if fmt == "parquet" else RawZone.under(path, fmt)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("run-all", help="clean, enrich and aggregate into zoned storage")
    p.add_argument("--raw", required=True)
    p.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--out", required=True)

    p = sub.add_parser("clean", help="clean raw transactions into processed/transactions")
    p.add_argument("--input", required=True)
    p.add_argument("--input-format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--output", required=True)
    p.add_argument("--profile", default="strict", choices=["strict", "lenient"])
    p.add_argument("--quarantine", action="store_true")

    p = sub.add_parser("enrich", help="enrich the cleaned table into processed/enriched")
    p.add_argument("--cleaned", required=True)
    p.add_argument("--raw", required=True)
    p.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--out", required=True)

    p = sub.add_parser("aggregate", help="write the four summary tables from an enriched table")
    p.add_argument("--enriched", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("land", help="land raw tables as headered CSV folders under raw/")
    p.add_argument("--raw", required=True)
    p.add_argument("--raw-format", default="parquet", choices=["csv", "parquet"])
    p.add_argument("--out", required=True)

    p = sub.add_parser("load-csv", help="parse landed CSV lines, quarantining malformed ones")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("incremental", help="merge daily loads into an incremental table")
    p.add_argument("--history", required=True)
    p.add_argument("--batches", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("withdraw", help="take a merged load back out of an incremental table")
    p.add_argument("--load", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--batches", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("publish", help="publish the six stage tables in a SQL database")
    p.add_argument("--out", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--location")

    p = sub.add_parser("generate", help="write seeded synthetic customers, products and purchases")
    p.add_argument("--out", required=True)
    p.add_argument("--customers", type=int, default=1_000)
    p.add_argument("--products", type=int, default=100)
    p.add_argument("--transactions", type=int, default=10_000)
    p.add_argument("--as-of", default="2025-01-01")
    p.add_argument("--seed", type=int, default=42)

    p = sub.add_parser("report", help="write one report of tallyhouse.jobs")
    p.add_argument("name")
    p.add_argument("--raw", required=True, help="folder of raw Parquet tables")
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session(f"tallyhouse-{args.command}")

    if args.command == "run-all":
        result = pipeline.run_all_stages(spark, _zone(args.raw, args.raw_format), args.out)
        result.funnel.show(truncate=False)
        result.written.show(truncate=False)
    elif args.command == "clean":
        zone = RawZone(args.input, "", "", args.input_format)
        result = pipeline.clean_job(
            spark, zone, args.output, profile=args.profile, quarantine=args.quarantine
        )
        result.funnel.show(truncate=False)
        result.status_counts.show(truncate=False)
    elif args.command == "enrich":
        result = pipeline.enrich_job(spark, args.cleaned, _zone(args.raw, args.raw_format), args.out)
        result.row_counts.show(truncate=False)
    elif args.command == "aggregate":
        enriched = spark.read.parquet(args.enriched)
        pipeline.aggregate_job(spark, enriched, args.out).show(truncate=False)
    elif args.command == "land":
        pipeline.land_raw_tables(spark, _zone(args.raw, args.raw_format), args.out).show()
    elif args.command == "load-csv":
        parsed = parse_landed_lines(spark.read.schema(LANDING_LINES).parquet(args.lines))
        pipeline.write_path(parsed, args.out)
        landing_file_counts(spark.read.parquet(args.out)).show(truncate=False)
    elif args.command == "incremental":
        table = incremental.SalesTable(args.table)
        history = spark.read.schema(TRANSACTIONS).parquet(args.history)
        batches = spark.read.schema(PURCHASE_BATCHES).parquet(args.batches)
        incremental.initialize(spark, table, history)
        applied = incremental.apply_loads(spark, table, batches)
        print(f"applied {len(applied)} loads: {', '.join(applied)}")
    elif args.command == "withdraw":
        history = spark.read.schema(TRANSACTIONS).parquet(args.history)
        batches = spark.read.schema(PURCHASE_BATCHES).parquet(args.batches)
        done = incremental.withdraw_load(spark, incremental.SalesTable(args.table), history, batches, args.load)
        print(f"{'withdrew' if done else 'not in the table:'} {args.load}")
    elif args.command == "publish":
        pipeline.publish_tables(spark, args.out, args.database, args.location).show()
    elif args.command == "generate":
        from datetime import datetime

        from tallyhouse.plans import synthetic

        as_of = datetime.fromisoformat(args.as_of)
        out = args.out.rstrip("/")
        customers = synthetic.synth_customers(spark, args.customers, as_of, args.seed)
        products = synthetic.synth_products(spark, args.products, as_of, args.seed)
        pipeline.write_path(customers, f"{out}/customers.parquet")
        pipeline.write_path(products, f"{out}/products.parquet")
        customers = spark.read.parquet(f"{out}/customers.parquet")
        products = spark.read.parquet(f"{out}/products.parquet")
        tx = synthetic.synth_transactions(
            spark, customers, products, args.transactions, as_of, args.seed
        )
        pipeline.write_path(tx, f"{out}/purchases.parquet")
    elif args.command == "report":
        report = getattr(jobs, args.name, None)
        if report is None:
            parser.error(f"unknown report {args.name!r}")
        pipeline.write_path(report(spark, args.raw), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
