"""The command line: generate seeded tables, run the daily stages on them, write a report."""

from tallyhouse import cli
from tallyhouse.session import fresh_dir


def test_generate_run_and_report(spark):
    root = fresh_dir(spark, "cli-test")
    shop = f"{root}/shop"
    assert cli.main(["generate", "--out", shop, "--customers", "50", "--products", "12",
                     "--transactions", "400", "--seed", "9"]) == 0
    assert cli.main(["run-all", "--raw", shop, "--raw-format", "parquet", "--out", f"{root}/out"]) == 0
    cleaned = spark.read.parquet(f"{root}/out/processed/transactions")
    assert cleaned.count() == 400
    assert cli.main(["report", "category_performance", "--raw", shop, "--output", f"{root}/cat"]) == 0
    cats = spark.read.parquet(f"{root}/cat")
    assert {r["category"] for r in cats.collect()} <= {"Electronics", "Clothing", "Books"}
    total = sum(r["total_revenue"] for r in cats.collect())
    assert total == sum(r["total_amount"] for r in cleaned.collect())
