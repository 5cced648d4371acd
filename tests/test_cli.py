"""The report command line."""

import os

from tillbook.__main__ import main, reports


def test_every_report_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(reports()) >= 90
    assert all("\t" in line and line.split("\t", 1)[1] for line in lines)


def test_run_writes_the_report(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    main(["run", "top_products", "--tables", sf001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]


def test_streaming_command_processes_landed_files(spark, sf001, scratch):
    import shutil
    from tillbook.streaming import loaders
    from tillbook.streaming.run import main as run_stream
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(sf001, "shop_orders.parquet"), os.path.join(landing, "orders-1.parquet"))
    location = os.path.join(scratch, "shop")
    run_stream(["orders", "--landing", landing, "--location", location, "--once"])
    assert loaders.merged_orders(spark, location).count() == spark.read.parquet(landing).select("order_id").distinct().count()
    assert loaders.balances(spark, location).count() > 0
