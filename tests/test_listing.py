from __future__ import annotations

from mailsift.sources.listing import has_row_numbers, with_row_numbers


def test_rows_keep_their_numbers_however_they_are_read(spark, scratch):
    spark.range(5000).selectExpr("id", "id % 3 AS `file_path`").repartition(4).write.parquet(f"{scratch}/a b")
    table = spark.read.parquet(f"{scratch}/a b")
    assert has_row_numbers(table) and not has_row_numbers(spark.range(3))
    numbers = {}
    for size in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        numbers[size] = {r["id"]: r["n"] for r in with_row_numbers(table.select("id"), "n").collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbers["4k"] == numbers["128m"]
    assert len(set(numbers["4k"].values())) == 5000
    assert with_row_numbers(table.where("id < 0"), "n").isEmpty()
