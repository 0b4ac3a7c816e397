from __future__ import annotations

import os

from pyspark.sql import functions as F

from mailsift.functions.numbering import number_rows
from mailsift.sources.textfiles import read_lines, write_lines


def test_number_rows_is_gapless_per_group(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5003).alias("k")
    )
    got = number_rows(df, ["k"], name="n", group_by=["g"]).collect()
    for g in range(3):
        rows = sorted((r["k"], r["n"]) for r in got if r["g"] == g)
        assert [n for _k, n in rows] == list(range(1, len(rows) + 1))


def test_ordered_text_round_trip_across_partitions(spark, scratch):
    rows = [("a" if i % 2 else "b", i, f"line {i:05d}" if i % 17 else "") for i in range(3000)]
    df = spark.createDataFrame(rows, "list_name string, pos int, line string").repartition(9)
    path = os.path.join(scratch, "lists")
    write_lines(df, path, ["pos"], partition_by=["list_name"])
    back = read_lines(spark, path, group_by=["list_name"]).collect()
    for name in ("a", "b"):
        want = [line for n, _p, line in sorted((r[0], r[1], r[2]) for r in rows if r[0] == name) if True]
        want = [r[2] for r in sorted((r for r in rows if r[0] == name), key=lambda r: r[1])]
        got = [r["line"] for r in sorted((r for r in back if r["list_name"] == name), key=lambda r: r["line_no"])]
        assert got == want
        nums = sorted(r["line_no"] for r in back if r["list_name"] == name)
        assert nums == list(range(1, len(want) + 1))
