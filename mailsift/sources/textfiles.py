"""Ordered plain-text files: written across many tasks, read back with their line positions.

A text output is a folder of part files. Rows are range-partitioned and sorted by the order key
before writing, so part ``i`` holds the ``i``-th slice of the order and the folder reads back in
order without any single task seeing all lines. It is written aside and then takes the place of an
earlier output, so a reader sees the old lines or the new ones. Reading numbers lines by (file, block, position
within the partition), all captured at the scan, then turns that order into gapless line numbers
with :func:`mailsift.functions.numbering.number_rows`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.numbering import number_rows
from mailsift.sources.store import filesystem


def publish(spark: SparkSession, written: Mapping[str, str]) -> None:
    """Move each written path to its target, ``written[path]``, all after each other once everything is there.

    What stood at a target before is kept in the folder ``_replaced`` beside it, under a new name.
    """
    jvm = spark.sparkContext._jvm

    def move(fs, source, target) -> None:
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    for source, target in written.items():
        fs, path = filesystem(spark, target)
        if fs.exists(path):
            move(fs, path, jvm.org.apache.hadoop.fs.Path(path.getParent(), f"_replaced/{uuid.uuid4().hex}-{path.getName()}"))
        move(fs, jvm.org.apache.hadoop.fs.Path(source), path)


def aside(path: str) -> str:
    """A new path near ``path``, on the same file system, that readers of its folder skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_new/{uuid.uuid4().hex}-{name}"


def write_lines(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    line: str = "line",
    partition_by: Sequence[str] = (),
    one_file: bool = False,
) -> None:
    """Write column ``line`` as text, one row per line, in ``order_by`` order, to ``path``.

    Earlier output at ``path`` is replaced (see :func:`publish`). With ``partition_by``, each value gets
    its own folder (``<col>=<value>``), in order within it. With ``one_file``, for outputs of few lines, ``path`` is a
    single text file.
    """
    keys = [*partition_by, *order_by]
    out = df.select(*partition_by, *[c for c in order_by if isinstance(c, str) and c not in partition_by], line)
    out = out.orderBy(*keys).select(*partition_by, line)
    if one_file:
        out = out.coalesce(1)
    writer = out.write.option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    new = aside(path)
    writer.text(new)
    if one_file:
        fs, folder = filesystem(df.sparkSession, new)
        new = next(str(f.getPath()) for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    publish(df.sparkSession, {new: path})


def read_lines(spark: SparkSession, path: str, group_by: Sequence[str] = (), start: int = 1) -> DataFrame:
    """Lines of the text files under ``path`` as ``(*group_by, line_no, line)``, numbered in file order.

    ``group_by`` names partition columns of the folder layout (such as ``split``); numbering then
    restarts for each of their values.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    scanned = raw.select(
        *group_by,
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_pos"),
    )
    numbered = number_rows(scanned, ["_file", "_block", "_scan_pos"], name="line_no", group_by=group_by, start=start)
    return numbered.select(*group_by, "line_no", "line")
