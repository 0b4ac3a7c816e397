"""The files behind a table: their names, and a lasting number for each of their rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row numbers of one file end here.
MOST_ROWS = 1 << 40


def one_name(path: Column) -> Column:
    """``path`` with one slash after ``file:``, as Spark writes local paths with one or three."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def listed_files(files: DataFrame) -> DataFrame:
    """``file_path`` and ``file_no`` of every file that a file source lists, also of the empty ones that Spark never reads."""
    spark = files.sparkSession
    # One call hands over all names; asking for them one by one takes a call each.
    names = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    paths = sorted(names.split("\n")) if names else []
    table = pa.table({"file_path": pa.array(paths, pa.string()), "file_no": pa.array(np.arange(len(paths)))})
    return spark.createDataFrame(table).withColumn("file_path", one_name(F.col("file_path")))


def has_row_numbers(table: DataFrame) -> bool:
    """Whether ``table`` is read straight from files that number their rows."""
    try:
        table.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def with_row_numbers(table: DataFrame, name: str) -> DataFrame:
    """Add ``name``, a number for each row of a stored ``table``, in the order of file names and rows.

    A row keeps its number however the table is split for reading, now or after an executor was lost.
    """
    placed = table.select(
        F.struct(*table.columns).alias("_row"), one_name(F.col("_metadata.file_path")).alias("file_path"), F.col("_metadata.row_index").alias("_index")
    )
    # One row per file, which the planner of any scan of the table holds in memory too.
    numbered = placed.join(F.broadcast(listed_files(table)), "file_path")
    return numbered.select("_row.*", (F.col("file_no") * MOST_ROWS + F.col("_index")).alias(name))
