"""Helpers shared by the text operators: table access, materialised steps and Arrow batch functions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailsift.session import new_work_dir, ship_package

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def written(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no recomputation of
    what lies before the table.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply ``step`` to each Arrow batch of ``df``; it returns the output columns by name.

    ``step`` is a picklable callable. Its ``start`` method, if it has one, runs first in every task,
    and what its ``finish`` method returns follows the last batch.
    """
    ship_package(df.sparkSession)
    target = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hasattr(step, "start"):
            step.start()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(step(batch), schema=target)
        if hasattr(step, "finish"):
            yield pa.RecordBatch.from_pydict(step.finish(), schema=target)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()]


def map_groups(df: DataFrame, key: list[str], step: Callable[[dict], list[tuple]], schema: str) -> DataFrame:
    """Apply ``step`` to the rows of each ``key``, as lists by column; it returns output rows.

    Groups are read one after another from sorted partitions, so a task holds one group at a time.
    Callers bound the size of a group.
    """
    ship_package(df.sparkSession)
    target = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hasattr(step, "start"):
            step.start()
        names, rows, at, out = [], [], None, []
        for batch in batches:
            names = batch.schema.names
            marks = list(zip(*(batch[k].to_pylist() for k in key)))
            for mark, row in zip(marks, zip(*(column.to_pylist() for column in batch.columns))):
                if mark != at and rows:
                    out += step(dict(zip(names, zip(*rows))))
                    rows = []
                    if len(out) > 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)
                        out = []
                at = mark
                rows.append(row)
        if rows:
            out += step(dict(zip(names, zip(*rows))))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)

    return df.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, schema)
