"""The document store: versioned Parquet folders in ranges of ids, each committed on its own.

Layout under a store root::

    v000001/docs/batch=0/attempt=<id>/split=train/part-*.parquet   documents of the first id range; an
                                                                 attempt is committed by its _SUCCESS file
    v000001/errors/batch=0/...                   those that could not be read or parsed, with the reason
    v000001/_borders/...                         first id of each range but the first
    v000001/_COMMITTED                           every range of the version is committed
    v000002/_kept/...                            ranges that are still those of an earlier version

A reader always sees the newest version that carries ``_COMMITTED``; a version being written (or
abandoned half way) is invisible. A writer commits range by range, so a stopped run resumes by redoing
only what has no committed attempt; nothing is ever overwritten. A merge writes a new version that holds
only the ranges with new documents, and names the others where they are.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITTED = "_COMMITTED"
_VERSION = re.compile(r"^v(\d{6})$")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def touch(spark: SparkSession, path: str) -> None:
    fs, p = filesystem(spark, path)
    fs.create(p, True).close()


def file_state(spark: SparkSession, path: str) -> str:
    """Changes whenever files are added to, removed from or replaced under ``path``."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return "none"
    size = fs.getContentSummary(p)
    return f"{size.getFileCount()}-{size.getLength()}-{fs.getFileStatus(p).getModificationTime()}"


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(m.group(1)) for name in _children(spark, root) if (m := _VERSION.match(name)))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None for an empty store."""
    for v in reversed(versions(spark, root)):
        path = version_path(root, v)
        if path_exists(spark, f"{path}/{COMMITTED}"):
            return path
    return None


def open_version(spark: SparkSession, root: str, resume: bool = True) -> str:
    """The version to write next: the newest uncommitted one when resuming, else a new one."""
    vs = versions(spark, root)
    if resume and vs and not path_exists(spark, f"{version_path(root, vs[-1])}/{COMMITTED}"):
        return version_path(root, vs[-1])
    return version_path(root, (vs[-1] + 1) if vs else 1)


def write_attempt(df: DataFrame, base: str, key: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``<base>/<key>/attempt=<unique id>`` and return that path.

    Nothing is ever overwritten: a retried unit of work writes a new attempt, and Spark's committer
    writes ``_SUCCESS`` only once an attempt is complete. Readers take one committed attempt per key.
    """
    path = f"{base}/{key}/attempt={uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_attempts(spark: SparkSession, base: str) -> dict[str, str]:
    """``key -> path`` of the first committed attempt under each ``<base>/<key>`` folder."""
    out = {}
    for key in sorted(_children(spark, base)):
        if "=" not in key:
            continue
        for attempt in sorted(_children(spark, f"{base}/{key}")):
            path = f"{base}/{key}/{attempt}"
            if attempt.startswith("attempt=") and path_exists(spark, f"{path}/_SUCCESS"):
                out[key] = path
                break
    return out


def read_committed(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """One committed attempt per key folder of ``base``, with the key as a column (attempt dropped)."""
    paths = list(committed_attempts(spark, base).values())
    if not paths:
        raise FileNotFoundError(f"no committed output under {base}")
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop("attempt")


def store_schema(table: str) -> str:
    reasons = "reason string, message string"
    return f"doc_id long, {reasons}" if table == "errors" else f"doc_id long, label string, split string, text string, {reasons}"


def committed_batches(spark: SparkSession, version: str, table: str = "docs") -> set[int]:
    return {int(k.split("=", 1)[1]) for k in committed_attempts(spark, f"{version}/{table}") if k.startswith("batch=")}


def batch_paths(spark: SparkSession, version: str, table: str) -> dict[int, str]:
    """Where the rows of each id range of a version are, in it or in an earlier one."""
    root = version.rsplit("/", 1)[0]
    kept = committed_attempts(spark, f"{version}/_kept").get("parts=all")
    rows = spark.read.schema("part string, batch int, path string").parquet(kept).collect() if kept else []
    own = {int(key.split("=")[1]): path for key, path in committed_attempts(spark, f"{version}/{table}").items()}
    return {r["batch"]: f"{root}/{r['path']}" for r in rows if r["part"] == table} | own


def write_borders(spark: SparkSession, version: str, borders: list[int]) -> None:
    write_attempt(spark.createDataFrame([(b,) for b in borders], "border long"), f"{version}/_borders", "ids=all")


def read_borders(spark: SparkSession, version: str) -> list[int] | None:
    """First ids of the version's ranges, in order, without the first range's; None if they aren't written yet."""
    path = committed_attempts(spark, f"{version}/_borders").get("ids=all")
    return None if path is None else sorted(r["border"] for r in spark.read.schema("border long").parquet(path).collect())


def write_batches(
    spark: SparkSession,
    version: str,
    n_batches: int,
    make_batch: Callable[[int], DataFrame],
    after_batch: Callable[[int, str], None] | None = None,
    only: Iterable[int] | None = None,
    commit: bool = True,
    tables: tuple[str, ...] = ("docs",),
) -> list[int]:
    """Write the batches of a version that are not committed yet; commit the version when all are.

    Each batch is one Spark write into a fresh attempt folder and counts as committed once an
    attempt carries Spark's ``_SUCCESS`` file in every one of ``tables`` (``after_batch`` writes
    the tables other than ``docs``, given the batch's docs path). Returns the batches written.
    """
    done = set.intersection(*(committed_batches(spark, version, t) for t in tables))
    todo = [b for b in (range(n_batches) if only is None else only) if b not in done]
    for b in todo:
        path = write_attempt(make_batch(b), f"{version}/docs", f"batch={b}", partition_by=("split",))
        if after_batch is not None:
            after_batch(b, path)
    done = set.intersection(*(committed_batches(spark, version, t) for t in tables))
    if commit and done >= set(range(n_batches)):
        touch(spark, f"{version}/{COMMITTED}")
    return todo


def read_version(spark: SparkSession, version: str, table: str = "docs") -> DataFrame:
    """All rows of one version of a store table."""
    by_base: dict[str, list[str]] = {}
    for path in batch_paths(spark, version, table).values():
        by_base.setdefault(path.rsplit("/", 2)[0], []).append(path)
    schema = store_schema(table)
    parts = [spark.read.option("basePath", base).schema(schema).parquet(*paths).drop("batch", "attempt") for base, paths in by_base.items()]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)) if len(parts) != 1 else parts[0]


def read_store(spark: SparkSession, root: str, table: str = "docs") -> DataFrame:
    """The current (newest committed) version of a store table."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"store {root} has no committed version")
    return read_version(spark, version, table)


def upsert(spark: SparkSession, root: str, incoming: DataFrame, batch_rows: int = 2_000_000) -> str:
    """Merge ``incoming`` documents into the store: an id in ``incoming`` replaces its stored row.

    ``incoming`` has ``doc_id``, ``label``, ``split``, ``text`` and, for documents that could not be read,
    ``reason`` and ``message``, which go to the error log as well. Only the id ranges with incoming
    documents are written anew; the files of the others stay as they are and where they are. Many new
    ids above all stored ones get a range of their own, so a growing store keeps its ranges small. The new
    version becomes current once it is complete, and merging the same rows twice gives the same store.
    """
    current = current_version(spark, root)
    version = open_version(spark, root, resume=False)
    for name in ("reason", "message"):
        if name not in incoming.columns:
            incoming = incoming.withColumn(name, F.lit(None).cast("string"))
    names = ("doc_id", "label", "split", "text", "reason", "message")
    # Written first, because making the rows may cost far more than reading them for each range.
    staged = write_attempt(incoming.select(*names), f"{version}/_incoming", "rows=all")
    incoming = spark.read.schema(store_schema("docs")).parquet(staged)

    borders = (read_borders(spark, current) or []) if current else []
    stored = {table: batch_paths(spark, current, table) if current else {} for table in ("docs", "errors")}
    last = stored["docs"].get(len(borders))
    if last is not None:
        highest = spark.read.schema("doc_id long").parquet(last).agg(F.max("doc_id")).first()[0]
        if highest is not None and 2 * incoming.where(F.col("doc_id") > highest).count() >= batch_rows:
            borders.append(highest + 1)
    write_borders(spark, version, borders)
    number = F.size(F.filter(F.lit(borders).cast("array<bigint>"), lambda b: b <= F.col("doc_id"))) if borders else F.lit(0)
    touched = sorted(r["batch"] for r in incoming.select(number.alias("batch")).distinct().collect())

    kept = [(table, b, path[len(root.rstrip("/")) + 1 :]) for table, paths in stored.items() for b, path in paths.items() if b not in touched]
    write_attempt(spark.createDataFrame(kept, "part string, batch int, path string"), f"{version}/_kept", "parts=all")
    for b in touched:
        rows = incoming.where(number == b)
        if b in stored["docs"]:
            old = spark.read.schema(store_schema("docs")).parquet(stored["docs"][b])
            rows = old.join(rows.select("doc_id"), "doc_id", "left_anti").select(*names).unionByName(rows)
        path = write_attempt(rows, f"{version}/docs", f"batch={b}", partition_by=("split",))
        write_errors(spark, version, b, path)
    touch(spark, f"{version}/{COMMITTED}")
    return version


def write_errors(spark: SparkSession, version: str, batch: int, docs_path: str) -> None:
    """Log the documents of one written id range that could not be read or parsed."""
    # A range without any row has no file to take a schema from.
    errors = spark.read.schema(store_schema("errors")).parquet(docs_path).where(F.col("reason").isNotNull())
    write_attempt(errors, f"{version}/errors", f"batch={batch}")


def read_documents(store: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Stored documents for the requested ids (all when None); unknown ids give no row."""
    docs = store.select("doc_id", "label", "split", "text")
    if ids is None:
        return docs
    return docs.join(ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")


def documents_json(docs: DataFrame) -> DataFrame:
    """The four-field JSON exchange record: ``file_name`` (decimal id), label, split, text.

    Keys come in that order with no spaces between tokens; a null label leaves its key out.
    """
    record = F.struct(
        F.col("doc_id").cast("string").alias("file_name"), F.col("label"), F.col("split"), F.col("text")
    )
    return docs.select("doc_id", F.to_json(record).alias("json"))


def documents_from_json(records: DataFrame, column: str = "json") -> DataFrame:
    """Parse four-field JSON records back into documents; records that do not parse give no row."""
    schema = "file_name string, label string, split string, text string"
    parsed = records.select(F.from_json(F.col(column), schema).alias("r"))
    ok = F.col("r.file_name").rlike(r"\A-?[0-9]+\z")
    return parsed.where(ok).select(
        F.col("r.file_name").try_cast("long").alias("doc_id"),
        F.col("r.label").alias("label"),
        F.col("r.split").alias("split"),
        F.col("r.text").alias("text"),
    ).where(F.col("doc_id").isNotNull())
