"""Where jobs keep intermediate and output files, and small planning helpers.

Jobs write checkpoints, stores and exported files under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session (tests, a laptop) without that setting gets a fresh
folder of its own; on a cluster the setting is required, because a machine-local folder would not
be visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension-like table (a keyword list, a vocabulary slice, per-partition
# offsets) that is shipped to every executor instead of being shuffled.
BROADCAST_ROW_LIMIT = 200_000

# Most keys of a large table that are joined by broadcast because many rows have them.
MOST_HEAVY_KEYS = 1000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only for a local session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="mailsift-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run of one job (not yet created).

    Jobs write only to such fresh paths, so no write ever replaces existing data.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/mailsift/{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps depend on physical row positions (partition ids, generated ids), which
    must not change if a lost executor forces recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``limit`` rows.

    Above the limit the join is left to the planner (sort-merge, or a broadcast that adaptive
    execution chooses from measured sizes).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def kept_apart(df: DataFrame) -> DataFrame:
    """Mark ``df``, which has a row for each document, to be sorted and merged in its next join.

    Spark would otherwise gather up to 10 MB of such rows on the driver and send them to every executor,
    in each of many joins, and the more the larger the corpus.
    """
    return df.hint("merge")


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``table``, which says in ``weight`` how many ``rows`` have each of its keys.

    A small table is broadcast. Of a large one only the heaviest keys are, at most ``MOST_HEAVY_KEYS``;
    their rows stay where they are, and only the others are shuffled. So no task receives a hot key,
    whatever the planner's settings. ``how`` is "inner" or "left". ``rows`` is read twice in the
    second case and should be a stored table; keys are never null.
    """
    size = table.agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("total")).first()
    if size["n"] <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(table.drop(weight)), keys, how)
    is_heavy = F.col(weight) * MOST_HEAVY_KEYS >= size["total"]
    heavy, others = table.where(is_heavy).drop(weight), table.where(~is_heavy).drop(weight)
    rest = rows.join(F.broadcast(heavy.select(keys)), keys, "left_anti")
    # Dealt out anew, because a table that lies in one partition would draw all rows there.
    return rows.join(F.broadcast(heavy), keys).unionByName(rest.join(others.repartition(*keys), keys, how))


def join_frequent(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to ``table`` on a ``key`` that very many rows may share, such as a common term.

    A small table is broadcast; for a large one, the rows of each key are counted and :func:`join_counted`
    keeps those of the heaviest keys where they are.
    """
    if table.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(table), key)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return join_counted(rows, freeze(table.join(counts, key)), [key], "_rows")


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in the executors' Python workers (once per application).

    Python UDFs and ``mapInArrow`` functions are pickled by reference to their module, so the
    workers need the package; it is zipped from the installed sources and added with ``addPyFile``.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        fd, zpath = tempfile.mkstemp(prefix="mailsift-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(base, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(zpath)
        _SHIPPED.add(sc.applicationId)


# Data that a Python worker turns into objects at once; these take many times the space.
SMALL_BATCH_BYTES = 2 << 20


def small_batches(batches: Iterable[pa.RecordBatch], most: int = SMALL_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in order, in batches of at most ``most`` bytes or of one row."""
    for batch in batches:
        waiting = [batch]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > most:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


# Spark's limit on the bytes of rows that a Python worker is sent at once, 64 MB unless it is set.
WORKER_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_worker_batches(spark: SparkSession | None = None) -> None:
    """Have this session send its Python workers at most ``SMALL_BATCH_BYTES`` at once, unless it has a limit of its own.

    An ingest runs several workers for each core. With large batches, each would hold a whole partition
    of mail or text, some of it several times.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is not None and spark.conf.get(WORKER_BATCH_SETTING, None) is None:
        spark.conf.set(WORKER_BATCH_SETTING, SMALL_BATCH_BYTES)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread ``df`` over at least the cluster's default parallelism before CPU-heavy per-row work.

    A table stored as a few large row groups scans in a few tasks; Python decoding or stemming
    would then run on a few cores. Inputs that already have enough partitions are left alone, so
    at scale this adds no shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
