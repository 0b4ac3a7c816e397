"""Ingest: raw mail files and the label index to one stored, labelled, split, stemmed document per id.

Plan, per batch of message ids:

1. keep the current copy of each file (latest ``received_at``, then greatest content);
2. decode it (MIME parser over Arrow batches), assemble subject, HTML text and plain text;
3. clean, tokenise with the ``$`` end marker and stem, all on the executor holding the row;
4. full-outer-join with the label index, so unlabelled files and labelled ids without a file both
   survive (the latter with empty text);
5. add the reproducible train/test split of the id.

Both inputs are filtered by the batch's id range before any work, which Parquet min/max
statistics can serve. Batches commit one by one into the versioned store, which makes a stopped
ingest resumable and keeps a half-written run invisible.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import text as tx
from mailsift.operators.messages import (
    MISSING_FILE,
    MISSING_FILE_MESSAGE,
    collapse_frequent_copies,
    current_copies,
    extract_messages,
    stemmed_text,
)
from mailsift.session import new_work_dir
from mailsift.sources import store as st
from mailsift.sources.mail import message_files, read_label_index
from mailsift.sources.tables import read_table

# Message files per ingest batch; a batch is the unit of commit and of redo after a stop.
BATCH_MESSAGES = 2_000_000
# Raw mail bytes per partition of an ingest batch: decoding and stemming cost CPU, not I/O.
BATCH_PARTITION_BYTES = 16 << 20


def ingest_frame(
    raw: DataFrame,
    labels: DataFrame,
    test_pct: int = 20,
    seed: int = 42,
    missing_subject: str = "null",
    partitions: int | None = None,
) -> DataFrame:
    """Documents with their failure, as ``(doc_id, label, split, text, reason, message)``.

    ``raw`` has ``doc_id, path, received_at, length, content`` (every delivery); ``labels`` has one
    ``(doc_id, label)`` per id, as :func:`mailsift.sources.mail.read_label_index` gives. ``reason`` is null for a parsed message, ``missing_file`` for a labelled id
    with no file, or the parser's error; such documents have empty text.
    """
    # Both sides come out of an aggregation on doc_id, so the outer join needs no further shuffle;
    # the label rides through the decoder instead of being joined to the decoded text.
    # With ``partitions``, both sides are hash-partitioned on doc_id into that many partitions up
    # front: decoding and stemming are CPU-bound, and adaptive execution would otherwise merge the
    # (byte-wise small) shuffle output into a few tasks.
    if partitions:
        raw = raw.repartition(partitions, "doc_id")
        labels = labels.repartition(partitions, "doc_id")
    copies = current_copies(raw).select("doc_id", "content", F.lit(True).alias("_file"))
    joined = copies.join(labels.select("doc_id", "label"), "doc_id", "full")
    parts = extract_messages(joined, keep=("label", "_file"))
    no_file = F.col("_file").isNull()
    ok = F.col("error").isNull() & ~no_file
    return parts.select(
        "doc_id",
        "label",
        tx.split_of(F.col("doc_id"), test_pct, seed).alias("split"),
        F.when(ok, stemmed_text(tx.assemble_text(F.col("subject"), F.col("html"), F.col("plain"), missing_subject)))
        .otherwise(F.lit(""))
        .alias("text"),
        F.when(no_file, F.lit(MISSING_FILE)).otherwise(F.col("error")).alias("reason"),
        F.when(no_file, F.lit(MISSING_FILE_MESSAGE))
        .otherwise(F.col("message"))
        .alias("message"),
    )


def _input_state(raw: DataFrame, label_index: DataFrame) -> str:
    """A digest of which files and label lines there are; any arrival changes it."""
    files = raw.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc_id", "received_at", "length"))).first()
    lines = label_index.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("line_no", "line"))).first()
    return hashlib.sha256(repr((tuple(files), tuple(lines))).encode()).hexdigest()[:32]


def _batch_borders(spark: SparkSession, version: str, ids: DataFrame, n: int) -> list[int]:
    """Ids at which batches 1 to ``n - 1`` begin, so that all hold about as many ids.

    They are written once with the version, because a second estimate could differ from the first.
    """
    borders = st.read_borders(spark, version)
    if borders is None:
        shares = [b / n for b in range(1, n)]
        found = ids.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)))).first()[0] if shares else None
        borders = sorted(set(found or ()))
        st.write_borders(spark, version, borders)
    return borders


def _batch_filter(col: F.Column, b: int, borders: list[int]) -> F.Column:
    """Ids from the batch's border up to the next; the first and last batch are open to their sides."""
    low = col >= borders[b - 1] if b and borders else F.lit(True)
    return low & (col < borders[b]) if b < len(borders) else low


def labels_by_id(spark: SparkSession, version: str, label_index: DataFrame) -> DataFrame:
    """The last valid label per id, written once under ``version`` (a store version or root) as
    Parquet sorted by ``doc_id``.

    Every ingest batch reads one id range of it; range partitioning and sorting give each file and
    row group a narrow ``doc_id`` span, so the batch filter skips the rest through Parquet
    statistics instead of re-parsing and re-aggregating the whole index per batch.
    """
    base = f"{version}/_labels"
    path = st.committed_attempts(spark, base).get("index=all")
    if path is None:
        by_id = read_label_index(label_index).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        path = st.write_attempt(by_id, base, "index=all")
    return spark.read.parquet(path).select("doc_id", "label")


def ingest_to_store(
    spark: SparkSession,
    raw: DataFrame,
    label_index: DataFrame,
    store_root: str,
    n_batches: int | None = None,
    only_batches: list[int] | None = None,
    test_pct: int = 20,
    seed: int = 42,
) -> str:
    """Run (or resume) an ingest into a new version of the store at ``store_root``.

    Work is cut into ``n_batches`` id ranges (by default one per ``BATCH_MESSAGES`` files). Each
    batch writes its documents, partitioned by split, then its error log rows; committed batches
    of an unfinished version are skipped on restart. ``only_batches`` runs a subset now and leaves
    the version open for a later call to finish. Returns the version path.

    A stopped run is only resumed over the input it began with. If mail or label lines have arrived
    since, the ingest starts over in a new version, so no id falls between the batches' borders.
    """
    version = st.open_version(spark, store_root, resume=True)
    state = _input_state(raw, label_index)
    started = [c for c in st._children(spark, version) if c.startswith("_BATCHES_")]
    if started and not started[0].endswith(state):
        version = st.open_version(spark, store_root, resume=False)
        started = []
    labels = labels_by_id(spark, version, label_index)
    raw = collapse_frequent_copies(raw)
    stored_id = F.col("file_id") if "file_id" in raw.columns else F.col("doc_id")
    differ = F.count_if(~stored_id.eqNullSafe(F.col("doc_id")))
    n_files, n_bytes, n_differ = raw.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), differ).first()
    if started:
        n = int(started[0].split("_")[2])
    else:
        n = n_batches or max(1, -(-n_files // BATCH_MESSAGES))
        st.touch(spark, f"{version}/_BATCHES_{n}_{state}")
    sc = spark.sparkContext
    partitions = max(sc.defaultParallelism, -(-n_bytes // (n * BATCH_PARTITION_BYTES)))

    borders = _batch_borders(spark, version, raw.select("doc_id").union(labels.select("doc_id")), n)

    # Batches select files by the stored id, so the scan skips row groups, unless names give other ids.
    id_col = "doc_id" if n_differ or "file_id" not in raw.columns else "file_id"

    def make_batch(b: int) -> DataFrame:
        r = raw.where(_batch_filter(F.col(id_col), b, borders))
        batch_labels = labels.where(_batch_filter(F.col("doc_id"), b, borders))
        return ingest_frame(r, batch_labels, test_pct, seed, partitions=partitions)

    def write_errors(b: int, docs_path: str) -> None:
        st.write_errors(spark, version, b, docs_path)

    st.write_batches(
        spark, version, n, make_batch, after_batch=write_errors, only=only_batches, tables=("docs", "errors")
    )
    return version


def ingest_into_store(spark: SparkSession, raw: DataFrame, label_index: DataFrame, store_root: str) -> str:
    """Ingest into the store at ``store_root``, upserting by doc_id when it already holds documents.

    An empty store is written directly (batch by batch, resumable). Otherwise the ingest runs into a
    fresh staging store, which is then merged: ingested ids replace their stored rows and error
    rows, other ids keep theirs, and the merged version becomes current only once complete.
    """
    if st.current_version(spark, store_root) is None:
        return ingest_to_store(spark, raw, label_index, store_root)
    staging = new_work_dir(spark, "staging")
    ingest_to_store(spark, raw, label_index, staging)
    return st.upsert(spark, store_root, st.read_store(spark, staging))


# Where an ingest of a user's own mail leaves the documents, next to its tables.
STORE_FOLDER = "documents_store"

_STORES: dict[tuple[str, str, str], str] = {}
_LOCK = threading.Lock()


def input_state(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever mail or label lines are added to ``tables_dir``."""
    parts = (st.file_state(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("mail_raw", "label_index"))
    return hashlib.sha256("".join(parts).encode()).hexdigest()[:32]


def ingest_tables(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Ingest the mail and labels of ``tables_dir`` into the store at ``root`` and note their state there."""
    state = input_state(spark, tables_dir)
    raw = message_files(read_table(spark, tables_dir, "mail_raw"))
    version = ingest_into_store(spark, raw, read_table(spark, tables_dir, "label_index"), root)
    st.touch(spark, f"{version}/_INPUT_{state}")
    return root


def corpus_store(spark: SparkSession, tables_dir: str) -> str:
    """Root of a document store that holds the mail now in ``tables_dir``.

    A store that an earlier ingest left there is used as it is. Otherwise the mail is ingested once per
    Spark application, and again when files have been added since.
    """
    tables_dir = tables_dir.rstrip("/")
    state = input_state(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir, state)
    with _LOCK:
        root = _STORES.get(key)
        if root is None:
            kept = f"{tables_dir}/{STORE_FOLDER}"
            version = st.current_version(spark, kept)
            known = version is not None and st.path_exists(spark, f"{version}/_INPUT_{state}")
            root = kept if known else ingest_tables(spark, tables_dir, new_work_dir(spark, "store"))
            _STORES[key] = root
    return root


def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents ``(doc_id, label, split, text)`` of the corpus in ``tables_dir``."""
    return st.read_store(spark, corpus_store(spark, tables_dir)).select("doc_id", "label", "split", "text")


def corpus_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error log ``(doc_id, reason, message)`` written next to the stored documents."""
    return st.read_store(spark, corpus_store(spark, tables_dir), "errors")
