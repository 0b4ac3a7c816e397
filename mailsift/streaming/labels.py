"""Streaming label index: keep the current label per message id while index lines arrive.

Valid lines feed a keyed streaming aggregation, ``max(struct(line_no, label))`` per id, whose state
Spark checkpoints with the query; so the line with the largest ``line_no`` wins even when it
arrived in an earlier batch than a smaller one. Each micro-batch appends the ids it changed to a
log table, and a second query over the same source writes its invalid lines to a quarantine table, both under ``batch_id=<n>`` in fresh attempt
folders; a replayed batch that was already committed is skipped, so a restart from the checkpoint
neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.session import new_work_dir
from mailsift.sources import mail
from mailsift.sources import store as st
from mailsift.sources.tables import LABEL_INDEX
from mailsift.streaming.mail import latest_rows, stream_reader


def read_label_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Label index lines as a stream from a Parquet file or folder, with the fixed schema."""
    return stream_reader(spark, LABEL_INDEX, path, max_files_per_trigger)


def label_stream(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Run (or resume) the label stream into ``out_root/labels`` and ``out_root/quarantine``."""
    parsed = mail.parse_label_lines(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"batch_id={batch_id}"
        if key in st.committed_attempts(spark, f"{out_root}/quarantine"):
            return
        rejects = batch.where(F.col("doc_id").isNull()).select("line_no", "line")
        st.write_attempt(rejects, f"{out_root}/quarantine", key)

    q1 = (
        parsed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    valid = parsed.where(F.col("doc_id").isNotNull())
    state = valid.groupBy("doc_id").agg(F.max(F.struct("line_no", "label")).alias("best")).select(
        "doc_id", F.col("best.line_no").alias("line_no"), F.col("best.label").alias("label")
    )

    def write_state(updates: DataFrame, batch_id: int) -> None:
        key = f"batch_id={batch_id}"
        if key not in st.committed_attempts(spark, f"{out_root}/labels"):
            st.write_attempt(updates, f"{out_root}/labels", key)

    q2 = (
        state.writeStream.outputMode("update")
        .foreachBatch(write_state)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    q2.awaitTermination()
    for q in (q1, q2):
        if q.exception() is not None:
            raise q.exception()


def read_labels(spark: SparkSession, out_root: str) -> DataFrame:
    """Current ``(doc_id, label)`` of a label stream's output."""
    return latest_rows(st.read_committed(spark, f"{out_root}/labels")).select("doc_id", "label")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Invalid label index lines ``(line_no, line)`` quarantined by a label stream."""
    return st.read_committed(spark, f"{out_root}/quarantine").select("line_no", "line")


def stream_label_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the label index as a stream and keep the current label per message id."""
    root = new_work_dir(spark, "stream_labels")
    stream = read_label_stream(spark, f"{tables_dir.rstrip('/')}/label_index.parquet")
    label_stream(spark, stream, root, f"{root}/_checkpoint")
    return read_labels(spark, root)
