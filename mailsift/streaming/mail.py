"""Streaming ingest and scoring of arriving mail files.

The current copy of each message id is keyed state of a Structured Streaming aggregation: the
maximum of ``(received_at, content)`` per id, kept in the state store and checkpointed with the
query. In update mode each micro-batch emits only the ids it touched, with their current copy, so
a late delivery never replaces a newer copy and an exact repeat re-emits the same copy. A
``foreachBatch`` sink then parses, cleans and stems those copies and appends them to a log table
under ``batch_id=<n>``, in a fresh attempt folder; a replayed batch that was already committed is
skipped, so the sink is idempotent without overwriting anything, and restarting from the
checkpoint resumes after the last committed batch. Readers take, per id, the row of the newest
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import text as tx
from mailsift.operators import models as md
from mailsift.operators.features import term_frequencies
from mailsift.operators.messages import MISSING_FILE, MISSING_FILE_MESSAGE, extract_messages, stemmed_text
from mailsift.session import new_work_dir
from mailsift.sources import mail
from mailsift.sources import store as st
from mailsift.sources.mail import read_label_index
from mailsift.sources.tables import MAIL_RAW, read_table


def stream_reader(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None):
    """A Parquet stream reader over a folder, or over one Parquet file (its folder, filtered to it)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if st.is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_mail_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Mail files as a stream from a Parquet file or folder, with the fixed ``mail_raw`` schema."""
    raw = stream_reader(spark, MAIL_RAW, path, max_files_per_trigger)
    return raw.select(F.coalesce(mail.message_ids(F.col("path")), F.col("doc_id")).alias("doc_id"), "received_at", "content")


def current_copy_updates(raw: DataFrame) -> DataFrame:
    """Per touched id, its current copy so far: latest ``received_at``, then greatest content."""
    best = F.max(F.struct("received_at", "content")).alias("best")
    return raw.groupBy("doc_id").agg(best).select(
        "doc_id", F.col("best.received_at").alias("received_at"), F.col("best.content").alias("content")
    )


def documents_of_copies(copies: DataFrame) -> DataFrame:
    """Text and failure of current copies, as ``(doc_id, text, reason, message)``; a failed one has empty text."""
    parts = extract_messages(copies.select("doc_id", "content"))
    text = stemmed_text(tx.assemble_text(F.col("subject"), F.col("html"), F.col("plain")))
    return parts.select("doc_id", F.when(F.col("error").isNull(), text).otherwise(F.lit("")).alias("text"), F.col("error").alias("reason"), "message")


def latest_rows(log: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per key, the row of the newest batch of a log table (column ``batch_id``)."""
    newest = log.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [key, "batch_id"]).drop("batch_id")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_stream(
    spark: SparkSession, stream: DataFrame, label_index: DataFrame, store_root: str, checkpoint: str
) -> None:
    """Run (or resume) the streaming ingest of ``stream`` into the log store at ``store_root``.

    Each batch writes the texts of the messages it brought. The labels are written at each start and meet the
    texts when the store is read, so a restart with a newer index relabels what came before, too.
    """
    starts = len(st.committed_attempts(spark, f"{store_root}/labels"))
    st.write_attempt(read_label_index(label_index), f"{store_root}/labels", f"start={starts:06d}")

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        # A replayed batch holds the same rows; once committed it is not written again.
        key = f"batch_id={batch_id}"
        if key not in st.committed_attempts(spark, f"{store_root}/docs"):
            st.write_attempt(documents_of_copies(updates), f"{store_root}/docs", key)

    _run(current_copy_updates(stream).writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def _current_documents(spark: SparkSession, store_root: str, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """Newest text of each message under its newest label; labelled ids without a file count as failures."""
    labels = max(st.committed_attempts(spark, f"{store_root}/labels").items())[1]
    schema = "doc_id long, text string, reason string, message string"
    if st.committed_attempts(spark, f"{store_root}/docs"):
        texts = latest_rows(st.read_committed(spark, f"{store_root}/docs", schema))
    else:
        texts = spark.createDataFrame([], schema)
    both = texts.withColumn("_file", F.lit(True)).join(spark.read.schema("doc_id long, label string").parquet(labels), "doc_id", "full")
    no_file = F.col("_file").isNull()
    return both.select(
        "doc_id",
        "label",
        tx.split_of(F.col("doc_id"), test_pct, seed).alias("split"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(no_file, F.lit(MISSING_FILE)).otherwise(F.col("reason")).alias("reason"),
        F.when(no_file, F.lit(MISSING_FILE_MESSAGE)).otherwise(F.col("message")).alias("message"),
    )


def read_stream_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Current documents ``(doc_id, label, split, text)`` of a streaming ingest store."""
    return _current_documents(spark, store_root).select("doc_id", "label", "split", "text")


def read_stream_errors(spark: SparkSession, store_root: str) -> DataFrame:
    """Current error log ``(doc_id, reason, message)`` of a streaming ingest store."""
    return _current_documents(spark, store_root).where(F.col("reason").isNotNull()).select("doc_id", "reason", "message")


def stream_ingest_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the mail files as a stream into a document store; the final store equals a batch ingest."""
    root = new_work_dir(spark, "stream_ingest")
    stream = read_mail_stream(spark, f"{tables_dir.rstrip('/')}/mail_raw.parquet")
    ingest_stream(spark, stream, read_table(spark, tables_dir, "label_index"), root, f"{root}/_checkpoint")
    return read_stream_store(spark, root)


def score_stream(spark: SparkSession, stream: DataFrame, model: DataFrame, out_root: str, checkpoint: str) -> None:
    """Score each touched id's current copy with a model ``(feature_id, term, weight)``, per batch.

    Failed messages have empty text, hence a margin of 0. Scores go to a log table like the ingest.
    """
    model = model.where(F.col("term").isNotNull()).select("feature_id", "term", "weight")

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        docs = documents_of_copies(updates).select("doc_id", "text")
        key = f"batch_id={batch_id}"
        if key in st.committed_attempts(spark, f"{out_root}/scores"):
            return
        scored = md.score_terms(term_frequencies(docs), docs, model)
        st.write_attempt(scored.select("doc_id", "margin", "p_spam", "prediction"), f"{out_root}/scores", key)

    _run(current_copy_updates(stream).writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_scores(spark: SparkSession, out_root: str) -> DataFrame:
    """Current score of each message id from a streaming scoring log."""
    return latest_rows(st.read_committed(spark, f"{out_root}/scores")).select("doc_id", "margin", "p_spam", "prediction")


def stream_score_mail(spark: SparkSession, tables_dir: str, model_name: str = "wordlist") -> DataFrame:
    """Score arriving mail as a stream with a saved keyword model; each message's current score."""
    from mailsift.plans.scoring import model_weights

    root = new_work_dir(spark, "stream_score")
    model = model_weights(spark, tables_dir, model_name)
    stream = read_mail_stream(spark, f"{tables_dir.rstrip('/')}/mail_raw.parquet")
    score_stream(spark, stream, model, root, f"{root}/_checkpoint")
    return read_scores(spark, root)
