"""Jobs over raw mail, the label index and the document store, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet (``mail_raw``, ``label_index``,
``documents``, ``pages``, ...). Jobs that write (a quarantine table, a merged store) do so under a
fresh folder in the shared checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import text as tx
from mailsift.functions.numbering import number_rows
from mailsift.operators import messages as msg
from mailsift.operators.features import corpus_counts as count_corpus
from mailsift.plans import corpus
from mailsift.plans.ingest import ingest_frame, ingest_to_store
from mailsift.session import new_work_dir, spread_for_cpu
from mailsift.sources import mail
from mailsift.sources import store as st
from mailsift.sources.tables import read_table


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered mail file, with its id taken from the file name."""
    return mail.scan_messages(spark, tables_dir)


def read_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per message id from the label index; the last valid line for an id wins."""
    return mail.read_label_index(read_table(spark, tables_dir, "label_index"))


def label_index_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label index lines that cannot be parsed, written to a quarantine table and read back."""
    rejects = mail.label_index_rejects(read_table(spark, tables_dir, "label_index"))
    out = new_work_dir(spark, "label_rejects")
    rejects.write.parquet(out)
    return spark.read.parquet(out)


def extract_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, first HTML body and first plain body (or an error) of each message's current copy."""
    parts = msg.extract_messages(msg.current_copies(mail.scan_messages(spark, tables_dir)))
    return parts.select("doc_id", "subject", "html", "plain", "error")


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible body text of each raw web page of the ``pages`` table."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", tx.html_to_text(F.col("html")).alias("body_text"))


def assemble_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, HTML body text and plain text of each parsed message, joined by newlines."""
    parts = msg.extract_messages(msg.current_copies(mail.scan_messages(spark, tables_dir)))
    return msg.parts_text(parts)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table's text cleaned to lower-case ASCII letters, digits, ``$``, ``%`` and spaces."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", tx.normalize_text(F.col("text")).alias("clean"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the cleaned ``documents`` text, with the final ``$`` marker."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", tx.tokenize(tx.normalize_text(F.col("text"))).alias("tokens"))


def stem_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of the ``documents`` tokens, rejoined in order by single spaces."""
    docs = spread_for_cpu(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", msg.stemmed_text(F.col("text")).alias("text"))


def error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that could not be read or parsed, with the reason, as written next to the store."""
    return corpus.errors(spark, tables_dir).select("doc_id", "reason", "message")


def assign_split(spark: SparkSession, tables_dir: str, test_pct: int = 20, seed: int = 42) -> DataFrame:
    """Reproducible train/test assignment of each message id, from the id alone."""
    ids = read_table(spark, tables_dir, "mail_raw").select("doc_id").distinct()
    return ids.select(
        "doc_id", tx.split_bucket(F.col("doc_id"), seed).alias("bucket"), tx.split_of(F.col("doc_id"), test_pct, seed).alias("split")
    )


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels as the 0/1 class (1 only for exactly ``spam``) and back to class names."""
    labels = read_label_index(spark, tables_dir)
    y = F.when(F.col("label") == "spam", 1).otherwise(0)
    return labels.select(
        "doc_id", "label", y.alias("y"), F.when(y == 1, F.lit("spam")).otherwise(F.lit("ham")).alias("class_name")
    )


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message id with a file or a label: its label (or null) and whether it has a file."""
    files = read_table(spark, tables_dir, "mail_raw").select("doc_id").distinct().withColumn("_f", F.lit(True))
    joined = files.join(read_label_index(spark, tables_dir), "doc_id", "full")
    return joined.select("doc_id", "label", F.coalesce("_f", F.lit(False)).alias("has_file"))


def ingest_mail_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored, labelled, split, cleaned and stemmed document per message id."""
    return corpus.documents(spark, tables_dir)


def _cutoff(raw: DataFrame):
    r = raw.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if r["lo"] is None:
        return None
    return r["lo"] + (r["hi"] - r["lo"]) / 2


def upsert_documents(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Ingest the files received before ``cutoff`` into a store, then merge a batch of the later ones.

    The batch holds every id with a file at or after the cutoff, ingested from all its copies; the
    merge writes a new store version and switches to it, so the result equals a full ingest.
    """
    raw = mail.message_files(read_table(spark, tables_dir, "mail_raw"))
    label_index = read_table(spark, tables_dir, "label_index")
    cutoff = cutoff if cutoff is not None else _cutoff(raw)
    root = new_work_dir(spark, "upsert")
    early = raw.where(F.col("received_at") < F.lit(cutoff)) if cutoff is not None else raw.limit(0)
    ingest_to_store(spark, early, label_index, root)
    late_ids = raw.where(F.col("received_at") >= F.lit(cutoff)).select("doc_id").distinct() if cutoff is not None else raw.select("doc_id").limit(0)
    batch_raw = raw.join(late_ids, "doc_id", "left_semi")
    batch_labels = mail.read_label_index(label_index).join(late_ids, "doc_id", "left_semi")
    st.upsert(spark, root, ingest_frame(batch_raw, batch_labels))
    return st.read_store(spark, root).select("doc_id", "label", "split", "text")


def read_documents(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Stored documents for the requested ids (by default every id of the label index and the mail files)."""
    if ids is None:
        labelled = read_label_index(spark, tables_dir).select("doc_id")
        files = read_table(spark, tables_dir, "mail_raw").select("doc_id")
        ids = labelled.unionByName(files)
    return st.read_documents(corpus.documents(spark, tables_dir), ids)


def documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents as four-field JSON exchange records."""
    return st.documents_json(corpus.documents(spark, tables_dir))


def documents_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents parsed back from their JSON exchange records (a round trip of the store)."""
    return st.documents_from_json(documents_json(spark, tables_dir))


def resume_ingest(spark: SparkSession, tables_dir: str, n_batches: int = 4, stop_after: int = 2) -> DataFrame:
    """Ingest in ``n_batches`` committed batches, stop after ``stop_after`` of them, then resume.

    The restart redoes only the uncommitted batches, and readers never see the half-written version;
    the final store holds every id exactly once, like an uninterrupted run.
    """
    raw = mail.message_files(read_table(spark, tables_dir, "mail_raw"))
    label_index = read_table(spark, tables_dir, "label_index")
    root = new_work_dir(spark, "resume")
    ingest_to_store(spark, raw, label_index, root, n_batches=n_batches, only_batches=list(range(stop_after)))
    ingest_to_store(spark, raw, label_index, root, n_batches=n_batches)
    return st.read_store(spark, root).select("doc_id", "label", "split", "text")


def lower_median_line(label_index: DataFrame):
    """The ⌈N/2⌉-th smallest ``line_no``: with unique line numbers, the lines at or below it are
    exactly those at or below the median. Found by distributed numbering, not in one task."""
    n = label_index.count()
    if n == 0:
        return None
    k = (n + 1) // 2
    numbered = number_rows(label_index.select("line_no"), ["line_no"], name="_k")
    return numbered.where(F.col("_k") == k).first()["line_no"]


def apply_label_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ingested with the first half of the label index, relabelled by the second half."""
    raw = mail.message_files(read_table(spark, tables_dir, "mail_raw"))
    label_index = read_table(spark, tables_dir, "label_index")
    median = lower_median_line(label_index)
    old = label_index.where(F.col("line_no") <= median)
    new = label_index.where(F.col("line_no") > median)
    root = new_work_dir(spark, "relabel")
    ingest_to_store(spark, raw, old, root)
    st.upsert(spark, root, msg.relabelled(st.read_store(spark, root), mail.read_label_index(new)))
    return st.read_store(spark, root).select("doc_id", "label", "split", "text")


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the stored corpus: documents, labels, splits, errors, terms and tokens."""
    return count_corpus(corpus.documents(spark, tables_dir), corpus.errors(spark, tables_dir), corpus.vocabulary(spark, tables_dir))


# DuckDB statements of what some of these jobs return, over the input tables as views of the same
# names; the tests compare the jobs with them.

LABELS_BY_LAST_VALID_LINE_SQL = r"""
WITH pieces AS (
    SELECT line_no, string_split(replace(line, ' ', ''), '../data/inmail.') AS p FROM label_index
), valid AS (
    SELECT line_no, p[1] AS label, CAST(p[2] AS BIGINT) AS doc_id
    FROM pieces WHERE len(p) = 2 AND regexp_full_match(p[2], '[0-9]+')
)
SELECT doc_id, arg_max(label, line_no) AS label FROM valid GROUP BY doc_id
"""

INVALID_LABEL_LINES_SQL = r"""
WITH pieces AS (
    SELECT line_no, line, string_split(replace(line, ' ', ''), '../data/inmail.') AS p FROM label_index
)
SELECT line_no, line FROM pieces
WHERE NOT (len(p) = 2 AND regexp_full_match(p[2], '[0-9]+'))
"""

LABEL_CLASSES_SQL = f"""
WITH labels AS ({LABELS_BY_LAST_VALID_LINE_SQL})
SELECT doc_id, label, CAST(CASE WHEN label = 'spam' THEN 1 ELSE 0 END AS INTEGER) AS y,
       CASE WHEN label = 'spam' THEN 'spam' ELSE 'ham' END AS class_name
FROM labels
"""

FILES_WITH_LABELS_SQL = f"""
WITH labels AS ({LABELS_BY_LAST_VALID_LINE_SQL}),
files AS (SELECT DISTINCT doc_id FROM mail_raw)
SELECT coalesce(f.doc_id, l.doc_id) AS doc_id, l.label, f.doc_id IS NOT NULL AS has_file
FROM files f FULL OUTER JOIN labels l ON f.doc_id = l.doc_id
"""

SPLIT_BY_ID_HASH_SQL = r"""
SELECT doc_id, bucket, CASE WHEN bucket < 20 THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT DISTINCT doc_id,
           CAST(('0x' || substr(md5('42:' || CAST(doc_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
    FROM mail_raw
)
"""

MAIL_FILES_SQL = r"""
SELECT CAST(regexp_extract(path, 'inmail\.([0-9]+)$', 1) AS BIGINT) AS doc_id, path, received_at, length, content
FROM mail_raw
"""

CLEANED_TEXT_SQL = r"""
SELECT doc_id, trim(lower(regexp_replace(text, '[^A-Za-z0-9$% ]', ' ', 'g')), ' ') AS clean FROM documents
"""

TOKENS_SQL = f"""
WITH c AS ({CLEANED_TEXT_SQL})
SELECT doc_id, CASE WHEN clean IS NULL THEN NULL ELSE list_append(regexp_extract_all(clean, '[^ ]+'), '$') END AS tokens
FROM c
"""
