from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailsift import session
from mailsift.operators.messages import extract_messages


@pytest.mark.parametrize("how", ["inner", "left"])
def test_heavy_keys_join_like_others(spark, monkeypatch, how):
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 3)
    monkeypatch.setattr(session, "MOST_HEAVY_KEYS", 4)
    rows = spark.range(1000).select(F.when(F.col("id") < 600, 0).otherwise(F.col("id") % 50).alias("key"), "id")
    table = rows.groupBy("key").agg(F.count("*").alias("n")).where("key != 7").withColumn("value", F.col("key") * 2)
    found = session.join_counted(rows, table, ["key"], "n", how).collect()
    expected = rows.join(table.drop("n"), "key", how).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_python_workers_are_sent_few_mails_at_once(spark):
    mails = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.expr("cast(repeat('x', 20000) as binary)").alias("content"))
    extract_messages(mails)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    found = mails.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 400
    assert max(r["bytes"] for r in found) < 1.1 * session.SMALL_BATCH_BYTES


def test_a_session_keeps_its_own_limit_of_batches(spark):
    other = spark.newSession()
    other.conf.set(session.WORKER_BATCH_SETTING, "5m")
    session.limit_worker_batches(other)
    assert other.conf.get(session.WORKER_BATCH_SETTING) == "5m"
