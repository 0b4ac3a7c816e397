from __future__ import annotations

import pyarrow as pa
import pytest
from mailsift.session import SMALL_BATCH_BYTES

# Stored documents made up for the test: id, label, split, text.
ROWS = [
    (1, "spam", "train", "win money $"), (2, "spam", "test", "win money $"), (3, None, "train", "win money $"),
    (4, "ham", "train", "meet win $"), (5, "ham", "train", "$"), (6, "spam", "train", "$"), (7, "ham", "train", "meet noon noon $"),
    (8, None, "train", "other $"), (9, None, "test", "other $"), (10, "spam", "train", ""), (11, "spam", "train", ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, label string, split string, text string")


def test_hosts_of_links():
    from mailsift.functions.links import linked_hosts

    html = """<A HREF=' HTTP://a.example@B.example:80/x'>x</A><a href="https://c.example?q">y</a><a href="/local"><a name=x>
    <!-- <a href="http://hidden.example"> --><script>'<a href="http://script.example">'</script><a href="http&#58;//d.example./">"""
    assert linked_hosts(html, None) == ["b.example", "c.example", "d.example"]
    assert linked_hosts(None, 'see https://E.example, <http://f-g.example/x> "http://h.example" http:// http:///x') == ["e.example", "f-g.example", "h.example"]
    assert linked_hosts(None, None) == []
