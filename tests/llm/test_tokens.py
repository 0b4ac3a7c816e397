from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from mailsift.llm.byte_bpe import decode_ids, encode_texts, stretches
from mailsift.llm.packing import pack, sequence_borders
from mailsift.llm.rows import documents, tokenizer_file
from mailsift.llm.token_counts import count_tokens
from mailsift.llm.vocab import BYTE_BPE_PATTERN, TokenCounter, read_ranks

DOCS = "doc_id long, text string, source string"

# Made-up texts that are hard to split: white space runs, marks, special strings and other scripts.
ODD = [
    None, "", " ", "  ", "a  b", "a \n b", "\n\n a", "a  b", "it's  'they're", "x<|endoftext|> y", " <|endoftext|>", "é́ ß ñ",
    "日本語 テキスト", "🙂 🙃", "1234 5,678.90", "tab\tand  space ", "a\x1c b", "word " * 9000, "x" * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "a", "a", "b"][i % 4]) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


def _tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counter_agrees_with_the_library(name):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in ODD]
    else:
        from tokenizers import Tokenizer

        expected = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in ODD]
    counter = TokenCounter(path)
    assert [counter.count(t) for t in ODD] == expected


def test_counts_are_cached(spark, docs, scratch):
    path, cache = tokenizer_file("byte_bpe_50k.json"), os.path.join(scratch, "cache")
    tokenizer = _tokenizer()
    expected = sorted((r["doc_id"], len((r["text"] or "").encode()), len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect())
    few = count_tokens(docs.where("doc_id < 3"), path, cache).collect()
    assert sorted(map(tuple, few)) == expected[:3]
    assert sorted(map(tuple, count_tokens(docs, path, cache).collect())) == expected
    entries = spark.read.parquet(cache).count()
    assert entries == len({t or "" for t in ODD})
    assert sorted(map(tuple, count_tokens(docs, path, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == entries


def test_counts_of_rows_without_an_id(spark, scratch):
    rows = [(None, "only here"), (None, "only here"), (None, None), (None, "a  b"), (1, "a  b")]
    path, tokenizer = tokenizer_file("byte_bpe_50k.json"), _tokenizer()
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, os.path.join(scratch, "cache")).collect()
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_ids_and_bytes(spark, docs):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(found) == len(ODD) + 1
    for row in found:
        text = ODD[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()


def test_stretches_are_whole():
    text = "some words, and more. " * 50
    parts = stretches(text, 100)
    assert len(parts) > 5 and "".join(parts) == text


def _check_pieces(pieces, texts, length=1024):
    """Every id lies in exactly one piece, and sequences have no gaps and a proper size."""
    tokenizer, by_doc, by_sequence = _tokenizer(), {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert set(by_doc) == set(texts)
    for doc_id, parts in by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        for p in parts:
            own = np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes()
            assert (p["doc_tokens"], zlib.crc32(bytes(p["ids"]))) == (len(ids), zlib.crc32(own))
    sizes = []
    for parts in by_sequence.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        sizes.append(at)
    assert all(n == length or n < length and n & (n - 1) == 0 for n in sizes)
    return sizes


def test_packing_odd_texts(docs):
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.json"), length=64).collect()
    _check_pieces(pieces, dict(enumerate(ODD)), 64)
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == len(pieces)


def test_packing_mixes_sources(spark, small_dir):
    docs = documents(spark, small_dir)
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.json"), window_tokens=50_000).collect()
    _check_pieces(pieces, {r["doc_id"]: r["text"] for r in docs.collect()})
    total, longest = Counter(), Counter()
    for p in pieces:
        total[p["source"]] += p["length"]
        longest[p["source"]] = max(longest[p["source"]], p["doc_tokens"])
    last = max(p["window"] for p in pieces)
    everything = sum(total.values())
    for source in total:
        for window in range(last):
            sent = sum(p["length"] for p in pieces if p["source"] == source and p["window"] <= window)
            due = min(total[source], (window + 1) * 50_000 * total[source] / everything)
            assert -1 <= sent - due <= longest[source]


def test_packing_nothing(spark):
    assert pack(spark.createDataFrame([], DOCS), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_last_sequences_need_no_padding():
    assert sequence_borders(1024 * 3 + 700, 1024) == [3072, 3584, 3712, 3744, 3760, 3768]
    assert sequence_borders(2048, 1024) == []
