from __future__ import annotations

import hashlib
import json
from collections import Counter

import pytest

from mailsift.llm import token_alignment
from mailsift.llm.rows import tokenizer_file
from mailsift.llm.token_alignment import align, document_links, linked_ids

# Made-up texts that tokenizers split in unlike ways.
ODD = [
    None, "", " ", "  ", "a", "plain words here", "it's  'they're", "tab\tand \n\n lines \n", "x<|endoftext|> y", "<s> </s>", "é́ ß ñ ﬁ",
    "日本語 テキスト", "🙂 🙃 ", "1234 5,678.90", "a ▁ b", "\x00 null", "word " * 700, "x" * 3000, " leading", "same text", "same text",
]


def _tokens(text: str | None) -> tuple[list, list]:
    """(id, bytes) of each token by both libraries, applied to the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    if not text:
        return [], []
    found = a.encode(" " + text, add_special_tokens=False)
    plain = [*range(33, 127), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    left = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    return (left, right) if b"".join(x for _, x in left) == whole == b"".join(x for _, x in right) else ([], [])


def _expected(texts: list[str | None]) -> list[tuple]:
    described, usual = [], Counter()
    for text in texts:
        placed = []
        for side in _tokens(text):
            at, spans = 0, []
            for i, data in side:
                spans.append((i, at, at + len(data)))
                at += len(data)
            placed.append(spans)
        a, b = placed
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 1000 else _links_of_long(a, b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in placed))
            start = end
        usual.update(links)
        described.append((len(a), len(b), links, groups))
    highest = Counter()
    for (_, j), n in usual.items():
        highest[j] = max(highest[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(usual[x] == highest[x[1]] for x in links), sum(usual[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, links, groups in described
    ]


def _links_of_long(a: list, b: list) -> list:
    return [(i, j) for i, s, e in a for j, t, f in b if t < e and s < f]


@pytest.mark.parametrize("characters, lane", [(8_000_000, 256), (40, 3)])
def test_alignment_agrees_with_overlapping_spans(spark, monkeypatch, characters, lane):
    monkeypatch.setattr(token_alignment, "LANE", lane)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", characters)
    monkeypatch.setattr(token_alignment, "PART_CHARACTERS", characters // 3)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD)], "doc_id long, text string, pair string")
    blocks = align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = document_links(blocks, linked_ids(blocks)).orderBy("doc_id").collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert [tuple(row[name] for name in names) for row in found] == _expected(ODD)


def test_alignment_of_an_empty_table_and_of_rows_without_an_id(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    blocks = align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert document_links(blocks, linked_ids(blocks)).isEmpty()
    blocks = align(spark.createDataFrame([(None, "a word"), (None, "a word"), (None, None)], "doc_id long, text string"), *files)
    assert sorted(row["n_a"] for row in document_links(blocks, linked_ids(blocks)).collect()) == [0, 2, 2]


def test_rows_stay_small_however_many_pairs_a_block_has(spark):
    texts = [" ".join(f"w{i * k}" for i in range(300)) for k in range(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    blocks = align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    sizes = [len(json.dumps(row.asDict(recursive=True), default=repr)) for row in blocks.collect()]
    assert blocks.select("block").distinct().count() == 1 and max(sizes) < 40 * max(map(len, texts))
