"""The jobs on the ``documents`` table as users call them: their columns, digests and flags."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from mailsift.llm import byte_bpe, exact_duplicates, language, packing, personal_data, quality_votes, secrets, token_alignment, token_counts
from mailsift.llm.rows import documents, tokenizer_file
from mailsift.llm.vocab import BYTE_BPE_PATTERN, read_ranks


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in documents(spark, small_dir).collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(job, spark, folder: str, schema: str) -> dict[int, tuple]:
    """The first columns of a job's result, by the first one; they must have exactly this schema."""
    found = job(spark, folder)
    names = [part.split()[0] for part in schema.split(", ")]
    assert found.select(names).schema.simpleString() == f"struct<{schema.replace(', ', ',').replace(' ', ':')}>"
    rows = found.select(names).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_packed_documents(spark, small_dir, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in texts.items()}
    pieces = packing.packed_documents(spark, small_dir).collect()
    for r in pieces:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)) and r["doc_tokens"] == len(ids[r["doc_id"]])
    assert sum(r["length"] for r in pieces) == sum(map(len, ids.values()))


def test_document_token_counts(spark, small_dir, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counts = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    found = _rows(token_counts.document_token_counts, spark, small_dir, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
    assert found == {i: (len(text.encode()), counts[i], counts[i] > 512) for i, text in texts.items()}


def test_exact_duplicate_documents(spark, small_dir, texts):
    same: dict[str, list[int]] = {}
    for i, text in sorted(texts.items()):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    assert _rows(exact_duplicates.exact_duplicate_documents, spark, small_dir, schema) == {
        i: (ids[0], len(ids), i == ids[0], _sha(text)) for text, ids in same.items() for i in ids
    }


def test_document_byte_bpe_round_trip(spark, small_dir, texts):
    import tiktoken

    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text) for i, text in texts.items()}
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert _rows(byte_bpe.document_byte_bpe_round_trip, spark, small_dir, schema) == {
        i: (len(x), _sha(",".join(map(str, x))), _sha(texts[i])) for i, x in ids.items()
    }


def test_document_secrets(spark, small_dir, texts):
    rules = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    found = _rows(secrets.document_secrets, spark, small_dir, schema)
    for i, text in texts.items():
        spans = sorted((m.start(), k, m.end()) for k, (_, p, flags, group, least) in enumerate(rules) for m in re.finditer(p, text, flags) if len(m[group]) >= least)
        listed = ",".join(f"{rules[k][0]}:{start}:{end}" for start, k, end in spans)
        assert found[i] == (*(sum(k == x for _, x, _ in spans) for k in range(3)), _sha(listed))


def test_document_personal_data(spark, small_dir, texts):
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    found = _rows(personal_data.document_personal_data, spark, small_dir, schema)
    for i, text in texts.items():
        spans = personal_data.pattern_spans(text)
        listed = ",".join(f"{personal_data.KINDS[k]}:{start}:{end}" for k, start, end in sorted(spans))
        assert found[i][:5] == (*(sum(k == x for x, _, _ in spans) for k in range(4)), _sha(listed))


@pytest.mark.parametrize(
    "job, schema, parts, apart",
    [
        (language.document_languages, "doc_id bigint, held_out boolean, lang_pred string, score double", 4, 2),
        (quality_votes.document_quality, "doc_id bigint, held_out boolean, score double, predicted int", 5, 0),
    ],
)
def test_held_out_documents(spark, small_dir, texts, job, schema, parts, apart):
    found = _rows(job, spark, small_dir, schema)
    assert {i: r[0] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % parts == apart for i in texts}
    score = schema.split(", ").index("score double") - 1
    assert all(0 <= r[score] <= 1 for r in found.values())


def test_aligned_documents(spark, small_dir, texts):
    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    found = _rows(token_alignment.aligned_documents, spark, small_dir, schema)
    assert set(found) == set(texts)
    assert all(n_best <= n_links <= min(n_a + n_b, count) for n_a, n_b, _, n_links, n_best, count, _ in found.values())
