"""Alignment of two tokenizers over the same texts, and which ids stand for each other.

Both give every text as a row of tokens that cover the same bytes. Tokens are linked when their bytes
overlap, and a cut lies wherever tokens of both end together. All texts of a block are walked in
lockstep: a state vector holds for each text one pointer into each row of tokens. A step links the
tokens under the pointers of all texts and moves on the one that ends first, or both at a cut.
Finished texts leave the vector. Long texts are walked in several places at once.

How often an id pair is linked is counted over the whole corpus. A block adds each of its pairs once,
with a count. So a pair that nearly every text has is still a small share of the rows to be summed.
Texts and pairs are rows of their own, and what a block needs to know comes to it as a sorted stream, so
no row and no group grows with a block's size.
"""

from __future__ import annotations

import hashlib
import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, map_batches, tokenizer_file, written
from mailsift.llm.vocab import WordMemory, byte_bpe_encoding

BLOCK_CHARACTERS = 8_000_000  # text whose links are counted together
PART_CHARACTERS = 500_000  # text that is aligned at once
REMEMBERED_WORDS = 300_000
LANE = 256  # tokens of one text that a pointer walks over

SPACE = "▁"  # how pieces write a space

TEXT = "struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,links:binary>"
# A row is a text of the block, or a pair with the number of its links in the block.
BLOCKS = f"block long, doc {TEXT}, pair long, n long"
_TEXT_ARROW = pa.struct([*((name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("links", pa.binary())])
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenPair:
    """Ids of a text by a byte-level vocabulary (A) and by a piece model (B), as bytes of native 32-bit integers.

    A text gets a space in front. Words are encoded one by one: no token of either has a space behind
    another character.
    """

    def __init__(self, bytes_file: str, pieces_file: str):
        import sentencepiece

        encoding = byte_bpe_encoding(bytes_file)
        model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or model.encode("a", out_type=str)[0][0] != SPACE:
            raise ValueError(f"{pieces_file} does not split texts before spaces")
        self.bytes_of_piece = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        special = encoding.special_tokens_set
        ids = range(encoding.max_token_value + 1)
        self.a_sizes = np.array([0 if i in {encoding.encode_single_token(s) for s in special} else len(encoding.decode_single_token_bytes(i)) for i in ids])
        self.b_sizes = np.array([len(b) for b in self.bytes_of_piece])
        alone, encode_pieces = [model.piece_to_id(SPACE)], model.encode_as_ids

        def encode(piece: str) -> tuple[bytes, bytes] | None:
            """Ids of a piece that starts with a space; None if model B doesn't give its bytes back."""
            if not piece:
                return b"", b""
            b = encode_pieces(piece[1:]) if len(piece) > 1 else alone
            if b"".join([self.bytes_of_piece[i] for i in b]) != piece.encode():
                return None
            return array("I", encoding.encode_ordinary(piece)).tobytes(), array("I", b).tobytes()

        self.memory = WordMemory(encode, REMEMBERED_WORDS)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Both rows of ids; none for a text that is empty or that B can't give back."""
        values = self.memory.values_of(" " + text) if text else []
        if None in values:
            return b"", b""
        return b"".join([a for a, _ in values]), b"".join([b for _, b in values])


def walk(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of many texts, laid end to end.

    ``a_ends`` and ``b_ends`` say where tokens end, in bytes from the first text's start, and ``texts`` holds
    the number of the first A token of each text, and last that of all. Returns the links as token numbers of A and
    of B, in order, and for each A token whether a cut follows it.
    """
    starts = np.concatenate([np.arange(first, end, LANE) for first, end in zip(texts[:-1], texts[1:])] or [texts[:0]])
    stops = np.append(starts[1:], texts[-1])
    begins = np.concatenate([[0], a_ends])
    i, j, stop = starts.copy(), np.searchsorted(b_ends, begins[starts], "right"), stops
    # Pointers only move on, so the sum of both is a link's place among all.
    linked = np.full(len(a_ends) + len(b_ends), -1, np.int64)
    cut = np.zeros(len(a_ends), bool)
    while len(i):
        linked[i + j] = i
        a, b = a_ends[i], b_ends[j]
        cut[i[a == b]] = True
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    places = np.flatnonzero(linked >= 0)
    return linked[places], places - linked[places], cut


def _written_ids(limit: int, ends: str) -> np.ndarray:
    """Each id below ``limit`` in decimal, followed by each of ``ends``, as rows of bytes padded with zeros."""
    width = len(str(limit)) + 1
    texts = [f"{i}{end}".encode().ljust(width, b"\0") for i in range(limit) for end in ends]
    return np.frombuffer(b"".join(texts), np.uint8).reshape(-1, width)


class _Align:
    def __init__(self, bytes_file: str, pieces_file: str):
        self.files = bytes_file, pieces_file

    def start(self) -> None:
        self.tokens = TokenPair(*self.files)
        # A's ids end with a comma or, last in their group, with a bar; B's with a comma or a semicolon.
        a, b = _written_ids(len(self.tokens.a_sizes), ",|"), _written_ids(len(self.tokens.b_sizes), ",;")
        width = max(a.shape[1], b.shape[1])
        self.texts = np.concatenate([np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b)])
        self.text_sizes = (self.texts > 0).sum(1)
        self.b_texts = len(a)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        blocks, parts, ids, encoded, size, aligned = [], [], [], [], 0, 0
        for doc_id, cell in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = cell.as_py()
            ids.append(doc_id)
            encoded.append(self.tokens.encode(text))
            size += len(text or "")
            if size >= PART_CHARACTERS:
                parts.append(self.part(ids, encoded))
                ids, encoded, size, aligned = [], [], 0, aligned + size
            if aligned >= BLOCK_CHARACTERS:
                blocks.append(self.block(parts))
                parts, aligned = [], 0
        if ids:
            parts.append(self.part(ids, encoded))
        if parts:
            blocks.append(self.block(parts))
        return {name: pa.concat_arrays([block[name] for block in blocks]) for name in blocks[0]}

    def block(self, parts: list[dict]) -> dict:
        """Rows of all texts of the parts, then of their pairs; a text's ``links`` are places among the sorted pairs."""
        pairs, counts = np.unique(np.concatenate([part["links"] for part in parts]), return_counts=True)
        columns = [pa.concat_arrays([pa.array(part[field.name], field.type) for part in parts]) for field in list(_TEXT_ARROW)[:-1]]
        places = b"".join([np.searchsorted(pairs, part["links"]).astype("<u4").tobytes() for part in parts])
        ends = np.cumsum([0, *(4 * n for part in parts for n in part["n_links"].tolist())]).astype("i4")
        links = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(places)])
        texts = pa.StructArray.from_arrays([*columns, links], fields=list(_TEXT_ARROW))
        return {
            "block": pa.array(np.full(len(texts) + len(pairs), uuid.uuid4().int >> 65, np.int64)),
            "doc": pa.concat_arrays([texts, pa.nulls(len(pairs), _TEXT_ARROW)]),
            "pair": pa.concat_arrays([pa.nulls(len(texts), pa.int64()), pa.array(pairs)]),
            "n": pa.concat_arrays([pa.nulls(len(texts), pa.int64()), pa.array(counts)]),
        }

    def part(self, doc_ids: list, encoded: list[tuple[bytes, bytes]]) -> dict:
        """Align some texts; ``links`` holds the id pair of each link."""
        a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in zip(*encoded))
        n_a, n_b = (np.array([len(x) // 4 for x in side]) for side in zip(*encoded))
        a_first, b_first = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        i, j, cut = walk(np.cumsum(self.tokens.a_sizes[a]), np.cumsum(self.tokens.b_sizes[b]), a_first)
        link_first, cut_first = np.searchsorted(i, a_first), np.concatenate([[0], np.cumsum(cut)])[a_first]
        return {
            "doc_id": doc_ids,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(cut_first),
            "n_links": np.diff(link_first),
            "groups_sha256": self.digests(a, b, i, j, cut, a_first, b_first),
            "links": a[i] << 32 | b[j],
        }

    def digests(self, a, b, i, j, cut, a_first, b_first) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        a_cuts = np.flatnonzero(cut)
        # The last link of a group joins the tokens that end together.
        last = np.zeros(len(i), bool)
        last[:-1] = (i[1:] != i[:-1]) & (j[1:] != j[:-1])
        last[-1:] = True
        b_cuts = j[last]
        b_cut = np.zeros(len(b), bool)
        b_cut[b_cuts] = True
        a_group, b_group = np.cumsum(cut) - cut, np.cumsum(b_cut) - b_cut
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], b_cuts + 1])[a_group]] = 2 * a + cut
        order[np.arange(len(b)) + (a_cuts + 1)[b_group]] = self.b_texts + 2 * b + b_cut
        places = np.concatenate([[0], np.cumsum(self.text_sizes[order])])[a_first + b_first]
        written_ids = self.texts[order].ravel()
        whole = written_ids[written_ids > 0].tobytes()
        return [hashlib.sha256(whole[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(places[:-1].tolist(), places[1:].tolist())]


def align(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Align all texts of ``docs`` (``doc_id``, ``text``); a stored table of texts and of linked pairs, in blocks.

    ``bytes_file`` is a byte-level vocabulary (A), ``pieces_file`` a piece model (B) that puts a space before a
    text; A's texts get one too. Special tokens inside texts are plain text. Null and empty texts, and those whose bytes B doesn't
    give back, have no tokens. Repeated rows count as often as they come.
    """
    return written(map_batches(docs.select("doc_id", "text"), _Align(bytes_file, pieces_file), BLOCKS), "aligned-blocks")


def linked_ids(blocks: DataFrame) -> DataFrame:
    """``pair``, ``a``, ``b``, ``n`` and ``best`` for each id pair that is linked anywhere in ``blocks``.

    ``n`` counts the links, and ``best`` marks the highest count of the B id. This is the table by which the
    embeddings of one vocabulary can be started from those of the other.
    """
    totals = blocks.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))
    totals = written(totals.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b"), "n"), "linked-ids")
    # At most one row per id of the vocabulary.
    highest = totals.groupBy("b").agg(F.max("n").alias("_highest"))
    return totals.join(F.broadcast(highest), "b").select("pair", "a", "b", "n", (F.col("n") == F.col("_highest")).alias("best"))


class _Look:
    """What the corpus-wide counts say about the links of each text; a block's pairs come before its texts."""

    def start(self) -> None:
        self.block, self.known = None, []

    def __call__(self, batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {field.split()[0]: [] for field in ALIGNED.split(", ")}
        blocks, is_text = batch["block"].to_numpy(), batch["doc"].is_valid().to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_text[1:] != is_text[:-1])) + 1
        for first, end in zip([0, *changes.tolist()], [*changes.tolist(), len(blocks)]):
            if blocks[first] != self.block:
                self.block, self.known = blocks[first], []
            if is_text[first]:
                self.look(batch["doc"][first:end], out)
            else:
                # Copied, so that the batch can go.
                self.known.append([batch[name][first:end].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("n", "best")])
        return out

    def look(self, texts: pa.StructArray, out: dict[str, list]) -> None:
        if len(self.known) > 1:
            self.known = [[np.concatenate(column) for column in zip(*self.known)]]
        column = dict(zip([field.name for field in texts.type], texts.flatten()))
        links = np.frombuffer(b"".join(column.pop("links").to_pylist()), "<u4")
        ends = np.concatenate([[0], np.cumsum(column["n_links"].to_numpy())])
        for name, values in zip(("count_sum", "n_best"), self.known[0] if self.known else [np.zeros(0, np.int64)] * 2):
            out[name] += np.diff(np.concatenate([[0], np.cumsum(values[links])])[ends]).tolist()
        for name, values in column.items():
            out[name] += values.to_pylist()


def document_links(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per text of ``blocks``: tokens by A and by B, groups, links, and how usual the links are by ``ids``.

    ``n_best`` counts links that are their B id's most frequent, and ``count_sum`` adds up the corpus-wide
    counts of all links.
    """
    # A block asks for each of its pairs once.
    known = blocks.where("pair is not null").select("block", "pair").join(ids.select("pair", "n", "best"), "pair")
    rows = known.unionByName(blocks.where("doc is not null").select("block", "doc"), allowMissingColumns=True)
    ordered = rows.repartition("block").sortWithinPartitions("block", F.col("pair").asc_nulls_last())
    return map_batches(ordered.select("block", "doc", "n", "best"), _Look(), ALIGNED)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    blocks = align(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return document_links(blocks, linked_ids(blocks))
