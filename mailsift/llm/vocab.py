"""Token ids of whole texts by local vocabulary files, with a bounded memory of words already encoded.

Byte-level vocabularies split a text by a pattern before merging bytes, and no match of that pattern
holds a non-space character followed by white space. So a text may be cut before every space that
follows a non-space character, and the pieces encoded one by one give the ids of the whole text.
Most pieces are words seen before, which a dictionary answers.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from array import array

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Splits a text into the units whose bytes are merged, one by one.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words kept in memory by one Python worker. Long ones, such as paragraphs in a script without spaces,
# rarely come again and aren't kept.
REMEMBERED_WORDS = 700_000
LONGEST_REMEMBERED = 40

_SPACE_AFTER_WHITE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class WordMemory(dict):
    """Values of ``encode(" " + word)`` by word.

    When half of the space is full, the words in it become the old ones, and the former old ones go.
    An old word that is asked for again is kept, so frequent words stay for good.
    """

    def __init__(self, encode, most: int = REMEMBERED_WORDS):
        super().__init__()
        self.encode, self.most, self.old = encode, most, {}

    def __missing__(self, word: str):
        value = self.old.get(word)
        if value is None:
            value = self.encode(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if 2 * len(self) >= self.most:
                self.old = dict(self)
                self.clear()
            self[word] = value
        return value

    def values_of(self, text: str) -> list:
        """One value per piece of ``text``, in order."""
        if _SPACE_AFTER_WHITE.search(text):
            return [self.encode(piece) for piece in _BEFORE_SPACE.split(text)]
        first, *words = text.split(" ")
        return [self.encode(first), *map(self.__getitem__, words)]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level JSON vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def byte_bpe_encoding(path: str):
    """An encoder with the ids of a byte-level BPE vocabulary file, ``.tiktoken`` or ``.json``.

    Special tokens of a JSON vocabulary are recognised inside texts, as its own library does.
    """
    import tiktoken

    if not path.endswith(".json"):
        return tiktoken.Encoding("ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class IdEncoder:
    """Ids of whole texts as little-endian unsigned bytes, 2 per id where the vocabulary allows it."""

    def __init__(self, path: str):
        encoding = byte_bpe_encoding(path)
        self.width = 2 if encoding.max_token_value < 1 << 16 else 4
        kind, special = "H" if self.width == 2 else "I", tuple(encoding.special_tokens_set)

        def encode(piece: str) -> bytes:
            rare = any(token in piece for token in special)
            ids = array(kind, encoding.encode(piece, allowed_special="all") if rare else encoding.encode_ordinary(piece))
            if sys.byteorder == "big":
                ids.byteswap()
            return ids.tobytes()

        self.memory = WordMemory(encode)

    def ids(self, text: str | None) -> bytes:
        return b"".join(self.memory.values_of(text)) if text else b""


class TokenCounter:
    """Token counts of whole texts as the vocabulary's own library gives them."""

    def __init__(self, path: str):
        self.memory = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda text: len(model.encode(text, num_threads=1))
            return
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        spec = json.loads(tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        simple = not spec["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex")
        if simple and not split.get("add_prefix_space") and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            self.memory = WordMemory(self.encode)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(self.memory.values_of(text)) if self.memory is not None else self.encode(text)
