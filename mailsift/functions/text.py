"""Column expressions for text: HTML to visible text, cleaning, tokens, message assembly.

These are built-in Spark SQL expressions that run inside whole-stage code generation on the
executors, except the HTML entity decoding, an Arrow-batched UDF (see
:mod:`mailsift.functions.entities`).
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.entities import decode_entities_and_space

END_MARKER = "$"

# Block-level HTML tags that separate words; every other tag is deleted without a separator.
BLOCK_TAGS = (
    "p div br li ul ol table tr td th h1 h2 h3 h4 h5 h6 blockquote pre hr form title".split()
)

# Comments, scripts and styles, whichever begins first: each may hold what looks like another.
_UNSEEN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)"
)
# The rest of a tag. A quoted attribute value may hold the sign that ends a tag.
_TAG_END = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>"""
_HEAD = r"(?is)<head\b[^>]*>.*?</head\s*>"
_BLOCK = r"(?i)</?(?:" + "|".join(BLOCK_TAGS) + r")\b" + _TAG_END
_OTHER_TAG = r"(?s)<[A-Za-z/!?]" + _TAG_END


def html_to_text(html: Column) -> Column:
    """Visible body text of an HTML document.

    Deletes script and style elements with their content, comments and the head element; turns
    block-level tags into a space and deletes other tags, keeping their text (built-in regular
    expressions); then decodes character entities in one left-to-right pass (so ``&amp;lt;`` gives
    ``&lt;``, as when ``&amp;`` is decoded last), collapses white space and trims. Entity decoding
    follows HTML5, including the legacy names without a semicolon (``&amp``, ``&eacute``), which
    Java's HTML 4 decoder leaves alone. A missing ``</body>`` is harmless, and text inside a script
    (even ``"</p>"``) never shows. Null stays null.
    """
    s = F.regexp_replace(html, _UNSEEN, "")
    s = F.regexp_replace(s, _HEAD, "")
    s = F.regexp_replace(s, _BLOCK, " ")
    s = F.regexp_replace(s, _OTHER_TAG, "")
    return decode_entities_and_space(s)


_KEPT = frozenset(f"{string.ascii_letters}{string.digits}$% ")
_SEPARATORS = "".join(c for c in map(chr, range(128)) if c not in _KEPT)


def normalize_text(text: Column) -> Column:
    """Every code point outside ``A-Za-z0-9$%`` and space becomes a space; lower-case; trim spaces.

    Inner runs of spaces are kept, so ``café`` gives ``caf`` and ``$100`` stays whole.
    """
    # Punctuation is looked up in a table, because a regular expression takes several times as long over it.
    ascii_cleaned = F.translate(text, _SEPARATORS, " " * len(_SEPARATORS))
    return F.trim(F.lower(F.regexp_replace(ascii_cleaned, r"[^\x00-\x7F]", " ")))


def tokenize(clean: Column, end_marker: bool = True) -> Column:
    """Maximal runs of non-space characters, in order, plus one final ``$`` marker token."""
    tokens = F.regexp_extract_all(clean, F.lit(r"[^ ]+"), 0)
    return F.array_append(tokens, F.lit(END_MARKER)) if end_marker else tokens


def plain_lines(plain: Column) -> Column:
    """Plain text as lines each ending in ``\\n``; line breaks may be ``\\n``, ``\\r\\n`` or ``\\r``."""
    unified = F.regexp_replace(F.regexp_replace(plain, "\r\n", "\n"), "\r", "\n")
    return (
        F.when(unified == "", F.lit(""))
        .when(unified.endswith("\n"), unified)
        .otherwise(F.concat(unified, F.lit("\n")))
    )


def assemble_text(subject: Column, html: Column, plain: Column, missing_subject: str = "null") -> Column:
    """Subject (or the word ``null``), then the HTML body text, then the plain lines, each ended by a newline.

    A message with both an HTML and a plain alternative thus carries its words twice.
    """
    head = F.concat(F.coalesce(subject, F.lit(missing_subject)), F.lit("\n"))
    body = F.when(html.isNotNull(), F.concat(html_to_text(html), F.lit("\n"))).otherwise(F.lit(""))
    tail = F.when(plain.isNotNull(), plain_lines(plain)).otherwise(F.lit(""))
    return F.concat(head, body, tail)


def split_bucket(doc_id: Column, seed: int = 42) -> Column:
    """Reproducible bucket in 0..99 of a message id: the first 32 bits of ``md5('<seed>:<id>')`` modulo 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_of(doc_id: Column, test_pct: int = 20, seed: int = 42) -> Column:
    """``'test'`` when the id's bucket is below ``test_pct``, else ``'train'``."""
    return F.when(split_bucket(doc_id, seed) < test_pct, F.lit("test")).otherwise(F.lit("train"))


def spam_class(label: Column) -> Column:
    """1 when the label is exactly ``'spam'``, 0 for any other label, null when there is none."""
    return F.when(label.isNull(), F.lit(None).cast("int")).when(label == "spam", 1).otherwise(0)
