"""Decoding of one raw mail file into subject, HTML body and plain body.

A per-message helper built on Python's standard :mod:`email` package. Spark applies it batch by
batch with ``mapInArrow`` (see :func:`mailsift.operators.messages.extract_messages`); nothing here
knows about Spark.

Rules:

* subject: the ``Subject`` header unfolded and with RFC 2047 encoded words decoded; ``None`` when
  the header is absent and ``""`` when it is empty.
* html / plain: the body of the first ``text/html`` / ``text/plain`` part in depth-first order that
  is not an attachment, with its transfer encoding undone. HTML is decoded by its declared charset
  (UTF-8 when none is declared), plain text always as UTF-8; undecodable bytes become U+FFFD.
  Calendar parts and attachments are never bodies.
* error: ``"empty_file"`` for empty content; ``"unknown_charset"`` when the HTML part declares a
  charset that cannot decode text, in which case the whole message is lost (subject included).
"""

from __future__ import annotations

import codecs
import email
import email.header
import email.policy
import re
from collections.abc import Iterator
from typing import NamedTuple

EMPTY_FILE = "empty_file"
UNKNOWN_CHARSET = "unknown_charset"

_SURROGATE = re.compile("[\ud800-\udfff]")
_FOLD = re.compile(r"\r?\n(?=[ \t])|\r(?=[ \t])")


class Parts(NamedTuple):
    subject: str | None
    html: str | None
    plain: str | None
    error: str | None
    message: str | None


def _fix_raw_bytes(text: str) -> str:
    # Header bytes outside ASCII reach Python as surrogate escapes; read them as UTF-8 instead.
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", errors="surrogateescape").decode("utf-8", errors="replace")


def decoded(data: bytes, charset: str) -> str:
    """``data`` as text, undecodable bytes as U+FFFD; LookupError if ``charset`` names no text encoding.

    Some names that Python knows can't decode mail (``undefined``, ``idna``), and some encodings
    can yield lone surrogates (``utf-7``), which are no characters.
    """
    try:
        if not codecs.lookup(charset)._is_text_encoding:
            raise LookupError(charset)
        text = data.decode(charset, errors="replace")
    except ValueError as e:
        raise LookupError(charset) from e
    return _SURROGATE.sub("\ufffd", text)


def _decode_subject(raw: str) -> str:
    unfolded = _fix_raw_bytes(_FOLD.sub("", raw))
    pieces = []
    try:
        chunks = email.header.decode_header(unfolded)
    except Exception:
        return unfolded
    for value, charset in chunks:
        if isinstance(value, str):
            pieces.append(value)
            continue
        try:
            pieces.append(decoded(value, charset or "us-ascii"))
        except LookupError:
            pieces.append(value.decode("utf-8", errors="replace"))
    return _fix_raw_bytes("".join(pieces))


def _payload_bytes(part: email.message.Message) -> bytes:
    try:
        data = part.get_payload(decode=True)
    except Exception:
        data = None
    if data is None:
        raw = part.get_payload()
        if isinstance(raw, str):
            return raw.encode("utf-8", errors="surrogateescape")
        return b""
    return data


def _is_attachment(part: email.message.Message) -> bool:
    try:
        return part.get_content_disposition() == "attachment"
    except Exception:
        return False


def _parts(message: email.message.Message) -> Iterator[email.message.Message]:
    """The parts that hold content, depth first, without attachments and all that lies in them."""
    waiting = [message]
    while waiting:
        part = waiting.pop()
        if part.is_multipart():
            if part is message or not _is_attachment(part):
                waiting += reversed(part.get_payload())
        elif not _is_attachment(part):
            yield part


def parse_message(content: bytes | None) -> Parts:
    """Split one mail file into its subject, first HTML body and first plain body, or an error."""
    if content is None or len(content) == 0:
        return Parts(None, None, None, EMPTY_FILE, "the file is empty")
    msg = email.message_from_bytes(content, policy=email.policy.compat32)
    # The raw value keeps 8-bit header bytes (as surrogate escapes) that msg.get would sanitise away.
    raw_subject = next((v for k, v in msg.raw_items() if k.lower() == "subject"), None)
    subject = None if raw_subject is None else _decode_subject(str(raw_subject))
    html_part = plain_part = None
    for part in _parts(msg):
        ctype = part.get_content_type()
        if ctype == "text/html" and html_part is None:
            html_part = part
        elif ctype == "text/plain" and plain_part is None:
            plain_part = part
        if html_part is not None and plain_part is not None:
            break
    html = plain = None
    if html_part is not None:
        charset = html_part.get_content_charset() or "utf-8"
        try:
            html = decoded(_payload_bytes(html_part), charset)
        except LookupError:
            return Parts(None, None, None, UNKNOWN_CHARSET, f"unknown charset {charset!r} in the HTML part")
    if plain_part is not None:
        plain = _payload_bytes(plain_part).decode("utf-8", errors="replace")
    return Parts(subject, html, plain, None, None)
