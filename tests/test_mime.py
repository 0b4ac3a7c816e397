"""Message decoding. Every message here is made up for the test."""

from __future__ import annotations

from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText

from mailsift.functions.mime import EMPTY_FILE, UNKNOWN_CHARSET, parse_message


def test_empty_file():
    p = parse_message(b"")
    assert p.error == EMPTY_FILE and p.subject is None and p.plain is None


def test_plain_quoted_printable_and_encoded_subject():
    raw = (
        b"From: a@mail.example\r\nSubject: =?utf-8?q?Caf=C3=A9?=\r\n =?utf-8?b?ZGVhbHM=?=\r\n"
        b"Content-Type: text/plain; charset=utf-8\r\nContent-Transfer-Encoding: quoted-printable\r\n\r\n"
        b"Save 50% now =E2=82=AC\r\n"
    )
    p = parse_message(raw)
    assert p.error is None
    assert p.subject == "Cafédeals"
    assert p.plain == "Save 50% now €\r\n"
    assert p.html is None


def test_alternative_takes_both_bodies_and_skips_attachments():
    msg = MIMEMultipart("mixed")
    msg["Subject"] = "Offer"
    alt = MIMEMultipart("alternative")
    alt.attach(MIMEText("cheap pills", "plain", "utf-8"))
    alt.attach(MIMEText("<p>cheap <b>pills</b></p>", "html", "iso-8859-1"))
    msg.attach(alt)
    att = MIMEText("attached words", "plain")
    att.add_header("Content-Disposition", "attachment", filename="a.txt")
    msg.attach(att)
    msg.attach(MIMEText("BEGIN:VCALENDAR", "calendar"))
    msg.attach(MIMEApplication(b"\x00\x01", Name="x.bin"))
    p = parse_message(msg.as_bytes())
    assert p.subject == "Offer"
    assert p.plain == "cheap pills"
    assert p.html == "<p>cheap <b>pills</b></p>"


def test_unknown_html_charset_loses_the_message():
    raw = b"Subject: hi\nContent-Type: text/html; charset=x-no-such-charset\n\n<p>hello</p>\n"
    p = parse_message(raw)
    assert p.error == UNKNOWN_CHARSET
    assert (p.subject, p.html, p.plain) == (None, None, None)


def test_missing_and_empty_subject_and_no_headers():
    assert parse_message(b"From: x@mail.example\n\nbody\n").subject is None
    assert parse_message(b"Subject:\n\nbody\n").subject == ""
    p = parse_message(b"this is not mail at all\njust words\n")
    assert p.error is None and p.subject is None and "just words" in p.plain


def test_invalid_bytes_become_replacement_characters():
    raw = b"Subject: caf\xc3\xa9 \xff\nContent-Type: text/plain; charset=us-ascii\n\nna\xc3\xafve \xff\n"
    p = parse_message(raw)
    assert p.subject == "café �"
    assert p.plain == "naïve �\n"


def test_attached_message_gives_no_body():
    inner = MIMEText("<p>inner</p>", "html")
    attached = MIMEMultipart("mixed")
    attached["Content-Disposition"] = "attachment"
    attached.attach(inner)
    outer = MIMEMultipart("mixed")
    outer.attach(attached)
    outer.attach(MIMEText("outer", "plain"))
    p = parse_message(outer.as_bytes())
    assert (p.html, p.plain.strip()) == (None, "outer")


def test_lone_surrogates_become_replacement_characters():
    p = parse_message(b"Content-Type: text/html; charset=utf-7\n\na+2AA-b")
    assert p.html == "a\ufffdb"
