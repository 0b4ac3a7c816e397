"""Hosts that a message links to."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_LINK = re.compile(r"https?://", re.IGNORECASE)
_PLAIN_LINK = re.compile(r"""https?://[^\s<>"]*""", re.IGNORECASE)
_HOST = re.compile(r"(?:[^\W_]|[.-])*")


class _Anchors(HTMLParser):
    """Collects the targets of links; comments and scripts hold none."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.targets += [value.strip() for name, value in attrs[::-1] if name == "href" and value][-1:]


def host_of(link: str) -> str:
    """The host of a web address in lower case, without user, port and final dots; empty if there is none."""
    place = re.split(r"[/?#]", link.split("//", 1)[1], maxsplit=1)[0].rpartition("@")[2]
    return _HOST.match(place)[0].rstrip(".").lower()


def linked_hosts(html: str | None, plain: str | None) -> list[str]:
    """Each host that the HTML or plain text of a message links to, once, in order of the alphabet."""
    parser = _Anchors()
    parser.feed(html or "")
    parser.close()
    links = [target for target in parser.targets if _LINK.match(target)] + _PLAIN_LINK.findall(plain or "")
    return sorted({host_of(link) for link in links} - {""})
