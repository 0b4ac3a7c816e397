"""Boolean trigram queries of regular expressions: what every match of a pattern must contain."""

from __future__ import annotations

import re
from itertools import product

# Alternatives of one pattern that are followed separately; beyond that it has no query.
MOST_ALTERNATIVES = 256

# A gap stands for text that isn't known; it can't occur in a pattern's own text.
_GAP = "\0"


def _texts(nodes) -> list[str]:
    """Known text of each way to match ``nodes``, with gaps, from Python's own parse of the pattern."""
    ways = [""]
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            options = [chr(value)]
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            options = [chr(code) for _, code in value]
        elif name == "SUBPATTERN":
            options = _texts(value[-1])
        elif name == "BRANCH":
            options = [text for branch in value[1] for text in _texts(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value
            once = _texts(inner)
            if (least, most) == (0, 1):
                options = ["", *once]
            else:
                options = [text + _GAP + text for text in once] if least else [_GAP]
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            options = [""]
        else:  # a class of characters, or anything else that doesn't fix the text
            options = [_GAP]
        ways = list(dict.fromkeys(a + b for a, b in product(ways, options)))
        if len(ways) > MOST_ALTERNATIVES:
            return [_GAP]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match holds entirely; None if a match needs no trigram."""
    clauses = set()
    for text in _texts(re._parser.parse(pattern)):
        runs = text.lower().split(_GAP)
        clause = frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        if not clause:
            return None
        clauses.add(clause)
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)
