"""Porter's suffix-stripping stemmer, as a small per-word helper.

The rules are those of M. F. Porter, "An algorithm for suffix stripping" (Program 14(3), 1980), with
the two later changes that its author made: ``bli`` becomes ``ble``, and ``logi`` becomes ``log``.
Words of one or two characters stay as they are, and every character other than ``a`` to ``z`` counts
as a consonant.

Each step looks for the longest suffix in its table, and then asks whether what stands before it is
enough of a word. That question is answered by the word's pattern, one ``v`` or ``c`` per letter.
"""

from __future__ import annotations

from functools import lru_cache


def _table(rules: str) -> dict[str, str]:
    """``"old>new ..."`` as a dictionary."""
    return dict(rule.split(">") for rule in rules.split())


PLURALS = _table("sses>ss ies>i ss>ss s>")
# After a past tense or a participle has lost its ending.
RESTORED = _table("at>ate bl>ble iz>ize")
DOUBLE_SUFFIXES = _table(
    "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous ization>ize "
    "ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble logi>log"
)
SIMPLE_SUFFIXES = _table("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")
LAST_SUFFIXES = _table(
    "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"
)


def pattern(word: str) -> str:
    """``v`` for each vowel and ``c`` for each consonant; a ``y`` is a vowel after a consonant."""
    out = ""
    for letter in word:
        out += "v" if letter in "aeiou" or (letter == "y" and out.endswith("c")) else "c"
    return out


def measure(word: str) -> int:
    """How many times a consonant follows a vowel; roughly, the number of syllables that end in one."""
    return pattern(word).count("vc")


def ends_short(word: str) -> bool:
    """Ends in consonant, vowel, consonant, as ``hop`` does, the last not being w, x or y."""
    return pattern(word).endswith("cvc") and word[-1] not in "wxy"


def ends_double(word: str) -> bool:
    return len(word) > 1 and word[-1] == word[-2] and pattern(word).endswith("c")


def split(word: str, suffixes: dict[str, str]) -> tuple[str, str | None]:
    """What stands before the longest of ``suffixes`` that the word has, and that suffix."""
    found = max((s for s in suffixes if word.endswith(s)), key=len, default=None)
    return (word, None) if found is None else (word[: len(word) - len(found)], found)


def replaced(word: str, suffixes: dict[str, str], least: int) -> str:
    """Replace the longest suffix if the measure of the rest is at least ``least``."""
    rest, suffix = split(word, suffixes)
    if suffix is None or measure(rest) < least or (suffix == "ion" and not rest.endswith(("s", "t"))):
        return word
    return rest + suffixes[suffix]


def without_tense(word: str) -> str:
    """``agreed`` to ``agree``, ``hopping`` to ``hop``, ``filing`` to ``file``."""
    rest, suffix = split(word, {"eed": "ee", "ed": "", "ing": ""})
    if suffix == "eed":
        return rest + "ee" if measure(rest) else word
    if suffix is None or "v" not in pattern(rest):
        return word
    if split(rest, RESTORED)[1]:
        return replaced(rest, RESTORED, 0)
    if ends_double(rest):
        return rest if rest[-1] in "lsz" else rest[:-1]
    return rest + "e" if measure(rest) == 1 and ends_short(rest) else rest


def without_final_letter(word: str) -> str:
    """Drop a final ``e`` and one of a final ``ll`` from words that are long enough."""
    size = measure(word)
    if word.endswith("e") and (size > 1 or (size == 1 and not ends_short(word[:-1]))):
        word = word[:-1]
    return word[:-1] if size > 1 and word.endswith("ll") else word


def stem_word(word: str) -> str:
    """Return the Porter stem of one word (no caching)."""
    if len(word) <= 2:
        return word
    word = without_tense(replaced(word, PLURALS, 0))
    if len(word) < 2:
        return word
    if word.endswith("y") and "v" in pattern(word[:-1]):
        word = word[:-1] + "i"
    word = replaced(word, DOUBLE_SUFFIXES, 1)
    word = replaced(word, SIMPLE_SUFFIXES, 1)
    return without_final_letter(replaced(word, LAST_SUFFIXES, 2))


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """Porter stem of ``word``, memoised: natural text repeats a small set of words many times."""
    return stem_word(word)
