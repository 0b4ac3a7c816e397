from __future__ import annotations

import pytest

from mailsift.functions.porter import stem, stem_word

# Examples from Porter's 1980 paper and its published sample vocabulary.
CASES = {
    "caresses": "caress",
    "ponies": "poni",
    "ties": "ti",
    "caress": "caress",
    "cats": "cat",
    "feed": "feed",
    "agreed": "agre",
    "plastered": "plaster",
    "bled": "bled",
    "motoring": "motor",
    "sing": "sing",
    "conflated": "conflat",
    "troubled": "troubl",
    "sized": "size",
    "hopping": "hop",
    "tanned": "tan",
    "falling": "fall",
    "hissing": "hiss",
    "fizzed": "fizz",
    "failing": "fail",
    "filing": "file",
    "happy": "happi",
    "sky": "sky",
    "relational": "relat",
    "conditional": "condit",
    "valenci": "valenc",
    "digitizer": "digit",
    "vietnamization": "vietnam",
    "callousness": "callous",
    "sensibiliti": "sensibl",
    "triplicate": "triplic",
    "electrical": "electr",
    "hopeful": "hope",
    "goodness": "good",
    "revival": "reviv",
    "allowance": "allow",
    "adjustable": "adjust",
    "replacement": "replac",
    "adoption": "adopt",
    "homologous": "homolog",
    "effective": "effect",
    "probate": "probat",
    "rate": "rate",
    "cease": "ceas",
    "controll": "control",
    "roll": "roll",
    "generalizations": "gener",
}


@pytest.mark.parametrize("word,expected", sorted(CASES.items()))
def test_paper_examples(word, expected):
    assert stem_word(word) == expected


def test_published_implementation_departures():
    # Step 2 maps "bli" to "ble" and "logi" to "log".
    assert stem_word("conformabli") == "conform"
    assert stem_word("archaeologi") == "archaeolog"


def test_short_words_and_non_letters():
    assert stem_word("is") == "is"
    assert stem_word("a") == "a"
    assert stem_word("$") == "$"
    assert stem_word("$100") == "$100"
    assert stem_word("50%") == "50%"
    # Non-letters count as consonants, so these still lose a plural "s".
    assert stem_word("2cats") == "2cat"


def test_final_e_measure_uses_word_on_entry():
    assert stem_word("elle") == "ell"
    assert stem_word("spelle") == "spell"


def test_not_idempotent_and_memoised():
    assert stem("agreed") == "agre"
    assert stem("agre") == "agr"
    assert stem("agreed") == stem_word("agreed")
