"""Vectorised (Arrow-batched) Spark UDFs around the Porter stemmer.

Stemming is the one text step without a built-in Spark expression. Documents are stemmed where
they sit, one Arrow batch at a time, so no shuffle is needed; the per-process memo in
:func:`mailsift.functions.porter.stem` makes repeated words nearly free.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from mailsift.functions.porter import stem
from mailsift.functions.text import END_MARKER
from mailsift.session import limit_worker_batches, ship_package

SPLIT_CHARACTERS = 1_000_000  # text whose tokens are held at once


@pandas_udf(T.StringType())
def _stem_join(tokens: pd.Series) -> pd.Series:
    # One Arrow batch at a time: the distinct tokens of the batch are stemmed once each (hash
    # factorisation in C), then every document is rebuilt from its tokens' codes.
    present = tokens.notna().to_numpy()
    out = np.full(len(tokens), None, dtype=object)
    lists = tokens[present].to_numpy()
    if len(lists):
        out[present] = _stem_lists(lists)
    return pd.Series(out)


def _stem_lists(lists: np.ndarray) -> list[str]:
    """Stem every token of every list, each distinct token once, and join each list by spaces."""
    lengths = np.fromiter((len(ts) for ts in lists), dtype=np.int64, count=len(lists))
    if not lengths.sum():
        return ["" for _ in lists]
    flat = np.concatenate([np.asarray(ts, dtype=object) for ts in lists])
    codes, uniques = pd.factorize(flat)
    stems = np.array([stem(u) for u in uniques], dtype=object)[codes]
    ends = np.cumsum(lengths)
    return [" ".join(stems[e - n : e]) for n, e in zip(lengths, ends)]


@pandas_udf(T.StringType())
def _stem_clean_text(clean: pd.Series) -> pd.Series:
    # Cleaned text holds tokens separated by runs of spaces; the end marker is added as a token.
    present = clean.notna().to_numpy()
    out = np.full(len(clean), None, dtype=object)
    places = np.flatnonzero(present)
    texts = clean.to_numpy()
    # Tokens take many times the space of their text, so only some texts are split at once.
    sizes = np.cumsum([len(texts[i]) for i in places])
    for some in np.split(places, np.flatnonzero(np.diff(sizes // SPLIT_CHARACTERS)) + 1):
        lists = np.empty(len(some), dtype=object)
        lists[:] = [[w for w in texts[i].split(" ") if w] + [END_MARKER] for i in some]
        out[some] = _stem_lists(lists)
    return pd.Series(out)


@pandas_udf(T.StringType())
def _stem_one(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else stem(w))


def stem_tokens(tokens: Column) -> Column:
    """Stem each token of an ``array<string>`` and join the stems, in order, by single spaces."""
    ship_package()
    limit_worker_batches()
    return _stem_join(tokens)


def stem_word(word: Column) -> Column:
    """Stem a whole string as one word: no lower-casing, trimming or splitting."""
    ship_package()
    return _stem_one(word)


def stem_clean_text(clean: Column) -> Column:
    """Stem every space-separated token of a cleaned text, add the ``$`` end marker, join by single spaces.

    Equal to ``stem_tokens(tokenize(clean))``, but ships one string per document to Python instead
    of an array of tokens.
    """
    ship_package()
    limit_worker_batches()
    return _stem_clean_text(clean)
