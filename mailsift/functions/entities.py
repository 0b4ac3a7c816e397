"""HTML character entities and white space of extracted HTML text, as an Arrow-batched UDF.

HTML5 names more than two thousand entities, and some legacy ones may omit the final semicolon;
Python's :func:`html.unescape` implements that table and its rules, Spark has no built-in
equivalent. Rows without an ``&`` skip the decoder.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from mailsift.session import limit_worker_batches, ship_package

_SPACE = re.compile(r"\s+")


def _finish(text: str | None) -> str | None:
    if text is None:
        return None
    if "&" in text:
        text = html.unescape(text)
    return _SPACE.sub(" ", text).strip(" ")


@pandas_udf(T.StringType())
def _decode(texts: pd.Series) -> pd.Series:
    return texts.map(_finish, na_action="ignore")


def decode_entities_and_space(text: Column) -> Column:
    """Decode character entities in one left-to-right pass, collapse white space runs, trim."""
    ship_package()
    limit_worker_batches()
    return _decode(text)
