"""Unicode clean-up of free text, for reasons and notices.

Spark has no Unicode normalisation function, so these are small vectorised (Arrow) pandas UDFs.
Callers apply them to distinct texts after an aggregate, not to every row.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_RUN = re.compile(r"\s+")


def _normalize_one(text):
    if text is None:
        return None
    return _WHITESPACE_RUN.sub(" ", unicodedata.normalize("NFC", text)).strip()


def _fold_one(text):
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold()


@F.pandas_udf(T.StringType())
def normalize_reason(texts: pd.Series) -> pd.Series:
    """NFC form, every run of white space replaced by one space, trimmed."""
    return texts.map(_normalize_one)


@F.pandas_udf(T.StringType())
def casefold_nfkc(texts: pd.Series) -> pd.Series:
    """NFKC form, case-folded (so case and compatibility forms compare equal)."""
    return texts.map(_fold_one)
