"""Light tag normalisation.

Spark has no Unicode normalisation function, so NFC runs in a vectorised pandas
UDF (Arrow batches, no per-row serialisation); lower-casing and trimming run in
the same pass so one definition of "white space" and "lower case" applies.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstream.functions.shipping import ship_by_value

ship_by_value(__name__)


def _normalise_one(s):
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).lower().strip()


@F.pandas_udf(T.StringType())
def _norm_tag_udf(tags: pd.Series) -> pd.Series:
    return tags.map(_normalise_one, na_action="ignore")


def norm_tag(tag: Column | str) -> Column:
    """Tag in Unicode NFC, lower-cased, with surrounding white space removed."""
    return _norm_tag_udf(F.col(tag) if isinstance(tag, str) else tag)
