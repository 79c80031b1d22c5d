"""Text folding that Spark's built-in functions cannot express.

Spark has no Unicode NFKD normalisation, so accent-insensitive name search
uses a vectorised pandas UDF: it receives Arrow batches of names and returns
the folded batch (trim, NFKD, drop combining marks, Unicode case-fold).
Letters without a decomposition (such as o-slash or Cyrillic) are kept.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.session import ship_by_value

ship_by_value(__name__)


def fold_text(value: str | None) -> str | None:
    """Trim, decompose (NFKD), drop combining marks and case-fold one string."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.strip())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.casefold()


@F.pandas_udf(T.StringType())
def fold_text_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def casefold_udf(values: pd.Series) -> pd.Series:
    """Full Unicode case-folding, which also makes "ß" and "SS" the same; Spark's lower() doesn't."""
    return values.str.casefold()
