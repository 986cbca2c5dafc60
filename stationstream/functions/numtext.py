"""Decimal text of numbers for request URLs.

A coordinate is written as the shortest decimal text that reads back to the
same double, positional (no exponent), without a trailing '.0'.  Java's
number formatting switches to exponents and is not always shortest, so the
text is produced with numpy's shortest round-trip formatter on Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shortest_text(x: float) -> str | None:
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    return np.format_float_positional(float(x), unique=True, trim="-")


@F.pandas_udf(T.StringType())
def shortest_decimal_text(values: pd.Series) -> pd.Series:
    """Shortest positional decimal text of each double."""
    return values.map(shortest_text, na_action="ignore").astype(object)
