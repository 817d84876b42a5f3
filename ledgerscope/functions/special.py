"""Special functions as Spark column expressions (Hurwitz zeta) and as Arrow-batched helpers (erfc)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerscope.functions.shipping import ship_by_value

ZETA_TERMS = 20

ship_by_value(__name__)


def scaled_zeta(s: Column, q: Column, at: Column) -> Column:
    """Hurwitz zeta times ``at^s``: ``sum_{j>=0} ((q + j) / at)^-s`` for ``s > 1``, ``q > 0``.

    With ``at`` near ``q`` the leading term is near 1, so steep exponents don't underflow.

    Twenty explicit terms, then the Euler-Maclaurin tail at ``M = q + 20`` (integral, half term and two
    derivative corrections); the error is far below 1e-10 for the exponents and cut-offs of degree fits.
    """
    total = None
    for j in range(ZETA_TERMS):
        term = F.pow((q + F.lit(float(j))) / at, -s)
        total = term if total is None else total + term
    m = q + F.lit(float(ZETA_TERMS))
    tail = F.pow(m / at, -s) * (
        m / (s - F.lit(1.0))
        + F.lit(0.5)
        + s / (F.lit(12.0) * m)
        - s * (s + F.lit(1.0)) * (s + F.lit(2.0)) / (F.lit(720.0) * m * m * m)
    )
    return total + tail


@pandas_udf(DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function, evaluated in Arrow batches with double precision."""
    values = x.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([math.erfc(v) if not math.isnan(v) else np.nan for v in values], dtype="float64")
    return pd.Series(out)
