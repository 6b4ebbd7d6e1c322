"""Column expressions written as SQL text, for wide expression lists.

The models build hundreds of expressions (every pairwise product of the
regressors, a k x k leverage form, one period effect per period).  Built one
``Column`` call at a time, each expression costs several round trips to the
JVM and a capture of the Python call site, which for a few hundred
expressions takes seconds of driver time per job.  The same expressions
written as SQL text are parsed by Spark in one call each, and plan to the same
operators.  Numbers are written as exact double literals (``repr`` round-trips
a float).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(v: float) -> str:
    """An exact double literal."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{v!r}D"


def literal(v) -> str:
    """A SQL literal for a period or entity value (int, float, str, date, bool)."""
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, np.integer)):
        return f"{int(v)}"
    if isinstance(v, (float, np.floating)):
        return double(v)
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP'{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        if "'" in v or "\\" in v:
            # Quotes and backslashes are escaped differently depending on the session's
            # parser settings; spelled as UTF-8 bytes, the value reads the same either way.
            return f"decode(unhex('{v.encode('utf-8').hex()}'), 'UTF-8')"
        return f"'{v}'"
    raise TypeError(f"no SQL literal for {type(v).__name__}")


def linear(cols: Sequence[str], coef: Sequence[float]) -> str:
    """``Σ c_i * b_i`` as SQL text (0 when empty)."""
    terms = [f"{quote(c)} * {double(b)}" for c, b in zip(cols, coef)]
    return "(" + " + ".join(terms) + ")" if terms else "0.0D"


def quadratic(cols: Sequence[str], mat: np.ndarray) -> str:
    """``x' M x`` for symmetric ``M`` as SQL text, each pair once."""
    terms = []
    k = len(cols)
    for i in range(k):
        for j in range(i, k):
            w = float(mat[i, j]) * (1.0 if i == j else 2.0)
            if w != 0.0:
                terms.append(f"{quote(cols[i])} * {quote(cols[j])} * {double(w)}")
    return "(" + " + ".join(terms) + ")" if terms else "0.0D"


def exprs(texts: Sequence[str]) -> list[Column]:
    """Parse each SQL text (``expr AS name`` allowed) into a Column."""
    return [F.expr(t) for t in texts]
