"""Tail probabilities of Student's t and Fisher's F for a handful of test statistics.

Evaluated on the driver for k coefficients, via the regularized incomplete beta
function and its continued fraction (DLMF 8.17.22).
"""

from __future__ import annotations

import math


def _fraction(a: float, b: float, x: float, depth: int) -> float:
    """1 + d1 / (1 + d2 / (1 + ...)), cut off after ``depth`` terms and evaluated from the inside out."""
    value = 1.0
    for k in range(depth, 0, -1):
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        value = 1.0 + top * x / ((a + k - 1) * (a + k)) / value
    return value


def _converged_fraction(a: float, b: float, x: float) -> float:
    """The fraction at twice the depth again and again, until it no longer changes."""
    depth, value = 32, _fraction(a, b, x, 16)
    while depth <= 1 << 20:
        deeper = _fraction(a, b, x, depth)
        if math.isclose(deeper, value, rel_tol=1e-14):
            return deeper
        depth, value = 2 * depth, deeper
    return value


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front / (a * _converged_fraction(a, b, x))
    return 1.0 - front / (b * _converged_fraction(b, a, 1.0 - x))


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def f_upper_tail(f: float | None, d1: float, d2: float) -> float | None:
    """P(F > f) for Fisher's F with (d1, d2) degrees of freedom."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
