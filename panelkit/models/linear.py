"""Least squares on Spark: two-way fixed effects, two-stage least squares and pooled OLS.

Cross-products are one Spark aggregate (k(k+1)/2 sums); residual sums and the
per-cluster score sums are further aggregates over the same checkpointed frame.
The driver only inverts k x k matrices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import sql_text as sq
from panelkit.models.distributions import f_upper_tail, t_two_sided_p
from panelkit.models.within import WithinResult, within_transform


def cross_products(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """Matrix of ``Σ a*b`` over rows for every pair of ``cols``, and the row count."""
    cols = list(cols)
    m = len(cols)
    texts = ["count(1) AS __n"]
    for i in range(m):
        for j in range(i, m):
            texts.append(f"sum({sq.quote(cols[i])} * {sq.quote(cols[j])}) AS __s{i}_{j}")
    row = df.agg(*sq.exprs(texts)).first()
    out = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            v = row[f"__s{i}_{j}"]
            out[i, j] = out[j, i] = 0.0 if v is None else float(v)
    return out, int(row["__n"])


def scaled_inverse(mat: np.ndarray, rcond: float = 1e-12) -> tuple[np.ndarray, list[int]]:
    """Inverse after scaling to a unit diagonal; also the indices of collinear columns."""
    d = np.sqrt(np.clip(np.diag(mat), 0.0, None))
    absorbed = [i for i, v in enumerate(d) if v <= 1e-12 * max(1.0, d.max(initial=0.0))]
    safe = np.where(d > 0, d, 1.0)
    scaled = mat / np.outer(safe, safe)
    inv = np.linalg.pinv(scaled, rcond=rcond, hermitian=True)
    eig = np.linalg.eigvalsh(scaled)
    if eig.size and eig.min() <= rcond * max(eig.max(), 1.0):
        small = [i for i in range(len(d)) if i not in absorbed]
        absorbed = absorbed or small[-1:]
    return inv / np.outer(safe, safe), absorbed


def solve_determined(mat: np.ndarray, rhs: np.ndarray, scale: np.ndarray, rtol: float = 1e-10) -> np.ndarray:
    """Solution of ``mat @ b = rhs`` for symmetric ``mat``, NaN where the equations leave a coefficient open.

    ``scale`` holds each column's sum of squares before effects were removed: what
    is left of a column that the effects absorb is rounding, small beside it.
    """
    scale = np.asarray(scale, float)
    d = np.sqrt(np.where(scale > 0, scale, 1.0))
    values, vectors = np.linalg.eigh(mat / np.outer(d, d))
    usable = values > rtol
    open_ended = (np.abs(vectors[:, ~usable]) > 1e-5).any(axis=1)
    out = vectors[:, usable] @ ((vectors[:, usable].T @ (rhs / d)) / values[usable]) / d
    return np.where(open_ended, np.nan, out)


def _linear(cols: Sequence[str], coef: Sequence[float]) -> Column:
    return F.expr(sq.linear(cols, coef))


def _quadratic(cols: Sequence[str], mat: np.ndarray) -> Column:
    return F.expr(sq.quadratic(cols, mat))


@dataclass
class FixedEffectsFit:
    """One outcome of a two-way fixed-effects fit."""

    outcome: str
    terms: list[str]
    beta: np.ndarray
    xtx_inv: np.ndarray
    rss: float
    tss: float
    n_obs: int
    n_entities: int
    n_periods: int
    within: WithinResult
    entity: str
    time: str
    collinear: list[str] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def df_resid(self) -> int:
        return self.n_obs - self.n_entities - self.n_periods + 1 - self.k

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else float("nan")

    def classical_cov(self) -> np.ndarray:
        return self.xtx_inv * self.sigma2

    def classical_se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.classical_cov()), 0.0, None))

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n_obs - 1) / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def f_stat(self) -> float:
        if self.df_resid <= 0 or not self.rss > 0:
            return float("nan")
        return (self.r2 / self.k) / ((1.0 - self.r2) / self.df_resid)

    @property
    def f_p_value(self) -> float | None:
        return f_upper_tail(self.f_stat, self.k, self.df_resid)

    def x_cols(self) -> list[str]:
        return [self.within.columns[t] for t in self.terms]

    def y_col(self) -> str:
        return self.within.columns[self.outcome]

    def residual(self) -> Column:
        return F.col(self.y_col()) - _linear(self.x_cols(), self.beta)

    def leverage(self) -> Column:
        return _quadratic(self.x_cols(), self.xtx_inv)

    def coefficient_table(self, cov: np.ndarray | None = None) -> list[dict]:
        """Rows of term, estimate, std_error, t_stat, p_value (Student t with df_resid)."""
        se = self.classical_se() if cov is None else np.sqrt(np.clip(np.diag(cov), 0.0, None))
        out = []
        for i, term in enumerate(self.terms):
            est = float(self.beta[i])
            s = float(se[i])
            t = est / s if s > 0 else None
            out.append(
                {
                    "term": term,
                    "estimate": est,
                    "std_error": s,
                    "t_stat": t,
                    "p_value": t_two_sided_p(t, self.df_resid),
                }
            )
        return out


def fit_twfe(
    df: DataFrame,
    entity: str,
    time: str,
    outcomes: Sequence[str],
    regressors: Sequence[str],
    within: WithinResult | None = None,
) -> list[FixedEffectsFit]:
    """Two-way fixed-effects least squares of each outcome on ``regressors``.

    All outcomes share one within transform and one cross-product aggregate, so
    they must be fitted on the same rows (incomplete rows are dropped for all).
    """
    outcomes, regressors = list(outcomes), list(regressors)
    w = within or within_transform(df, entity, time, [*outcomes, *regressors])
    xc = [w.columns[r] for r in regressors]
    yc = [w.columns[o] for o in outcomes]
    mom, _ = cross_products(w.frame, [*xc, *yc])
    k = len(xc)
    xtx = mom[:k, :k]
    inv, absorbed = scaled_inverse(xtx)
    fits = []
    for j, o in enumerate(outcomes):
        beta = inv @ mom[:k, k + j]
        fits.append(
            FixedEffectsFit(
                outcome=o,
                terms=regressors,
                beta=beta,
                xtx_inv=inv,
                rss=float("nan"),
                tss=float(mom[k + j, k + j]),
                n_obs=w.n_obs,
                n_entities=w.n_entities,
                n_periods=w.n_periods,
                within=w,
                entity=entity,
                time=time,
                collinear=[regressors[i] for i in absorbed],
            )
        )
    sums = w.frame.agg(*[F.sum(f.residual() * f.residual()).alias(f"__r{j}") for j, f in enumerate(fits)]).first()
    for j, f in enumerate(fits):
        f.rss = float(sums[f"__r{j}"] or 0.0)
    return fits


@dataclass
class ClusterParts:
    """Sandwich parts ``A (Σ u u') A`` by entity, by period and by row, and their combination."""

    entity: np.ndarray
    time: np.ndarray
    white: np.ndarray
    undefined: bool = False

    @property
    def double(self) -> np.ndarray:
        return self.entity + self.time - self.white


def cluster_covariance(fits: Sequence[FixedEffectsFit], hc3: bool = False) -> list[ClusterParts]:
    """Entity-, period- and row-clustered covariances of fits that share one within frame.

    Scores ``u = Σ x̃ e`` are summed per cluster on the executors (one grouped
    aggregate per clustering), and so are the outer products of the cluster
    sums; one row of k x k sums per clustering reaches the driver.
    No small-sample factor is applied.  With ``hc3=True`` each residual is
    divided by ``1 - h`` with ``h`` the leverage in the within design; a row
    with ``h = 1`` makes the result undefined.
    """
    fits = list(fits)
    base = fits[0]
    frame = base.within.frame
    xc = base.x_cols()
    k = len(xc)
    # Leverage and residuals are materialised first: written inline, the k x k
    # leverage quadratic would be repeated inside every score and every sum.
    resid = [f.residual().alias(f"__e{j}") for j, f in enumerate(fits)]
    lev = (base.leverage() if hc3 else F.lit(0.0)).alias("__h")
    core = frame.select(base.entity, base.time, *xc, lev, *resid).persist(StorageLevel.MEMORY_AND_DISK)
    core.count()
    score_texts = []
    for j in range(len(fits)):
        e = f"(__e{j} / (1.0D - __h))" if hc3 else f"__e{j}"
        for i, x in enumerate(xc):
            score_texts.append(f"{sq.quote(x)} * {e} AS __u{j}_{i}")
    # Scores are a few products per row: recomputed by each of the three aggregates
    # below rather than kept as a second row-level copy.
    scored = core.select(base.entity, base.time, "__h", *sq.exprs(score_texts))
    names = [f"__u{j}_{i}" for j in range(len(fits)) for i in range(k)]

    def outer_sums(df: DataFrame, extra: Sequence[str] = ()) -> tuple[list[np.ndarray], object]:
        texts = list(extra)
        for j in range(len(fits)):
            for a in range(k):
                for b in range(a, k):
                    texts.append(f"sum(__u{j}_{a} * __u{j}_{b}) AS __o{j}_{a}_{b}")
        row = df.agg(*sq.exprs(texts)).first()
        mats = []
        for j in range(len(fits)):
            m = np.zeros((k, k))
            for a in range(k):
                for b in range(a, k):
                    m[a, b] = m[b, a] = float(row[f"__o{j}_{a}_{b}"] or 0.0)
            mats.append(m)
        return mats, row

    def per_cluster(key: str) -> DataFrame:
        return scored.groupBy(key).agg(*sq.exprs([f"sum({n}) AS {n}" for n in names]))

    by_row, row = outer_sums(scored, ["max(__h) AS __max_h"])
    max_h = row["__max_h"]
    undefined = bool(hc3 and max_h is not None and max_h >= 1.0 - 1e-10)
    by_entity = outer_sums(per_cluster(base.entity))[0]
    by_time = outer_sums(per_cluster(base.time))[0]
    core.unpersist()
    out = []
    for j, f in enumerate(fits):
        a = f.xtx_inv
        out.append(
            ClusterParts(
                entity=a @ by_entity[j] @ a,
                time=a @ by_time[j] @ a,
                white=a @ by_row[j] @ a,
                undefined=undefined,
            )
        )
    return out


@dataclass
class IVFit:
    """Two-stage least squares with both effects removed."""

    outcome: str
    terms: list[str]
    beta: np.ndarray
    cov_unscaled: np.ndarray
    rss: float
    n_obs: int
    n_entities: int
    n_periods: int
    first_stage_f: float

    @property
    def df_resid(self) -> int:
        return self.n_obs - self.n_entities - self.n_periods + 1 - len(self.terms)

    def std_errors(self) -> np.ndarray:
        s2 = self.rss / self.df_resid if self.df_resid > 0 else float("nan")
        return np.sqrt(np.clip(np.diag(self.cov_unscaled) * s2, 0.0, None))


def fit_twfe_iv(
    df: DataFrame,
    entity: str,
    time: str,
    outcome: str,
    regressors: Sequence[str],
    endogenous: Sequence[str],
    instruments: Sequence[str],
) -> IVFit:
    """2SLS after removing entity and period effects from y, X and Z.

    ``Z`` is the excluded ``instruments`` plus every regressor not listed as
    endogenous.  ``first_stage_f`` is the Wald F of the excluded instruments in
    the within regression of the (first) endogenous regressor on ``Z``.
    """
    regressors, endogenous, instruments = list(regressors), list(endogenous), list(instruments)
    z_vars = [*instruments, *[r for r in regressors if r not in endogenous]]
    cols = [outcome, *regressors, *[z for z in instruments if z not in regressors]]
    w = within_transform(df, entity, time, cols)
    yc = w.columns[outcome]
    xc = [w.columns[r] for r in regressors]
    zc = [w.columns[z] for z in z_vars]
    allc = list(dict.fromkeys([yc, *xc, *zc]))
    pos = {c: i for i, c in enumerate(allc)}
    mom, _ = cross_products(w.frame, allc)
    ix, iz, iy = [pos[c] for c in xc], [pos[c] for c in zc], pos[yc]
    szz = mom[np.ix_(iz, iz)]
    sxz = mom[np.ix_(ix, iz)]
    szy = mom[iz, iy]
    szz_inv, _ = scaled_inverse(szz)
    xpx = sxz @ szz_inv @ sxz.T
    xpx_inv, _ = scaled_inverse(xpx)
    beta = xpx_inv @ (sxz @ szz_inv @ szy) if w.n_obs else np.full(len(xc), np.nan)

    endog_col = w.columns[endogenous[0]]
    gamma = szz_inv @ mom[iz, pos[endog_col]]
    e = F.col(yc) - _linear(xc, beta)
    r = F.col(endog_col) - _linear(zc, gamma)
    sums = w.frame.agg(F.sum(e * e).alias("rss"), F.sum(r * r).alias("rss_fs")).first()
    df_fs = w.n_obs - w.n_entities - w.n_periods + 1 - len(zc)
    s2_fs = float(sums["rss_fs"] or 0.0) / df_fs if df_fs > 0 else float("nan")
    q = len(instruments)
    g = gamma[:q]
    v = szz_inv[:q, :q] * s2_fs
    try:
        first_f = float(g @ np.linalg.solve(v, g)) / q
    except np.linalg.LinAlgError:
        first_f = float("nan")
    return IVFit(
        outcome=outcome,
        terms=regressors,
        beta=beta,
        cov_unscaled=xpx_inv,
        rss=float(sums["rss"] or 0.0),
        n_obs=w.n_obs,
        n_entities=w.n_entities,
        n_periods=w.n_periods,
        first_stage_f=first_f,
    )


@dataclass
class PooledFit:
    """Least squares with an intercept and no effects."""

    outcome: str
    terms: list[str]
    beta: np.ndarray
    cov_unscaled: np.ndarray
    rss: float
    tss: float
    n_obs: int

    @property
    def df_resid(self) -> int:
        return self.n_obs - len(self.terms)

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def coefficient_table(self) -> list[dict]:
        """Rows of term, estimate, std_error, t_stat, p_value and r2; errors are NaN without degrees of freedom."""
        s2 = self.rss / self.df_resid if self.df_resid > 0 else float("nan")
        se = np.sqrt(np.clip(np.diag(self.cov_unscaled) * s2, 0.0, None))
        rows = []
        for i, term in enumerate(self.terms):
            t = float(self.beta[i] / se[i]) if se[i] > 0 else None
            rows.append(
                {
                    "term": term,
                    "estimate": float(self.beta[i]),
                    "std_error": float(se[i]),
                    "t_stat": t,
                    "p_value": t_two_sided_p(t, self.df_resid),
                    "r2": self.r2,
                }
            )
        return rows


def fit_pooled(
    df: DataFrame, outcome: str, regressors: Sequence[str], intercept_name: str = "(intercept)"
) -> PooledFit:
    """OLS of ``outcome`` on an intercept and ``regressors`` over complete rows.

    Means come first and cross-products are taken on centred columns, which keeps
    the normal equations well conditioned; the intercept's variance follows from
    ``1/N + x̄' (Xc'Xc)⁻¹ x̄``.
    """
    regressors = list(regressors)
    cols = [outcome, *regressors]
    data = df.select(*cols).dropna()
    mean_texts = [f"avg({sq.quote(c)}) AS __m{i}" for i, c in enumerate(cols)]
    means_row = data.agg(*sq.exprs([*mean_texts, "count(1) AS __n"])).first()
    n = int(means_row["__n"])
    # without rows there are no means, and nothing can be estimated
    mean = np.array([float(means_row[f"__m{i}"]) if n else np.nan for i in range(len(cols))])
    centred = data.select(*sq.exprs([f"{sq.quote(c)} - {sq.double(m)} AS {sq.quote(c)}" for c, m in zip(cols, mean)]))
    mom, _ = cross_products(centred, cols)
    sxx = mom[1:, 1:]
    sxy = mom[1:, 0]
    inv, _ = scaled_inverse(sxx)
    slopes = inv @ sxy
    xbar = mean[1:]
    intercept = mean[0] - xbar @ slopes
    k = len(regressors)
    cov = np.zeros((k + 1, k + 1))
    cov[0, 0] = (1.0 / n if n else np.nan) + xbar @ inv @ xbar
    cov[0, 1:] = cov[1:, 0] = -(inv @ xbar)
    cov[1:, 1:] = inv
    e = F.col(outcome) - _linear(regressors, slopes)
    rss = float(centred.agg(F.sum(e * e)).first()[0] or 0.0)
    return PooledFit(
        outcome=outcome,
        terms=[intercept_name, *regressors],
        beta=np.concatenate([[intercept], slopes]) if n else np.full(k + 1, np.nan),
        cov_unscaled=cov,
        rss=rss,
        tss=float(mom[0, 0]),
        n_obs=n,
    )
