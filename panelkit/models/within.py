"""Exact two-way within transform for unbalanced panels.

Removing entity and period effects from an unbalanced panel is a least-squares
projection; the shortcut ``x - entity mean - period mean + grand mean`` is exact
only when the panel is balanced.  The exact projection is computed in three
Spark passes and one small solve:

1. ``E``: per entity the row count ``T_i``, the means of every column and the
   number of rows it has in each period (a grouped aggregate, combined map-side).
2. ``rows ⋈ E`` on the entity, aggregated by period straight away: per period
   ``t`` its row count ``N_t``, ``b_t = Σ (x - mean_i)`` and the row
   ``C_t,s = Σ n_is / T_i`` of the period coupling matrix.  Only this pass
   carries an entity's T period counts on its rows.
3. On the driver, ``γ = pinv(diag(N) - C) b`` (a T x T system per column;
   singular by construction, so the pseudo-inverse picks one solution and the
   projection is the same for all of them).
4. Per entity ``g_i = Σ_s n_is γ_s / T_i`` from ``E``; the rows join each
   entity's means and ``g_i`` (2k numbers) and
   ``x̃ = x - mean_i - γ_t + g_i``, with ``γ`` passed as literals.

The period system has one row and column per period, so the dimension with few
levels belongs in ``time``; the two effects are symmetric and may be swapped.

For panels with many levels in both, such as customers and days, the caller asks
for ``method="gradient"``: conjugate gradients on the same period system.  Its
products are joins and grouped sums over the distinct (entity, period) links, so
neither a column per period nor a matrix is ever made.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import sql_text as sq
from panelkit.session import checked_broadcast, materialize

#: Periods whose effects are looked up by broadcast; more are joined by shuffle.
BROADCAST_PERIODS = 1_000_000


@dataclass
class WithinResult:
    """Within-transformed panel and its dimensions.

    ``frame`` holds the entity, time, kept and original columns plus one
    ``<col><suffix>`` column per transformed column; it is checkpointed, so
    later aggregates over it do not recompute the transform.
    """

    frame: DataFrame
    columns: dict[str, str]
    n_obs: int
    n_entities: int
    n_periods: int
    method: str


def within_transform(
    df: DataFrame,
    entity: str,
    time: str,
    cols: Sequence[str],
    suffix: str = "_within",
    keep: Sequence[str] = (),
    method: str = "exact",
    rcond: float = 1e-10,
    tol: float = 1e-13,
    max_steps: int = 1_000,
    checkpoint: bool = True,
) -> WithinResult:
    """Remove entity and period effects from ``cols`` (rows with NULL in them are dropped).

    ``method`` is "exact" or "gradient"; it never depends on the data.  ``tol`` is
    the part of the period system's right side that "gradient" may leave.
    """
    if method not in ("exact", "gradient"):
        raise ValueError(f"method must be 'exact' or 'gradient', not {method!r}")
    cols = list(cols)
    base = df.select(entity, time, *[c for c in keep if c not in (entity, time)], *cols).dropna(
        subset=[entity, time, *cols]
    )
    if method == "gradient":
        return _gradient(base, entity, time, cols, suffix, tol, max_steps)
    if checkpoint:
        # Several passes read the input: materialise it once in the shared checkpoint folder.
        base = materialize(base, "within-input")
    periods = sorted(r[0] for r in base.select(time).distinct().collect())
    return _exact(base, entity, time, periods, cols, suffix, rcond, checkpoint)


def _exact(
    base: DataFrame,
    entity: str,
    time: str,
    periods: list,
    cols: list[str],
    suffix: str,
    rcond: float,
    checkpoint: bool,
) -> WithinResult:
    n_t = len(periods)
    k = len(cols)
    mean_names = [f"__m{j}" for j in range(k)]
    count_names = [f"__n{s}" for s in range(n_t)]
    t_sql = sq.quote(time)
    e_aggs = ["CAST(count(1) AS DOUBLE) AS __ti"]
    e_aggs += [f"avg({sq.quote(c)}) AS {m}" for c, m in zip(cols, mean_names)]
    e_aggs += [f"CAST(count_if({t_sql} = {sq.literal(p)}) AS DOUBLE) AS {n}" for p, n in zip(periods, count_names)]
    # One row per entity, read twice (period system, then output): kept, not recomputed.
    per_entity = base.groupBy(entity).agg(*sq.exprs(e_aggs)).persist(StorageLevel.MEMORY_AND_DISK)

    # Only this aggregate needs each entity's period counts on its rows; it reduces to T rows.
    t_aggs = ["count(1) AS __N", "sum(1.0D / __ti) AS __inv"]
    t_aggs += [f"sum({sq.quote(c)} - {m}) AS __b{j}" for j, (c, m) in enumerate(zip(cols, mean_names))]
    t_aggs += [f"sum({n} / __ti) AS __c{s}" for s, n in enumerate(count_names)]
    rows = base.join(per_entity, entity).groupBy(time).agg(*sq.exprs(t_aggs)).collect()

    index = {p: s for s, p in enumerate(periods)}
    n_vec = np.zeros(n_t)
    b = np.zeros((n_t, k))
    c_mat = np.zeros((n_t, n_t))
    inv_total = 0.0
    for r in rows:
        t = index[r[time]]
        n_vec[t] = r["__N"]
        inv_total += r["__inv"]
        b[t] = [r[f"__b{j}"] for j in range(k)]
        c_mat[t] = [r[f"__c{s}"] for s in range(n_t)]
    a_mat = np.diag(n_vec) - c_mat
    gamma = np.linalg.pinv(a_mat, rcond=rcond) @ b

    # Per entity: its means and the entity mean of the period effects, Σ_s n_is γ_s / T_i.
    # The output join then carries 2k numbers per row instead of k + T.
    entity_effects = per_entity.select(
        entity,
        *mean_names,
        *sq.exprs([f"{sq.linear(count_names, gamma[:, j])} / __ti AS __g{j}" for j in range(k)]),
    )
    out_texts: list[str] = []
    names: dict[str, str] = {}
    for j, c in enumerate(cols):
        g = gamma[:, j]
        lookup = "map(" + ", ".join(f"{sq.literal(p)}, {sq.double(g[s])}" for s, p in enumerate(periods)) + ")"
        names[c] = f"{c}{suffix}"
        out_texts.append(
            f"{sq.quote(c)} - {mean_names[j]} - element_at({lookup}, {t_sql}) + __g{j} AS {sq.quote(names[c])}"
        )
    frame = base.join(entity_effects, entity).select(*base.columns, *sq.exprs(out_texts))
    if checkpoint:
        frame = materialize(frame, "within")
        per_entity.unpersist()
    return WithinResult(
        frame=frame,
        columns=names,
        n_obs=int(n_vec.sum()),
        n_entities=int(round(inv_total)),
        n_periods=n_t,
        method="exact",
    )


def net_of_means(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per period ``__t``, the means of ``names`` over the rows of an entity ``__e``, summed over the period's rows.

    ``values`` has the sums for each link of an entity and a period, and its number of rows ``__n``.
    """
    means = [f"__n * sum({c}) OVER (PARTITION BY __e) / sum(__n) OVER (PARTITION BY __e) AS __m{j}" for j, c in enumerate(names)]
    return values.select("__t", *sq.exprs(means)).groupBy("__t").agg(*sq.exprs([f"sum(__m{j}) AS __c{j}" for j in range(len(names))]))


def dealt_links(rows: DataFrame, entity: str, time: str, cols: Sequence[str]) -> DataFrame:
    """Rows and sums of ``cols`` for each entity and period, kept where the entity's ``rows`` are."""
    return rows.groupBy(F.col(entity).alias("__e"), F.col(time).alias("__t")).agg(
        F.count(F.lit(1)).cast("double").alias("__n"), *sq.exprs([f"sum({sq.quote(c)}) AS __s{j}" for j, c in enumerate(cols)])
    ).sortWithinPartitions("__e").persist(StorageLevel.MEMORY_AND_DISK)


def _gradient(
    base: DataFrame, entity: str, time: str, cols: list[str], suffix: str, tol: float, max_steps: int
) -> WithinResult:
    k = range(len(cols))
    quoted = [sq.quote(c) for c in cols]
    # Every step reads all links, so rows are dealt by entity once and kept that way: a step then shuffles sums per period only.
    base = base.repartition(F.col(entity)).persist(StorageLevel.MEMORY_AND_DISK)
    links = dealt_links(base, entity, time, cols)

    # r is what is left of the right side, p the direction of the next step, g the period effects so far
    sums = links.groupBy("__t").agg(F.sum("__n").alias("__rows"), *sq.exprs([f"sum(__s{j}) AS __b{j}" for j in k]))
    state = materialize(sums.join(net_of_means(links, [f"__s{j}" for j in k]), "__t").select(
        "__t", "__rows", *sq.exprs([f"__b{j} - __c{j} AS __r{j}" for j in k]),
        *sq.exprs([f"(__b{j} - __c{j}) / __rows AS __p{j}" for j in k]), *sq.exprs([f"0.0D AS __g{j}" for j in k])), "within-step")
    weighted = lambda a, b: [f"sum(__{a}{j} * __{b}{j} / __rows)" for j in k]
    dot = lambda df, sums: np.array([float(v or 0.0) for v in df.selectExpr(*sums).first()])
    start = left = dot(state, weighted("r", "r"))
    # a column that the entity effects alone absorb leaves rounding only, small beside its own sum of squares
    floor = dot(base, [f"sum({c} * {c})" for c in quoted]) * 1e-30
    for _ in range(max_steps):
        moving = left > np.maximum(tol * tol * start, floor)
        if not moving.any():
            break
        ahead = checked_broadcast(state.select("__t", *[f"__p{j}" for j in k]), BROADCAST_PERIODS)
        applied = net_of_means(links.join(ahead, "__t"), [f"__n * __p{j}" for j in k])
        state = materialize(state.join(applied, "__t").select(
            *state.columns, *sq.exprs([f"__rows * __p{j} - __c{j} AS __q{j}" for j in k])), "within-step")
        found = dot(state, [*[f"sum(__p{j} * __q{j})" for j in k], *weighted("r", "q"), *weighted("q", "q")]).reshape(3, -1)
        step = np.where(moving & (found[0] > 0), left / np.where(found[0] > 0, found[0], 1.0), 0.0)
        after = np.maximum(left - 2 * step * found[1] + step * step * found[2], 0.0)
        turn = np.where(moving, after / np.where(left > 0, left, 1.0), 0.0)
        rest = lambda j: f"(__r{j} - {sq.double(step[j])} * __q{j})"
        state = state.select(
            "__t", "__rows", *sq.exprs([f"{rest(j)} AS __r{j}" for j in k]),
            *sq.exprs([f"{rest(j)} / __rows + {sq.double(turn[j])} * __p{j} AS __p{j}" for j in k]),
            *sq.exprs([f"__g{j} + {sq.double(step[j])} * __p{j} AS __g{j}" for j in k]))
        left = np.where(moving, dot(state, weighted("r", "r")), left)
    else:
        raise RuntimeError(f"conjugate gradients did not converge in {max_steps} steps")

    names = {c: f"{c}{suffix}" for c in cols}
    effects = checked_broadcast(state.select(F.col("__t").alias(time), *[f"__g{j}" for j in k]), BROADCAST_PERIODS)
    free = base.join(effects, time).select(*base.columns, *sq.exprs([f"{c} - __g{j} AS __f{j}" for j, c in zip(k, quoted)]))
    frame = materialize(free.select(*base.columns, *sq.exprs(
        [f"__f{j} - avg(__f{j}) OVER (PARTITION BY {sq.quote(entity)}) AS {sq.quote(names[c])}" for j, c in zip(k, cols)])), "within")
    n_obs, n_entities = links.groupBy("__e").agg(F.sum("__n").alias("n")).agg(F.sum("n"), F.count(F.lit(1))).first()
    links.unpersist()
    base.unpersist()
    return WithinResult(frame, names, int(n_obs or 0), n_entities, state.count(), "gradient")
