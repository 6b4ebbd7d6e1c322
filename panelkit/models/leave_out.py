"""A fixed-effects coefficient re-estimated without each entity in turn, without refitting.

An entity enters the normal equations as a sum of its own: taking it out is a
subtraction.  What has to be estimated anew are the coefficients and the period
effects (its own effect goes with it, those of others do not depend on it once
their means are removed).  With ``x`` the columns that the full sample's effects
were removed from, the equations without entity ``i`` are

    (A - A_i) b - C_i g = p - p_i
     (L - L_i) g - C_i' b = -d_i

where ``A = Σ xx'``, ``p = Σ xy``, ``C_i`` and ``d_i`` are the entity's sums of
``x`` and ``y`` by period (over all entities they are 0), ``L`` counts rows by
period net of entity means, ``b`` are the coefficients and ``g`` the period effects.
One aggregate gives every entity's sums, one the totals, and each entity's small
system is solved where its sums are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import sql_text as sq
from panelkit.models.linear import cross_products, solve_determined
from panelkit.models.within import within_transform
from panelkit.session import materialize


def leave_one_out(df: DataFrame, entity: str, time: str, outcome: str, regressors: Sequence[str], term: str) -> DataFrame:
    """``(entity, n_obs, estimate, full_estimate)`` of ``term``, one row per entity of the complete rows.

    ``n_obs`` counts the rows of all other entities.  An estimate is NULL where
    those rows do not determine it.  The number of Spark jobs does not depend on
    the number of entities; the driver holds one number per pair of regressors
    and per pair of periods.
    """
    regressors = list(regressors)
    w = within_transform(df, entity, time, [outcome, *regressors])
    columns = [w.columns[c] for c in [*regressors, outcome]]
    k, pairs = len(regressors), [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    names = [sq.quote(c) for c in columns]
    cells = w.frame.groupBy(F.col(entity).alias("entity"), F.col(time).alias("time")).agg(*sq.exprs([
        "count(1) AS n", f"array({', '.join(f'sum({c})' for c in names)}) AS sums",
        f"array({', '.join(f'sum({names[i]} * {names[j]})' for i, j in pairs)}) AS products"]))
    added = F.aggregate(F.collect_list("products"), F.array_repeat(F.lit(0.0), len(pairs)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    entities = materialize(cells.groupBy("entity").agg(
        F.sum("n").alias("rows"), added.alias("products"), F.collect_list(F.struct("time", "n", "sums")).alias("cells")),
        "entity-sums")

    total, n = cross_products(w.frame, columns)
    spread = w.frame.agg(*[F.var_pop(c) for c in regressors]).first()
    scale = np.array([float(v or 0.0) for v in spread]) * n
    one = entities.select("rows", "cells", F.explode("cells").alias("a")).select("rows", "a", F.explode("cells").alias("b"))
    shared = one.groupBy(F.col("a.time").alias("t"), F.col("b.time").alias("s")).agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("rows"))).collect()
    place = {t: i for i, t in enumerate(sorted({r[0] for r in shared}))}
    periods = np.zeros((len(place), len(place)))
    for t, s, value in shared:
        periods[place[t], place[s]] -= value
    for t, rows in entities.select(F.explode("cells").alias("c")).groupBy("c.time").agg(F.sum("c.n")).collect():
        periods[place[t], place[t]] += rows
    full = solve_determined(total[:k, :k], total[:k, k], scale)[regressors.index(term)]

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(k + 1)
        for batch in batches:
            estimates = []
            for rows, products, own in zip(batch["rows"], batch["products"], batch["cells"]):
                left, counts, sums = total.copy(), np.zeros(len(place)), np.zeros((k + 1, len(place)))
                left[upper] -= products
                left.T[upper] = left[upper]
                for cell in own:
                    counts[place[cell["time"]]] = cell["n"]
                    sums[:, place[cell["time"]]] = cell["sums"]
                inverse = np.linalg.pinv(periods - np.diag(counts) + np.outer(counts, counts) / rows, rcond=1e-10, hermitian=True)
                left -= sums @ inverse @ sums.T
                estimates.append(solve_determined(left[:k, :k], left[:k, k], scale)[regressors.index(term)])
            yield pd.DataFrame({"entity": batch["entity"], "n_obs": n - batch["rows"], "estimate": estimates})

    kind = w.frame.schema[entity].dataType.simpleString()
    found = entities.mapInPandas(without, f"entity {kind}, n_obs bigint, estimate double")
    return found.select(
        F.col("entity").alias(entity), "n_obs", F.nanvl("estimate", F.lit(None).cast("double")).alias("estimate"),
        F.lit(None if np.isnan(full) else float(full)).cast("double").alias("full_estimate"))
