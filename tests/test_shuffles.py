"""Long tables are dealt over tasks by series once, before any grouping."""

import pytest
from pyspark.sql import functions as F

from panelkit.models.within import dealt_links, net_of_means
from panelkit.operators.clean import distinct_in_parts
from panelkit.plans import indicators
from panelkit.sources.tables import read_table
from panelkit.streaming.indicators import latest, parsed

JOBS = {
    "distinct rows": lambda df: distinct_in_parts(df, indicators.SERIES_KEY, "id"),
    "repeated keys": indicators.duplicate_series_keys_from,
    "coverage": indicators.territory_series_coverage_from,
    "revisions": indicators.revision_history_from,
    "latest figures": lambda df: latest(parsed(df)),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_shuffle_before_any_grouping(spark, sf_dir, name):
    plan = JOBS[name](read_table(spark, sf_dir, "indicator_obs"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_larger_tables_take_more_tasks(spark, sf_dir, monkeypatch):
    rows = parsed(read_table(spark, sf_dir, "indicator_obs")).limit(3000)
    monkeypatch.setattr("panelkit.streaming.indicators.TASK_ROWS", 100)
    assert latest(rows).rdd.getNumPartitions() == 30


def test_gradient_steps_leave_links_where_they_are(spark):
    rows = spark.range(2000).selectExpr("id % 300 AS entity", "id % 7 AS period", "double(id) AS x")
    links = dealt_links(rows.repartition("entity"), "entity", "period", ["x"])
    links.count()
    effects = F.broadcast(spark.range(7).selectExpr("id AS __t", "double(id) AS p"))
    step = net_of_means(links.join(effects, "__t"), ["__n * p"])
    got = {r["__t"]: r["__c0"] for r in step.collect()}
    plan = step._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.split("InMemoryRelation")[0].splitlines() if "Exchange hashpartitioning" in line]
    links.unpersist()
    assert len(shuffles) == 1 and "__t" in shuffles[0]
    table = rows.toPandas()
    assert got == pytest.approx(table.groupby("entity")["period"].transform("mean").groupby(table["period"]).sum().to_dict())
