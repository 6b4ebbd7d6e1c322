"""panelkit: panel-data analytics on Spark.

Turns long-format regional statistics and municipal governance records into an
entity x time panel (chained volume indices, category shares, GDP levels, a
yearly shock) and fits two-way fixed-effects, instrumental-variable and pooled
regressions with classical or double-clustered errors.  Row-level work stays in
Spark DataFrames; only matrices sized by regressors or periods reach the driver.
"""

__version__ = "0.1.0"
