"""Publishing: the analysis panel as partitioned Parquet, chart and model tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import estimation, municipal, panel
from panelkit.session import scratch_path
from panelkit.sources.sinks import read_csv, write_csv, write_parquet


def write_panel_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel, chart data and model tables; one row per output with its re-read row count.

    Every output is overwritten on a rerun (the panel partition by partition).
    """
    out_dir = out_dir or scratch_path(spark, "panel_outputs")
    p = panel.PanelInputs.read(spark, base_dir)
    reports: dict[str, DataFrame] = {
        "model_counts_by_year": municipal.model_counts_by_year_from(p.municipal),
        "model_shares_by_region": municipal.model_shares_by_region_from(p.municipal),
        "stacked_model_series": municipal.stacked_model_series_from(p.municipal),
        "compare_models": estimation.compare_models(spark, base_dir),
        "summary_statistics": panel.summary_statistics(spark, base_dir),
    }
    write_parquet(panel.extraction_panel_from(p), f"{out_dir}/extraction_panel", partition_by="year")
    rows = [("extraction_panel", spark.read.parquet(f"{out_dir}/extraction_panel").count(), "parquet")]
    for name, df in reports.items():
        write_csv(df, f"{out_dir}/{name}")
        rows.append((name, read_csv(spark, f"{out_dir}/{name}", df.schema).count(), "csv"))
    return spark.createDataFrame(rows, "name string, n_rows bigint, format string")
