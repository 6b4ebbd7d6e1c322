"""Every job with reference SQL matches DuckDB on the same tables, on clean and on odd data."""

import os

import pytest

from panelkit.plans import indicators, municipal, okved, panel, region_names, regional_growth, shocks
from tests.oracle import assert_matches

CASES = {
    municipal: [
        "model_counts_by_year", "model_shares_by_region", "yearly_model_shares", "stacked_model_series",
        "share_change_by_region", "region_code_consistency", "municipal_model_transitions", "ingest_municipal_models",
        "governance_spells", "elected_share_histogram",
    ],
    indicators: [
        "parse_decimal_values", "ingest_indicator_obs", "first_seen_labels", "duplicate_series_keys",
        "revision_history", "territory_series_coverage", "resource_chain_index", "sector_chain_indices",
        "home_production_offset_index", "sector_log_growth", "extract_indicator", "population_ratio",
        "sector_value_shares", "index_revision_impact",
    ],
    regional_growth: ["shift_share_growth"],
    region_names: ["reconciled_extraction_panel"],
    shocks: ["ingest_oil_shocks", "yearly_oil_shock"],
    okved: ["harmonize_okved_indicators", "okved_unmatched_labels", "harmonized_vs_reported_levels", "harmonized_sector_growth"],
    panel: [
        "extraction_panel", "distinct_panel_rows", "validate_panel_keys", "summary_statistics",
        "encode_territory_factor", "order_panel", "panel_lag_log_index", "shock_exposure_instrument",
        "join_sector_series", "drop_incomplete_rows", "model_frame", "panel_dimensions", "unmatched_region_names",
        "scatter_grid", "resource_index_histogram", "ridge_heights", "sector_index_summary",
        "elected_share_gdp_grid", "sector_panel_coverage",
    ],
}
PARAMS = [(m, n) for m, names in CASES.items() for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_matches_sql(spark, data_root, folder, module, name):
    base = os.path.join(data_root, folder)
    if name == "harmonized_sector_growth" and not os.path.exists(os.path.join(base, "okved_growth_obs.parquet")):
        pytest.skip("the folder has no growth by section")
    df = getattr(module, name)(spark, base)
    assert_matches(df, getattr(module, f"{name.upper()}_SQL"), base)
