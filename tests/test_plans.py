"""Plan shape: built-in operators only, pruned scans, broadcast lookups."""

import re

import pytest

from landledger import config
from landledger.plans import (catalog, checks, crops, emissions, ensemble
                              )
from landledger.sources.tables import Tables

QUERIES = [
    catalog.current_run_files, catalog.superseded_files, catalog.run_summary,
    catalog.run_completeness, catalog.run_settings_parsed, catalog.route_files_to_pages,
    
    
    
    
    
    emissions.sector_totals, emissions.emission_facts,
    emissions.net_emissions, emissions.emissions_by_gas, emissions.emissions_start_end,
    emissions.emissions_nested, emissions.gas_allocation_check,
    ensemble.ensemble_emission_bands,
    ensemble.approx_ensemble_quantiles, ensemble.baseline_difference,
    checks.margin_reconciliation, checks.restart_change_audit, checks.unknown_labels,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, sf001, query):
    p = plan(query(spark, Tables(spark, sf001)))
    assert "Python" not in p and "Pandas" not in p


def test_cell_scans_are_pruned(spark, sf001):
    p = plan(emissions.sector_totals(spark, Tables(spark, sf001)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    cell_scans = [s for s in schemas if "row_no" in s]
    assert cell_scans and all("header" not in s and "row_label" not in s for s in cell_scans)


def test_lookups_are_broadcast(spark, sf001):
    t = Tables(spark, sf001)
    p = plan(emissions.emissions_by_gas(spark, t))
    assert "SortMergeJoin" not in p or p.count("BroadcastHashJoin") >= 3
    for name in ("land_uses", "emission_sources", "gas_shares"):
        assert t.lookup(name)._jdf.queryExecution().analyzed().toString().find("broadcast") >= 0


# Queries whose cells must stay where they are, however long the listing is.
UNSHUFFLED = [
    crops.crop_scorecard,
    emissions.emission_change_drivers,
    emissions.emission_intensity,
    emissions.emission_gas_share_change,
    emissions.sector_detail_reconciliation,
    emissions.gas_allocation_check,
    emissions.emissions_start_end,
    emissions.emissions_by_land_use,
    emissions.top_emission_sources,
    emissions.emissions_by_source,
    emissions.category_totals,
    emissions.transition_penalty_emissions,
    emissions.non_ag_sequestration,
    emissions.emissions_by_land_category,
    emissions.abatement_by_land_category,
]


@pytest.mark.parametrize("query", UNSHUFFLED, ids=lambda q: q.__name__)
def test_cells_of_a_long_listing_are_not_shuffled(spark, sf001, monkeypatch, query):
    monkeypatch.setattr(config, "MAX_BROADCAST_SELECTION_BYTES", 0)  # as if the listing were large
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(query(spark, Tables(spark, sf001))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth = [len(re.match(r"[\s:+|-]*", line)[0]) for line in lines]
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "row_no" in line]
    assert scans
    for i in scans:
        above, at = [], depth[i]
        for k in range(i, -1, -1):
            if depth[k] < at:
                above.append(lines[k])
                at = depth[k]
        first = next(line for line in above if "Exchange" in line or "Join" in line and "file_id" in line)
        assert "BroadcastHashJoin" in first
