"""Each job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from cuenca.plans import consumption, drought, geometry, ingest, profile, reports, supply
from cuenca.plans.reference_sql import REFERENCE_SQL

from .compare import diff, duck, rows_of_duck, rows_of_spark

JOBS = {
    "consumption_by_bimester": consumption.consumption_by_bimester,
    "avg_bimonthly_residential": consumption.avg_bimonthly_residential,
    "availability_by_neighborhood": supply.availability_by_neighborhood,
    "drought_extent": drought.drought_extent,
    "consumption_rollup": consumption.consumption_rollup,
    "coverage_gaps": consumption.coverage_gaps,
    "readings_quarantine": consumption.readings_quarantine,
    "ingest_readings": ingest.ingest_readings,
    "ingest_drought": drought.ingest_drought,
    "ingest_housing": ingest.ingest_housing,
    "compare_to_peers": profile.compare_to_peers,
    "top_neighborhoods": profile.top_neighborhoods,
    "report_daily_counts": reports.report_daily_counts,
    "late_readings_by_bimester": consumption.late_readings_by_bimester,
    "reading_corrections": consumption.reading_corrections,
    "active_accounts_by_bimester": consumption.active_accounts_by_bimester,
    "top_consuming_accounts": consumption.top_consuming_accounts,
    "account_outliers": consumption.account_outliers,
    "reading_gaps_by_account": consumption.reading_gaps_by_account,
    "add_bimester": consumption.add_bimester,
    "slice_readings": consumption.slice_readings,
    "consumption_change": consumption.consumption_change,
    "seasonal_profile": consumption.seasonal_profile,
    "consumption_anomalies_by_bimester": consumption.consumption_anomalies,
    "outlook_backtest": consumption.outlook_backtest,
    "yearly_municipality_trend": consumption.yearly_municipality_trend,
    "drought_spells": drought.drought_spells,
    "drought_transitions": drought.drought_transitions,
    "drought_exposure": drought.drought_exposure,
    "drought_as_of_readings": consumption.drought_as_of_readings,
    "consumption_per_dwelling": consumption.consumption_per_dwelling,
    "report_hotspot_cells": reports.report_hotspot_cells,
    "open_report_backlog": reports.open_report_backlog,
    "normalize_names": profile.normalize_names,
    "homonym_neighborhoods": profile.homonym_neighborhoods,
    "features_in_viewport": geometry.features_in_viewport,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os

    from .conftest import data_dir

    root = os.path.join(data_dir(), scale)
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duck(duck(root), REFERENCE_SQL[name])
    assert got == want, diff(got, want)
