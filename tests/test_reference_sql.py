"""Every job with reference SQL gives the same rows as that SQL, on sf0.01 and on odd data.

The load instant is left out of the comparison, since it is taken when a job runs.
"""

from __future__ import annotations

import os

import pytest

from paddock.plans.racing import deliveries, deliveries_sql
from paddock.plans.racing import jobs as racing
from paddock.plans.racing import reference_sql as racing_sql
from paddock.plans.scans import jobs as scans
from paddock.plans.scans import reference_sql as scans_sql
from tests.oracle import compare

ORDERED = {"gold_year_summary", "season_summary", "full_refresh", "refresh_after_failure", "findings_first_n", "findings_first_n_reports"}

CASES = [
    (module, name.lower())
    for module, sql_module in ((racing, racing_sql), (scans, scans_sql), (deliveries, deliveries_sql))
    for name in dir(sql_module)
    if name.isupper() and not name.startswith("_") and hasattr(module, name.lower())
]


def _sql(name):
    for sql_module in (racing_sql, scans_sql, deliveries_sql):
        if hasattr(sql_module, name.upper()):
            return getattr(sql_module, name.upper())
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, module, name, scale):
    tables_dir = os.path.join(data_root, scale)
    df = getattr(module, name)(spark, tables_dir)
    if "ingestion_date" in df.columns:
        df = df.drop("ingestion_date")
    compare(df, _sql(name), tables_dir, ordered=name in ORDERED)
