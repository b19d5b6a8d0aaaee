"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest
from staffrisk.plans import records, reports

from .conftest import scale_dir

JOBS = {
    "build_panel": records.build_panel,
    "history_panel": records.history_panel,
    "monthly_headcount": reports.monthly_headcount,
    "annual_attrition_rate": reports.annual_attrition_rate,
    "absence_spells": reports.absence_spells,
    "rolling_leave_90d": reports.rolling_leave_90d,
    "leave_by_type_month": reports.leave_by_type_month,
    "validate_hr_records": reports.validate_hr_records,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_unpartitioned_window(spark, name):
    plan = _plan(JOBS[name](spark, scale_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    # A physical Window node prints its partition keys as the second bracket group.
    for line in plan.splitlines():
        if re.match(r"^\W*Window \[", line):
            groups = re.findall(r"\], \[([^\]]*)\]", line)
            assert groups and groups[0].strip(), f"window without partition keys: {line[:200]}"


def test_panel_scans_only_needed_columns(spark):
    plan = _plan(records.build_panel(spark, scale_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    staff = [s for s in scans if "hire_date" in s and "updated_at" in s]
    assert staff and all("gender" not in s and "commute_km" not in s for s in staff)
    assert all("comment" not in s and "note" not in s for s in scans)
