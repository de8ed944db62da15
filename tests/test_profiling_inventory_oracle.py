"""Profiling and inventory reports against their reference SQL."""

import pytest

from bizlytics.plans import inventory as inv
from bizlytics.plans import profiling as pr
from oracle import compare

CASES = [
    (inv.stock_ratio_job, inv.STOCK_RATIO_SQL),
    (inv.sales_top_job, inv.SALES_TOP_SQL),
    (inv.restock_priority_job, inv.RESTOCK_PRIORITY_SQL),
    (inv.profit_top_job, inv.PROFIT_TOP_SQL),
    (inv.profit_bottom_job, inv.PROFIT_BOTTOM_SQL),
    (inv.lifetime_value_job, inv.LIFETIME_VALUE_SQL),
    (pr.census_job, pr.TABLE_CENSUS_SQL),
    (pr.column_types_job, pr.COLUMN_TYPES_SQL),
    (pr.completeness_job, pr.COLUMN_COMPLETENESS_SQL),
    (pr.constraint_audit_job, pr.CONSTRAINT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert compare(job(spark, folder), folder, sql) is None


def test_enforce_fails_on_mandatory_violation(spark, odd_dir):
    with pytest.raises(pr.ConstraintViolation):
        pr.constraint_audit_job(spark, odd_dir, mandatory=[("diner_members", "customer_id", "duplicate_key")])
