"""Each report against its reference SQL, run by DuckDB over the same extracts."""

import pytest

from claimlake.operators import silver
from claimlake.operators.reference_sql import all_reference_sql, standalone
from claimlake.plans import reports
from claimlake.specs import AUDIT_COLUMNS
from tests import oracle

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("table", list(silver.SILVER_SQL))
def test_silver_tables_match_reference_sql(spark, odd, table):
    fn = getattr(reports, "silver_claims" if table == "claims_and_billing" else f"silver_{table}")
    sql = standalone(f"SELECT * FROM silver_{table}")
    cols, dcols, got, want = oracle.run_both(spark, fn, sql, odd, exclude=AUDIT_COLUMNS)
    assert cols == dcols
    assert oracle.compare(got, want) == []
