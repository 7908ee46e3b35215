"""Each report equals its DuckDB statement on the generated tables and on the odd copy
(nulls, repeated rows, unknown keys)."""

import pytest

from salescope.plans import reports
from salescope.sources.tables import load_tables
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reports.REPORTS) + ["stores_above_yearly_store_average"])
def test_report_matches_sql(spark, name, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fn = getattr(reports, name)
    got = fn(load_tables(spark, root))
    want = duck(root, getattr(reports, name.upper() + "_SQL"))
    assert_same_rows(got, want)
