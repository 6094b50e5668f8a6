"""The reports against SQL over the same tables."""

import pytest

from rillet.plans import reports
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("name", ["shop_revenue_daily", "user_overview", "watermark_delay_report"])
def test_equals_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), duck(odd_dir, getattr(reports, f"{name.upper()}_SQL")))
