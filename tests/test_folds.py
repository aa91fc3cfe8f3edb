"""A fold's result doesn't depend on how the log is cut."""

from __future__ import annotations

import pytest

from keyflow.plans import bars
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("rows_per_chunk", [1 << 20, 50])
def test_price_bars(spark, small_dir, rows_per_chunk):
    assert compare_with_sql(bars.daily_price_bars(spark, small_dir, rows_per_chunk), bars.DAILY_PRICE_BARS_SQL, small_dir) > 0
