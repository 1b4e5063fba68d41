"""Jobs with an exact statement in SQL give the same rows as DuckDB on the test tables."""

from __future__ import annotations

import pytest

from sentiflow.plans import (consumers,
                             )
from tests.compare import assert_same


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_consumer_lag_with_small_offset_ranges(spark, odd, width):
    assert_same(consumers.consumer_lag(spark, odd, width=width), odd, consumers.CONSUMER_LAG_SQL)
