from __future__ import annotations

import pytest

from zoneflow.llm.tables import hash_limit, sample_of


@pytest.mark.parametrize("total", [30_000, 10**11, 10**13])
def test_large_tables_give_a_sample_too(total):
    assert (hash_limit(20_000, total) + (1 << 63)) / (1 << 64) * total == pytest.approx(20_000)


def test_sample_size(spark):
    rows = spark.range(20_000)
    assert 1_700 < sample_of(rows, "id", 2_000).count() < 2_300
    assert sample_of(rows, "id", 20_000).count() == sample_of(rows, "id", 10**9).count() == 20_000
    assert sample_of(rows.where("false"), "id", 10).count() == 0
