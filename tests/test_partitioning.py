"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from blotter.operators import features as FE
from blotter.operators import profile as P
from blotter.sources.tables import read_incident_log


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def layouts(spark, odd):
    base = read_incident_log(spark, odd)
    return base.coalesce(1), base.repartition(13, "Address")


def test_ranks_and_codes(layouts):
    one, many = layouts
    assert _rows(P.ranked_counts(one, "Descript", dropna=False)) == _rows(P.ranked_counts(many, "Descript", dropna=False))
    cols = ["DayOfWeek", "PdDistrict", "Address"]
    assert _rows(FE.frequency_codes(one, cols)) == _rows(FE.frequency_codes(many, cols))
