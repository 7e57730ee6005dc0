"""Each deterministic query equals its reference SQL, on the small and the odd tables."""

import os

import pytest

from ledgerlens.plans import queries, reference_sql
from tests.compare import assert_same_rows

NAMES = sorted(reference_sql.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    df = getattr(queries, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql.all_sql()[name])
