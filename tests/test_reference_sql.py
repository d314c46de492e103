"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from flightlab.plans import queries
from flightlab.plans.reference_sql import REFERENCE_SQL
from oracle import compare

BATCH = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))
# Queries returning vocabulary-wide arrays per flight: compared on the smallest tables only.
WIDE = {
    "one_hot_encode", "encode_categoricals", "encode_categoricals_single_pass", "assemble_features",
    "normalize_features_l1", "flight_feature_table",
}


def _dirs():
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    dirs = [f"{root}/sf0.001"]
    odd = f"{root}/odd"
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("data_dir", _dirs())
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, name, data_dir):
    if name in WIDE and not data_dir.endswith("sf0.001"):
        pytest.skip("wide arrays are compared on the smallest tables")
    ok, message = compare(getattr(queries, name)(spark, data_dir), data_dir, REFERENCE_SQL[name])
    assert ok, message
