import pytest

from changelake.operators.compare import row_counts
from changelake.plans import audit, reference_sql
from tests.oracle import assert_matches

CASES = {"warehouse_audit": audit.warehouse_audit, "late_update_impact": audit.late_update_impact}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    got = CASES[name](spark, root)
    assert_matches(got, reference_sql(name), root)
    assert not got.isEmpty()


def test_nulls_count_by_their_place(spark):
    schema = "g long, a string, b string"
    left = spark.createDataFrame([(1, "x", None), (1, None, None), (1, None, None), (2, "ab", "c")], schema)
    right = spark.createDataFrame([(1, None, "x"), (1, None, None), (2, "a", "bc")], schema)
    got = sorted(tuple(r) for r in row_counts(left, right, "g", ["a", "b"]).collect())
    assert got == [(1, 0, 1), (1, 1, 0), (1, 2, 1), (2, 0, 1), (2, 1, 0)]
