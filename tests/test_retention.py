import pytest

from changelake import session as S
from changelake.plans import reference_sql, retention
from tests.oracle import assert_matches


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql_also_when_run_again(spark, request, root_name):
    root, out = request.getfixturevalue(root_name), S.new_run_dir(spark, "retention")
    for _ in range(2):
        assert_matches(retention.bronze_retention(spark, root, out=out), reference_sql("bronze_retention"), root)


def test_a_history_that_changes_a_snapshot_is_not_published(spark, sf001, monkeypatch):
    out = S.new_run_dir(spark, "retention")
    monkeypatch.setattr(retention, "thinned", lambda changes, s, old: changes.where(~old))
    with pytest.raises(RuntimeError, match="snapshot"):
        retention.thin_history(spark, sf001, out, "2025-04-01 00:00:00", retention.ALL_TABLES[:1])
    assert not S.path_exists(spark, f"{out}/customer_changes/_current")
