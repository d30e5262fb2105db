"""One spelling per descriptive value."""

import pytest

from changelake import session as S
from changelake.plans import reference_sql
from changelake.plans.silver import read_current
from changelake.plans.spelling import DESCRIPTIVE, clean_spellings, silver_text_cleanup
from changelake.sources.snapshots import read_snapshot
from tests.oracle import assert_matches


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches(silver_text_cleanup(spark, root), reference_sql("silver_text_cleanup"), root)


def test_cleaned_snapshots_keep_all_else_and_need_no_second_cleaning(spark, odd):
    out = S.new_run_dir(spark, "clean")
    assert not silver_text_cleanup(spark, odd, out).where("value <> clean_value").isEmpty()
    cleaned = {name: read_snapshot(spark, f"{out}/{name}_current") for name in DESCRIPTIVE}
    for name, before in read_current(spark, odd).items():
        rest = [c for c in before.columns if c not in DESCRIPTIVE[name]]
        nulls = [f"{c} IS NULL" for c in DESCRIPTIVE[name]]
        assert cleaned[name].columns == before.columns and cleaned[name].count() == before.count()
        assert before.selectExpr(*rest, *nulls).exceptAll(cleaned[name].selectExpr(*rest, *nulls)).isEmpty()
    assert clean_spellings(cleaned).where("value <> clean_value").isEmpty()
