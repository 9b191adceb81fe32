"""Test that the bucketed per-school tables from a full run join without a shuffle."""

from tests.support import make_df
from tractwise.plans.education.metrics import with_measures
from tractwise.plans.education.run import EducationRun
from tractwise.plans.schools.documents import build_documents
from tractwise.plans.schools.indicators import (
    INDICATOR_RECORDS_TABLE,
    SCHOOL_RESULTS_TABLE,
)
from tractwise.plans.schools.locations import GEOCODED_SCHOOLS_TABLE
from tractwise.sources.tables import Tables
from tractwise.territory import NORTHEAST


def test_bucketed_school_joins_do_not_shuffle(spark, sample_data, warehouse, capsys):
    run = EducationRun(
        Tables(spark, str(sample_data / "sf0.01")), warehouse, NORTHEAST, []
    )
    run.school_census()
    run.indicators()
    run.locate_schools(None, None)
    schools, records, results = map(
        warehouse.read,
        (GEOCODED_SCHOOLS_TABLE, INDICATOR_RECORDS_TABLE, SCHOOL_RESULTS_TABLE),
    )
    measures = [records, results.selectExpr("co_entidade AS id_escola", "inse_valor")]
    for joined in (build_documents(schools, records), with_measures(schools, measures)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "Join" in plan and "Exchange" not in plan
        assert (
            joined.count()
            == warehouse.report.figures[GEOCODED_SCHOOLS_TABLE]["rows"]
            > 0
        )


def test_bucketed_table_can_be_overwritten_with_empty_or_unbucketed_data(
    spark, warehouse
):
    df = make_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert warehouse.write_in_buckets("silver/things", df).count() == 2
    assert warehouse.write_in_buckets("silver/things", df.limit(0)).isEmpty()
    warehouse.write("silver/things", df.drop("key"))
    assert sorted(warehouse.read("silver/things").collect()) == [(1,), (2,)]
