"""Data quality scorecard for the school and census datasets."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import percent
from tractwise.functions.parsing import whole
from tractwise.functions.sql import Sql, all_not_null, array, literal, record
from tractwise.operators.lineage import stage_all
from tractwise.operators.outlines import validate_outlines
from tractwise.operators.relational import project, union_all
from tractwise.plans.geography.layers import get_latest_outlines
from tractwise.plans.quality.census_inputs import reconcile_population
from tractwise.plans.quality.locations import find_schools_outside_state
from tractwise.plans.schools.indicators import indicator_records
from tractwise.plans.schools.locations import geocoded_schools
from tractwise.plans.socioeconomic.indicators import PROFILE_INDICATORS, area_profiles
from tractwise.sources.tables import Tables
from tractwise.territory import MUNICIPALITY, NEIGHBOURHOOD, TRACT


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight pass rates covering completeness, consistency, integrity and geometry."""
    tables = Tables(spark, data_dir)
    location_columns = (
        "co_entidade",
        "sg_uf",
        "co_municipio",
        "longitude",
        "latitude",
        "located",
    )
    schools, areas = stage_all(
        geocoded_schools(tables).selectExpr(*location_columns),
        get_latest_outlines(tables.read("boundaries"), [NEIGHBOURHOOD, TRACT], "uf"),
    )
    geometry_scores = _compute_pass_rates(
        validate_outlines(areas),
        valid_neighbourhoods=f"IF(nivel = '{NEIGHBOURHOOD}', is_valid, NULL)",
        valid_tracts=f"IF(nivel = '{TRACT}', is_valid, NULL)",
    )
    scores = union_all(
        [
            _compute_school_scores(
                schools,
                tables.read("indicator_sheets"),
                areas.filter(f"nivel = '{TRACT}'"),
            ),
            _compute_municipality_scores(tables.read("census_themes"), schools),
            geometry_scores,
        ]
    )
    return project(scores, "*", pct=percent("passed", "checked"))


def _compute_school_scores(
    schools: DataFrame, sheets: DataFrame, tracts: DataFrame
) -> DataFrame:
    with_indicators = project(
        indicator_records(sheets), co_entidade="id_escola", measured="true"
    )
    out_of_state = project(
        find_schools_outside_state(schools, tracts), "co_entidade", stray="true"
    )
    return _compute_pass_rates(
        schools.join(with_indicators, "co_entidade", "left").join(
            out_of_state, "co_entidade", "left"
        ),
        located="located",
        with_indicators="measured IS NOT NULL",
        in_state="IF(located, stray IS NULL, NULL)",
    )


def _compute_municipality_scores(themes: DataFrame, schools: DataFrame) -> DataFrame:
    profiles = project(
        area_profiles(themes, [MUNICIPALITY]),
        cd_mun="cd_area",
        code=whole("cd_area"),
        complete=all_not_null(PROFILE_INDICATORS),
    )
    with_schools = project(
        schools, code=whole("co_municipio"), served="true"
    ).distinct()
    return _compute_pass_rates(
        profiles.join(with_schools, "code", "left").join(
            reconcile_population(themes), "cd_mun", "left"
        ),
        complete_profile="complete",
        with_schools="served IS NOT NULL",
        population_agrees="status <=> 'equal'",
    )


def _compute_pass_rates(df: DataFrame, **checks: Sql) -> DataFrame:
    """Count checked and passed rows per check, skipping rows where the check is null."""
    scores = array(
        record(
            {
                "metric": literal(name),
                "checked": f"count({check})",
                "passed": f"count_if({check})",
            }
        )
        for name, check in checks.items()
    )
    return project(df, scores=scores).selectExpr("inline(scores)")
