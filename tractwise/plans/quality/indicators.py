"""Completeness, range and consistency checks for the census indicators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import Sql
from tractwise.operators.ranking import collect_lowest_examples
from tractwise.operators.relational import (
    aggregate,
    create_constant_table,
    project,
    compute_totals,
    unpivot,
)
from tractwise.plans.socioeconomic.indicators import (
    FORMULAS,
    MAIN_RATES,
    POPULATION,
    PROFILE_INDICATORS,
    area_profiles,
)
from tractwise.sources.tables import Tables
from tractwise.territory import MUNICIPALITY

Ranges = Mapping[str, tuple[float, float]]

# Agreed inclusive range of each main indicator at the municipality level.
MUNICIPAL_RANGES: Ranges = {
    "total_populacao": (800, 3_000_000),
    "media_moradores_por_domicilio": (1.5, 5),
    "pct_criancas_0_9": (3, 25),
    "pct_idosos_60_mais": (5, 35),
    "pct_preta_parda": (5, 98),
    "pct_agua_rede_geral": (0, 100),
    "pct_esgoto_rede_geral": (0, 100),
    "pct_lixo_coletado": (0, 100),
    "taxa_analfabetismo_15_mais": (1, 45),
    "pct_responsavel_feminino": (20, 80),
}


def _sum_in_tenths(a: str, b: str) -> Sql:
    """Sum two one-decimal percentages in whole tenths to avoid floating-point error."""
    return f"(rint({a} * 10) + rint({b} * 10))"


_SHARE_COLUMNS_SQL = ", ".join(
    name for name in PROFILE_INDICATORS if name.startswith("pct_")
)

# Violation predicate for each rule; evaluates to null when the required values are missing.
RULE_VIOLATIONS = {
    "age": f"{_sum_in_tenths('pct_criancas_0_9', 'pct_idosos_60_mais')} > 1000",
    "water": f"{_sum_in_tenths('pct_agua_rede_geral', 'pct_agua_inadequada')} > 1000",
    "sewage": f"{_sum_in_tenths('pct_esgoto_rede_geral', 'pct_esgoto_inadequado')} > 1000",
    "waste": f"{_sum_in_tenths('pct_lixo_coletado', 'pct_lixo_inadequado')} > 1000",
    "sex": f"abs({_sum_in_tenths('pct_pop_masculina', 'pct_pop_feminina')} - 1000) > 1",
    "population": f"{POPULATION} <= 0",
    "share": f"least({_SHARE_COLUMNS_SQL}) < 0 OR greatest({_SHARE_COLUMNS_SQL}) > 100",
}

_MAX_RANGE_EXAMPLES = 3


def collect_profile_warnings(
    profiles: DataFrame, ranges: Ranges = MUNICIPAL_RANGES
) -> list[str]:
    """Return pre-load warnings for the municipal profiles, computed in a single pass."""
    checks = {f"{name} is null": f"{name} IS NULL" for name in PROFILE_INDICATORS}
    checks |= {
        f"{name} is outside {low} to {high}": f"{name} < {low} OR {name} > {high}"
        for name, (low, high) in ranges.items()
    }
    checks["children and the elderly exceed 100%"] = RULE_VIOLATIONS["age"]
    counts = compute_totals(
        profiles, [f"count_if({condition})" for condition in checks.values()]
    )
    return [
        f"{message} in {count:.0f} areas"
        for message, count in zip(checks, counts)
        if count
    ]


def check_ranges(profiles: DataFrame, ranges: Ranges) -> DataFrame:
    """Count the values below and above each indicator's range, with example area codes.

    An indicator that is missing from ``profiles`` gets a warning status.
    """
    limits = create_constant_table(
        profiles.sparkSession,
        ["indicator", "low", "high", "present"],
        [
            (name, float(low), float(high), name in profiles.columns)
            for name, (low, high) in ranges.items()
        ],
    )
    columns = {name: name if name in profiles.columns else "NULL" for name in ranges}
    # Broadcast the limits, which are only a few rows of configuration.
    values = unpivot(profiles, ["cd_area"], columns).join(
        limits.hint("broadcast"), "indicator"
    )
    classified = project(
        values.filter("value IS NOT NULL"),
        "indicator",
        "cd_area",
        side="CASE WHEN value < low THEN 'below' WHEN value > high THEN 'above' ELSE 'within' END",
    )
    group_keys = ["indicator", "side"]
    examples = collect_lowest_examples(
        classified.filter("side != 'within'"),
        group_keys,
        "cd_area",
        _MAX_RANGE_EXAMPLES,
    )
    counts = aggregate(classified, group_keys, n="count(*)").join(
        examples, group_keys, "left"
    )
    summary = aggregate(
        limits.join(counts, "indicator", "left"),
        ["indicator", "present"],
        checked="coalesce(sum(n), 0)",
        below="sum(IF(side = 'below', n, 0))",
        above="sum(IF(side = 'above', n, 0))",
        examples_below="max(IF(side = 'below', examples, ''))",
        examples_above="max(IF(side = 'above', examples, ''))",
    )
    return project(
        summary,
        "* EXCEPT (present)",
        status="CASE WHEN NOT present OR below + above > 0 THEN 'warning'"
        " WHEN checked = 0 THEN 'empty' ELSE 'ok' END",
    )


def indicator_range_checks(
    spark: SparkSession, data_dir: str, ranges: Ranges = MUNICIPAL_RANGES
) -> DataFrame:
    """Check the municipal indicators against their agreed ranges, with example violations."""
    known_indicators = [name for name in ranges if name in FORMULAS]
    profiles = area_profiles(
        Tables(spark, data_dir).read("census_themes"), [MUNICIPALITY], known_indicators
    )
    return check_ranges(profiles, ranges)


def indicator_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null indicators per level, distinguishing unpopulated areas from suppressed values."""
    profiles = area_profiles(Tables(spark, data_dir).read("census_themes"))
    return aggregate(
        unpivot(
            profiles, ["nivel", f"{POPULATION} > 0 AS populated"], PROFILE_INDICATORS
        ),
        ["nivel", "indicator"],
        areas="count(*)",
        null_areas="count_if(value IS NULL)",
        null_populated="count_if(value IS NULL AND populated)",
        severity="IF(count_if(value IS NULL) > 0, 'warning', 'ok')",
    )


def indicator_consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas that violate each consistency rule, per level."""
    profiles = area_profiles(Tables(spark, data_dir).read("census_themes"))
    return aggregate(
        unpivot(profiles, ["nivel", "cd_area"], RULE_VIOLATIONS, "rule_name", "broken"),
        ["nivel", "rule_name"],
        checked="count(broken)",
        violations="count_if(broken = 1)",
        first_area="min(IF(broken = 1, cd_area, NULL))",
    )


def profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per level to compare loads: area count, population and mean rates."""
    themes = Tables(spark, data_dir).read("census_themes")
    return aggregate(
        area_profiles(themes, names=[POPULATION, *MAIN_RATES]),
        ["nivel"],
        areas="count(*)",
        population=f"coalesce(sum({POPULATION}), 0)",
        **{name: f"avg({name})" for name in MAIN_RATES},
    )
