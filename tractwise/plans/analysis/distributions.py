"""Distributions and correlations of the main census indicators."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators import statistics
from tractwise.operators.lineage import checkpoint
from tractwise.operators.relational import (
    aggregate,
    create_constant_table,
    project,
    unpivot,
)
from tractwise.plans.socioeconomic.indicators import (
    MAIN_INDICATORS,
    MAIN_RATES,
    POPULATION,
    area_profiles,
)
from tractwise.sources.tables import Tables
from tractwise.territory import AREA_KEY, LEVELS, MUNICIPALITY, TRACT

# Inclusive population bounds of a medium-sized municipality.
MEDIUM_POPULATION_RANGE = (10_000, 50_000)

_INDICATOR_GROUP_KEYS = ("nivel", "indicator")


def compare_indicators(
    areas_df: DataFrame,
    indicators: Sequence[str],
    group_col: str,
    group_names: Sequence[str],
) -> DataFrame:
    """Run ``statistics.compare_groups`` per indicator, keeping a row for those with no data."""
    long_df = unpivot(areas_df, [group_col], indicators)
    results_df = statistics.compare_groups(
        long_df, ["indicator"], group_col, group_names
    )
    all_indicators_df = create_constant_table(
        areas_df.sparkSession, ["indicator"], [(name,) for name in indicators]
    )
    return all_indicators_df.join(results_df, "indicator", "left").fillna(
        {f"n_{name}": 0 for name in group_names}
    )


def _read_main_indicators(
    spark: SparkSession, data_dir: str, levels: Sequence[str]
) -> DataFrame:
    profiles_df = area_profiles(
        Tables(spark, data_dir).read("census_themes"), levels, MAIN_INDICATORS
    )
    return profiles_df.selectExpr(*AREA_KEY, "uf", *MAIN_INDICATORS)


def indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, dispersion and shape of the ten main census indicators per level."""
    areas_df = checkpoint(_read_main_indicators(spark, data_dir, LEVELS))
    return statistics.describe(
        unpivot(areas_df, ["nivel"], MAIN_INDICATORS), _INDICATOR_GROUP_KEYS
    )


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List areas whose census rates are outliers by the IQR rule or by z-score."""
    areas_df = checkpoint(_read_main_indicators(spark, data_dir, LEVELS))
    outliers_df = statistics.find_outliers(
        unpivot(areas_df, AREA_KEY, MAIN_RATES), _INDICATOR_GROUP_KEYS
    )
    return outliers_df.withColumnRenamed("value", "area_value")


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations, with significance, between the ten main census indicators."""
    levels = [MUNICIPALITY, TRACT]
    pairs = list(combinations(sorted(MAIN_INDICATORS), 2))
    correlations_df = statistics.compute_correlations(
        _read_main_indicators(spark, data_dir, levels), ["nivel"], pairs
    )
    join_keys = ["nivel", "indicator_a", "indicator_b"]
    all_pairs_df = create_constant_table(
        spark, join_keys, [(level, *pair) for level in levels for pair in pairs]
    )
    renamed_df = correlations_df.withColumnsRenamed(
        {"column_a": "indicator_a", "column_b": "indicator_b"}
    )
    return all_pairs_df.join(renamed_df, join_keys, "left").fillna({"n": 0})


def size_band_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether census rates differ between small, medium and large municipalities."""
    lower_bound, upper_bound = MEDIUM_POPULATION_RANGE
    banded_df = project(
        _read_main_indicators(spark, data_dir, [MUNICIPALITY]),
        "*",
        band=f"CASE WHEN {POPULATION} < {lower_bound} THEN 'small'"
        f" WHEN {POPULATION} <= {upper_bound} THEN 'medium' WHEN {POPULATION} > {upper_bound} THEN 'large' END",
    )
    return compare_indicators(
        banded_df, MAIN_RATES, "band", ("small", "medium", "large")
    )


def weighted_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted and simple mean rates per state and for the whole region."""
    areas_df = _read_main_indicators(spark, data_dir, [MUNICIPALITY, TRACT])
    filter_clause = f"FILTER (WHERE value IS NOT NULL AND {POPULATION} > 0)"
    state_totals_df = aggregate(
        unpivot(areas_df, ["nivel", "uf", POPULATION], MAIN_RATES),
        ["nivel", "uf AS state", "indicator"],
        areas=f"count(*) {filter_clause}",
        people=f"sum({POPULATION}) {filter_clause}",
        plain=f"sum(value) {filter_clause}",
        weighted=f"sum(value * {POPULATION}) {filter_clause}",
    )
    return aggregate(
        project(state_totals_df, "*", uf="explode(array(state, 'ALL'))"),
        ["nivel", "uf", "indicator"],
        areas="sum(areas)",
        population="coalesce(sum(people), 0)",
        simple_mean="try_divide(sum(plain), sum(areas))",
        weighted_mean="try_divide(sum(weighted), sum(people))",
    )
