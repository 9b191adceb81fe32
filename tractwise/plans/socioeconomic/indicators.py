"""Define the census indicator formulas and compute them for areas at any level.

The census suppresses small counts. A formula that uses ``+`` returns null if a term is suppressed;
one that uses ``_sum_variable_range`` treats suppressed terms as 0.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import round_scaled, share, sum_or_zero
from tractwise.functions.parsing import number
from tractwise.functions.sql import Sql, is_in, literal
from tractwise.operators.relational import project, pivot_sources
from tractwise.sources.schemas import (
    THEME_LABEL_COLUMNS,
    THEME_VARIABLES,
    THEMES,
    build_variable_names,
)
from tractwise.sources.tables import Tables
from tractwise.territory import (
    AREA_KEY,
    LEVELS,
    NORTHEAST,
    Region,
    get_state_abbreviation,
)

CENSUS_YEAR = 2022
CENSUS_NAME = "IBGE Censo Demográfico 2022"

POPULATION = "total_populacao"
ILLITERACY = "taxa_analfabetismo_15_mais"
WATER = "pct_agua_rede_geral"
SEWERAGE = "pct_esgoto_rede_geral"


def _sum_variable_range(first: int, last: int) -> Sql:
    return sum_or_zero(build_variable_names(first, last))


# Sanitation counts and their denominator (dwellings) come from different themes. Null out the
# denominator when the sanitation theme is missing, or its sums would give shares of 0, not null.
_HAS_SANITATION = "caracteristicas_domicilio2.present"
_DWELLINGS = f"IF({_HAS_SANITATION}, v0003, NULL)"

# Indicator formulas, expressed in terms of the official census variable codes.
POPULATION_FORMULAS = {
    POPULATION: "bigint(v0001)",
    "total_domicilios_particulares": "bigint(v0003)",
    "media_moradores_por_domicilio": round_scaled("v0005", 1),
}
AGE_FORMULAS = {
    "pct_criancas_0_9": share(_sum_variable_range(1031, 1032), "v01006"),
    "pct_jovens_15_29": share(_sum_variable_range(1034, 1036), "v01006"),
    "pct_adultos_30_59": share(_sum_variable_range(1037, 1039), "v01006"),
    "pct_idosos_60_mais": share(_sum_variable_range(1040, 1041), "v01006"),
    "razao_dependencia": share(
        f"{_sum_variable_range(1031, 1033)} + {_sum_variable_range(1040, 1041)}",
        _sum_variable_range(1034, 1039),
    ),
}
RACE_FORMULAS = {
    "pct_preta_parda": share("v01318 + v01320", _sum_variable_range(1317, 1321)),
    "pct_branca": share("v01317", _sum_variable_range(1317, 1321)),
    "pct_indigena": share("v01321", _sum_variable_range(1317, 1321)),
}
SANITATION_FORMULAS = {
    WATER: share("v00111", _DWELLINGS),
    SEWERAGE: share("v00309", _DWELLINGS),
    "pct_lixo_coletado": share("v00397 + v00398", _DWELLINGS),
    "pct_agua_inadequada": share(_sum_variable_range(113, 118), _DWELLINGS),
    "pct_esgoto_inadequado": share(
        sum_or_zero(["v00311", *build_variable_names(313, 316)]), _DWELLINGS
    ),
    "pct_lixo_inadequado": share(_sum_variable_range(399, 402), _DWELLINGS),
    "pct_dom_sem_banheiro": share("v00238", _DWELLINGS),
    "pct_agua_nao_encanada": share("v00201", _DWELLINGS),
}
LITERACY_FORMULAS = {
    ILLITERACY: share("v00901", f"v00901 + {_sum_variable_range(748, 760)}")
}
FAMILY_FORMULAS = {"pct_responsavel_feminino": share("v01063", "v01042")}
DEATH_FORMULAS = {
    "total_obitos_domicilios": "bigint(v01224)",
    "obitos_infantis_0_4": "bigint(v01228) + bigint(v01239)",
}
HOUSING_FORMULAS = {
    "pct_dom_improvisado": share("v00002", "v00001"),
    "pct_dom_superlotado": share(_sum_variable_range(21, 26), "v00001"),
    "pct_dom_unipessoal": share("v00017", "v00001"),
    "pct_dom_tipo_casa": share("v00047", "v00001"),
    "pct_dom_tipo_apto": share("v00049", "v00001"),
    "pct_dom_degradado": share("v00052", "v00001"),
}
SEX_FORMULAS = {
    "pct_pop_masculina": share("v00011", "v00005"),
    "pct_pop_feminina": share("v00014", "v00005"),
}
FORMULAS = (
    POPULATION_FORMULAS
    | AGE_FORMULAS
    | RACE_FORMULAS
    | SANITATION_FORMULAS
    | LITERACY_FORMULAS
    | FAMILY_FORMULAS
    | DEATH_FORMULAS
    | HOUSING_FORMULAS
    | SEX_FORMULAS
)

# The published profile uses the dwelling count only as a denominator.
PROFILE_INDICATORS = tuple(
    name for name in FORMULAS if name != "total_domicilios_particulares"
)
MAIN_RATES = (
    "pct_criancas_0_9",
    "pct_idosos_60_mais",
    "pct_preta_parda",
    WATER,
    SEWERAGE,
    "pct_lixo_coletado",
    ILLITERACY,
    "pct_responsavel_feminino",
)
MAIN_INDICATORS = (POPULATION, "media_moradores_por_domicilio", *MAIN_RATES)
PROVENANCE = {"ano_referencia": literal(CENSUS_YEAR), "fonte": literal(CENSUS_NAME)}

_VARIABLE_PATTERN = re.compile(r"\bv\d+\b")
_THEME_BY_VARIABLE = {
    name: theme for theme, names in THEME_VARIABLES.items() for name in names
}


def is_deprived(illiteracy_rate: Sql, sewerage_rate: Sql) -> Sql:
    """Return a predicate for adult illiteracy above 15% and sewerage coverage below 30%."""
    return f"({illiteracy_rate} > 15 AND {sewerage_rate} < 30)"


def compute_area_indicators(themes_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Compute the named indicators for every area, in any state, with a row in a theme they use."""
    return _evaluate_formulas(themes_df, {name: FORMULAS[name] for name in names})


def area_profiles(
    themes_df: DataFrame,
    levels: Sequence[str] = LEVELS,
    names: Iterable[str] = PROFILE_INDICATORS,
    region: Region = NORTHEAST,
) -> DataFrame:
    """Return IDs, indicators and provenance for every area in the region with a row in any theme.

    Only the variables required by the named indicators are read.
    """
    regional_df = themes_df.filter(
        f"{is_in('nivel', levels)} AND {region.has_area('cd_area')}"
    )
    id_exprs = {
        **{label: f"basico.{label}" for label in THEME_LABEL_COLUMNS},
        "uf": get_state_abbreviation("cd_area"),
    }
    formulas = id_exprs | {name: FORMULAS[name] for name in names} | PROVENANCE
    return _evaluate_formulas(regional_df, formulas, THEMES, THEME_LABEL_COLUMNS)


def _evaluate_formulas(
    themes_df: DataFrame,
    formulas: Mapping[str, Sql],
    extra_themes: Sequence[str] = (),
    label_columns: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the formulas per area, reading each variable from the last row of its theme."""
    used_variables = set(_VARIABLE_PATTERN.findall(" ".join(formulas.values())))
    numeric_columns = {
        theme: [name for name in names if name in used_variables]
        for theme, names in THEME_VARIABLES.items()
        if theme in extra_themes or used_variables.intersection(names)
    }
    text_columns = {"basico": label_columns} if label_columns else {}
    parse_number = partial(number, decimal_comma=True)
    pivoted_df = pivot_sources(
        themes_df,
        AREA_KEY,
        "tema",
        numeric_columns,
        text_columns,
        parse_number,
        keep_last=numeric_columns | text_columns,
    )
    qualified_formulas = {
        name: _VARIABLE_PATTERN.sub(
            lambda match: f"{_THEME_BY_VARIABLE[match[0]]}.{match[0]}", formula
        )
        for name, formula in formulas.items()
    }
    return project(pivoted_df, *AREA_KEY, **qualified_formulas)


def _read_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("census_themes")


def census_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population, private dwelling count and mean household size per area."""
    return compute_area_indicators(_read_themes(spark, data_dir), POPULATION_FORMULAS)


def census_age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the child, youth, adult and elderly shares and the dependency ratio per area."""
    return compute_area_indicators(_read_themes(spark, data_dir), AGE_FORMULAS)


def census_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Black or mixed-race, white and Indigenous population shares per area."""
    return compute_area_indicators(_read_themes(spark, data_dir), RACE_FORMULAS)


def census_sanitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight water, sewage, waste and bathroom shares for areas with sanitation data."""
    shares_df = _evaluate_formulas(
        _read_themes(spark, data_dir),
        {**SANITATION_FORMULAS, "counted": _HAS_SANITATION},
    )
    return shares_df.filter("counted").drop("counted")


def census_literacy_family_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adult illiteracy, the female-headed household share and death counts per area."""
    return compute_area_indicators(
        _read_themes(spark, data_dir),
        LITERACY_FORMULAS | FAMILY_FORMULAS | DEATH_FORMULAS,
    )


def census_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares of dwellings by condition, occupancy and type, and of residents by sex."""
    return compute_area_indicators(
        _read_themes(spark, data_dir), HOUSING_FORMULAS | SEX_FORMULAS
    )
