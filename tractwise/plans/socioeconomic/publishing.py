"""Build the ``socioeconomico`` block and load it into the area documents."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import SHAPE_TYPE
from tractwise.functions.nested import camel_case
from tractwise.functions.sql import Sql, literal, record
from tractwise.operators.lineage import checkpoint
from tractwise.operators.merge import FieldUpdateRules
from tractwise.operators.relational import (
    disable_broadcast,
    project,
    union_all,
    unpivot,
)
from tractwise.plans.area_documents import AreaDocuments
from tractwise.plans.geography.layers import write_map_outlines
from tractwise.plans.ingest.boundaries import read_level_boundaries
from tractwise.plans.quality.census_inputs import municipal_gate_passes
from tractwise.plans.quality.indicators import collect_profile_warnings
from tractwise.plans.socioeconomic import indicators
from tractwise.plans.socioeconomic.indicators import (
    POPULATION,
    PROFILE_INDICATORS,
    PROVENANCE,
    area_profiles,
)
from tractwise.session import run_together
from tractwise.sources.tables import Tables, create_empty_table
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS, MUNICIPALITY, NEIGHBOURHOOD, TRACT

# Maps each published group name in the block, except populacao, to its indicators.
_INDICATOR_GROUPS = {
    "estruturaEtaria": indicators.AGE_FORMULAS,
    "genero": indicators.SEX_FORMULAS,
    "raca": indicators.RACE_FORMULAS,
    "saneamento": indicators.SANITATION_FORMULAS,
    "educacaoPopulacao": indicators.LITERACY_FORMULAS,
    "familia": indicators.FAMILY_FORMULAS,
    "mortalidade": indicators.DEATH_FORMULAS,
    "habitacao": indicators.HOUSING_FORMULAS,
}

# Older loads stored the provenance and groups as top-level fields of municipality documents.
_LEGACY_FIELDS = (
    "ano_referencia",
    "anoReferencia",
    "fonte",
    "populacao",
    *_INDICATOR_GROUPS,
)

_ON_INSERT_FIELDS = ("uf", "cd_municipio", "nm_municipio")
_MERGE_RULES = {
    MUNICIPALITY: FieldUpdateRules(
        ("socioeconomico",), on_insert=("uf",), clear=_LEGACY_FIELDS
    ),
    NEIGHBOURHOOD: FieldUpdateRules(
        ("socioeconomico",), ("geometria", "nome"), _ON_INSERT_FIELDS
    ),
    TRACT: FieldUpdateRules(("socioeconomico",), ("geometria",), _ON_INSERT_FIELDS),
}


def build_block_groups(level: str, columns: Iterable[str]) -> dict[str, dict[str, Sql]]:
    """Build the block's nine groups. The dwelling count is null unless it is in ``columns``."""
    dwellings_column = "total_domicilios_particulares"
    population_fields = {
        "total": POPULATION,
        "totalDomicilios" if level == MUNICIPALITY else "totalDomiciliosParticulares": (
            dwellings_column if dwellings_column in columns else "bigint(NULL)"
        ),
        "mediaMoradoresPorDomicilio": "media_moradores_por_domicilio",
    }
    groups = {
        group: {camel_case(name): name for name in names}
        for group, names in _INDICATOR_GROUPS.items()
    }
    return {"populacao": population_fields, **groups}


def build_socioeconomic_block(level: str, columns: Iterable[str]) -> Sql:
    """Build the published nested struct for a profile with the given columns."""
    return record(
        {
            "anoReferencia": "ano_referencia",
            "fonte": "fonte",
            **build_block_groups(level, columns),
        }
    )


def publish_level(
    level: str,
    profiles: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    documents: AreaDocuments,
    map_areas: DataFrame | None = None,
) -> DataFrame:
    """Write, validate and upsert one level's profiles, and return the stored profiles."""
    write_profiles_task = partial(write_profiles, level, profiles, warehouse)
    if level == MUNICIPALITY:
        stored_df = write_profiles_task()
        load_profiles(level, stored_df, None, documents)
        return stored_df

    boundaries_df = read_level_boundaries(tables, warehouse, level)
    write_outlines_task = partial(
        write_map_outlines, boundaries_df, level, warehouse, map_areas
    )
    stored_df, outlines = run_together(
        warehouse.spark, [write_profiles_task, write_outlines_task]
    )
    missing_geometry_df = stored_df.join(outlines, "cd_area", "left_anti")
    load_task = partial(load_profiles, level, stored_df, outlines, documents)
    _, missing_geometry_count = run_together(
        warehouse.spark, [load_task, missing_geometry_df.count]
    )
    warehouse.report.record(
        profile_table(level), without_geometry=missing_geometry_count
    )
    return stored_df


def load_profiles(
    level: str,
    profiles: DataFrame,
    outlines: DataFrame | None,
    documents: AreaDocuments,
) -> None:
    """Upsert profiles for one level. Areas missing from ``outlines`` keep their geometry."""
    updates_df = _build_updates(level, profiles)
    if outlines is None:
        updates_df = project(updates_df, "*", geometria=f"cast(NULL AS {SHAPE_TYPE})")
    else:
        updates_df = updates_df.join(disable_broadcast(outlines), "cd_area", "left")
    documents.upsert(level, updates_df, _MERGE_RULES[level])


def profile_table(level: str) -> str:
    """Return the name of a level's indicator table in the warehouse."""
    return f"gold/socioeconomic/{level}"


def read_stored_profiles(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Read the named indicators from all indicator tables, treating missing tables as empty."""
    empty_df = area_profiles(
        create_empty_table(warehouse.spark, "census_themes"), names=list(names)
    )
    existing_tables = filter(warehouse.has, map(profile_table, LEVELS))
    return union_all([empty_df, *map(warehouse.read, existing_tables)]).select(
        *AREA_KEY, "uf", *names
    )


def write_profiles(level: str, profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a level's indicator table and report any data quality warnings."""
    table_name = profile_table(level)
    report = warehouse.report
    stored_df = warehouse.write(
        table_name, profiles, population=f"coalesce(sum({POPULATION}), 0)"
    )
    warnings = collect_profile_warnings(stored_df) if level == MUNICIPALITY else []
    if not report.figures[table_name]["rows"]:
        warnings.append("no area has census figures")
    elif report.figures[table_name]["population"] <= 0:
        warnings.append("the total population is not positive")
    for warning in warnings:
        report.warn(table_name, warning)
    report.record(table_name, warnings=len(warnings))
    return stored_df


def _build_updates(level: str, profiles: DataFrame) -> DataFrame:
    return project(
        profiles,
        *AREA_KEY,
        "uf",
        socioeconomico=build_socioeconomic_block(level, profiles.columns),
        nome="nm_bairro",
        cd_municipio="cd_mun",
        nm_municipio="nm_mun",
    )


def build_socioeconomic_overview(documents: AreaDocuments) -> DataFrame:
    """Summarise each area document after a census load, with socioeconomic and education fields."""
    return documents.overview(
        ano_referencia="socioeconomico.anoReferencia",
        populacao_total="socioeconomico.populacao.total",
        pct_agua_rede_geral="socioeconomico.saneamento.pctAguaRedeGeral",
        legacy_ano_referencia="ano_referencia",
        total_escolas="educacao.totalEscolas",
    )


def _build_and_publish_level(
    tables: Tables, warehouse: Warehouse | None, level: str
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(tables.spark)
    profiles = area_profiles(tables.read("census_themes"), [level])
    return publish_level(
        level, profiles, tables, warehouse, AreaDocuments(tables, warehouse)
    )


def socioeconomic_by_municipality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build, validate and publish the 30-indicator profile of each municipality.

    If the themes fail input validation, nothing is written; the rows are returned for inspection.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    themes_df = tables.read("census_themes")
    if passed := municipal_gate_passes(themes_df, warehouse.report):
        profiles = _build_and_publish_level(tables, warehouse, MUNICIPALITY)
    else:
        profiles = area_profiles(themes_df, [MUNICIPALITY])
    return project(
        profiles,
        "cd_area",
        "nm_mun",
        "uf",
        *PROFILE_INDICATORS,
        *PROVENANCE,
        gate_passed=literal(passed),
    )


def socioeconomic_by_neighbourhood(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and publish the 30-indicator profile of each neighbourhood, with its geometry."""
    stored_df = _build_and_publish_level(
        Tables(spark, data_dir), warehouse, NEIGHBOURHOOD
    )
    return stored_df.selectExpr(
        "cd_area",
        "nm_bairro",
        "cd_mun",
        "nm_mun",
        "uf",
        *PROFILE_INDICATORS,
        *PROVENANCE,
    )


def socioeconomic_by_tract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and publish the 30-indicator profile of each census tract, with its geometry."""
    stored_df = _build_and_publish_level(Tables(spark, data_dir), warehouse, TRACT)
    return stored_df.selectExpr(
        "cd_area", "cd_mun", "nm_mun", "uf", *PROFILE_INDICATORS, *PROVENANCE
    )


def publish_levels(
    profiles: Mapping[str, DataFrame],
    tables: Tables,
    warehouse: Warehouse,
    map_areas: DataFrame | None = None,
) -> DataFrame:
    """Publish several levels' profiles concurrently and return an overview of all documents."""
    documents = AreaDocuments(tables, warehouse)
    tasks = [
        partial(publish_level, level, level_df, tables, warehouse, documents, map_areas)
        for level, level_df in profiles.items()
    ]
    run_together(warehouse.spark, tasks)
    return build_socioeconomic_overview(documents)


def publish_socioeconomic_areas(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the census block into all area documents, leaving the education block unchanged."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    themes_df = tables.read("census_themes")
    profiles = {level: area_profiles(themes_df, [level]) for level in LEVELS}
    return publish_levels(profiles, tables, warehouse)


def socioeconomic_blocks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export each area's census block as nested JSON with explicit nulls.

    Returns the block's 31 fields unpivoted to one row per area and field.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    profiles = checkpoint(area_profiles(Tables(spark, data_dir).read("census_themes")))
    json_dfs, field_dfs = [], []
    for level in LEVELS:
        level_df = profiles.filter(f"nivel = '{level}'")
        block = build_socioeconomic_block(level, PROFILE_INDICATORS)
        document = record(
            {"nivel": "nivel", "cd_area": "cd_area", "socioeconomico": block}
        )
        json_dfs.append(
            project(
                level_df, value=f"to_json({document}, map('ignoreNullFields', 'false'))"
            )
        )
        exprs_by_path = {
            f"{group}.{field}": expr
            for group, field_exprs in build_block_groups(
                level, PROFILE_INDICATORS
            ).items()
            for field, expr in field_exprs.items()
        }
        field_dfs.append(
            unpivot(level_df, AREA_KEY, exprs_by_path, "field_path", "field_value")
        )
    warehouse.export("socioeconomic_blocks", union_all(json_dfs))
    return union_all(field_dfs)
