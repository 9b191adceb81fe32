"""Build, flatten and export the nested school documents."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tractwise.functions.arithmetic import sum_or_null
from tractwise.functions.geo import point_or_null, valid_point_coordinates
from tractwise.functions.nested import (
    camel_case,
    camel_case_fields,
    field_paths,
    sanitize_for_json,
)
from tractwise.functions.parsing import finite, flag, trim_to_null, trimmed, whole
from tractwise.functions.sql import (
    Sql,
    all_of,
    identifier,
    map_code_to_label,
    literal,
    record,
)
from tractwise.functions.text import capitalize
from tractwise.operators.geocoding import ADDRESS_COLUMN
from tractwise.operators.relational import project
from tractwise.plans.readers import published_schools
from tractwise.plans.schools.eligibility import OWNERSHIP, ZONES
from tractwise.plans.schools.indicators import MANAGEMENT_LEVEL, indicator_records
from tractwise.plans.schools.locations import geocoded_schools
from tractwise.plans.schools.stages import GRADED_STAGES, MEASURES, STAGES
from tractwise.sources.schemas import SCHOOL_DOMAINS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

SCHOOL_DOCUMENTS_TABLE = "gold/school_documents"

# Older loads keyed documents by co_entidade; newer ones use escola_id_inep.
SCHOOL_ID = f"coalesce({trim_to_null('escola_id_inep')}, {trim_to_null('co_entidade')})"
TOTAL_PUPILS = sum_or_null(
    whole(f"qt_mat_{stage}") for stage in ("inf", "fund", "med", "eja")
)

# Published field name -> source census column, for each struct in the document.
_ADDRESS_FIELDS = {
    "logradouro": "ds_endereco",
    "numero": "nu_endereco",
    "bairro": "no_bairro",
    "cep": "co_cep",
    "municipio": "no_municipio",
    "uf": "sg_uf",
    "completo": ADDRESS_COLUMN,
}
_ENROLMENT_FIELDS = {
    "educacaoInfantil": "qt_mat_inf",
    "educacaoInfantilCreche": "qt_mat_inf_cre",
    "educacaoInfantilPreEscola": "qt_mat_inf_pre",
    "fundamentalTotal": "qt_mat_fund",
    "fundamentalAnosIniciais": "qt_mat_fund_ai",
    "fundamentalAnosFinais": "qt_mat_fund_af",
    "ensinoMedio": "qt_mat_med",
    "eja": "qt_mat_eja",
}
_FACILITY_FIELDS = {
    "possuiAguaPotavel": "in_agua_potavel",
    "possuiEnergiaPublica": "in_energia_rede_publica",
    "possuiEsgotoRedePublica": "in_esgoto_rede_publica",
    "possuiColetaLixo": "in_lixo_servico_coleta",
    "possuiBiblioteca": "in_biblioteca",
    "possuiLaboratorioInformatica": "in_laboratorio_informatica",
    "possuiLaboratorioCiencias": "in_laboratorio_ciencias",
    "possuiCozinha": "in_cozinha",
    "possuiPiscina": "in_piscina",
    "possuiRefeitorio": "in_refeitorio",
    "possuiPatioCoberto": "in_patio_coberto",
    "possuiPatioDescoberto": "in_patio_descoberto",
}
_INTERNET_FIELDS = {
    "possuiInternet": "in_internet",
    "internetAdministrativa": "in_internet_administrativo",
    "internetParaAlunos": "in_internet_alunos",
}
_EQUIPMENT_FIELDS = {
    "impressora": "in_equip_impressora",
    "lousaDigital": "in_equip_lousa_digital",
    "multimidia": "in_equip_multimidia",
    "desktopAluno": "in_desktop_aluno",
    "computadorPortatilAluno": "in_comp_portatil_aluno",
    "tabletAluno": "in_tablet_aluno",
}
_ROOM_FIELDS = {
    "utilizadas": "qt_salas_utilizadas",
    "climatizadas": "qt_salas_utiliza_climatizadas",
    "acessiveis": "qt_salas_utilizadas_acessiveis",
}

_ACCESSIBILITY_COLUMNS = [
    column
    for column in SCHOOL_DOMAINS["acessibilidade"]
    if not column.endswith("_inexistente")
]

# Measures used by the area metrics, mapped to the education stages they are flattened for.
_FLATTENED_MEASURE_STAGES = {
    "docentes_superior": STAGES,
    **dict.fromkeys(
        (
            "horas_aula_diarias",
            "alunos_por_turma",
            "afd",
            "tdi",
            "taxa_aprovacao",
            "taxa_abandono",
        ),
        GRADED_STAGES,
    ),
}


def build_documents(schools: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Build one document per geocoded school, left-joined to its indicator record.

    ``records`` has one row per school, from the spreadsheets or the latest yearly record.
    """
    documents = project(
        schools,
        "co_entidade",
        escola_id_inep=trimmed("co_entidade"),
        escola_nome=trimmed("no_entidade"),
        estado_sigla=trimmed("sg_uf"),
        municipio_id_ibge=whole("co_municipio"),
        municipio_nome=trimmed("no_municipio"),
        regiao_nome=trimmed("no_regiao"),
        dependencia_adm=map_code_to_label(
            whole("tp_dependencia"), OWNERSHIP, trimmed("tp_dependencia")
        ),
        tipo_localizacao=map_code_to_label(
            whole("tp_localizacao"), ZONES, trimmed("tp_localizacao")
        ),
        situacao_funcionamento=trimmed("tp_situacao_funcionamento"),
        endereco=record(_parse_fields(trimmed, _ADDRESS_FIELDS)),
        localizacao=point_or_null("longitude", "latitude"),
        matriculas=record(
            {"totalAlunos": TOTAL_PUPILS, **_parse_fields(whole, _ENROLMENT_FIELDS)}
        ),
        infraestrutura=_build_infrastructure_block(),
    )
    if records is None:
        return documents
    indicators = project(
        records, co_entidade="id_escola", indicadores=_build_indicator_block(records)
    )
    return documents.join(indicators, "co_entidade", "left")


def _parse_fields(
    parse: Callable[[Sql], Sql], fields: dict[str, str]
) -> dict[str, Sql]:
    return {name: parse(column) for name, column in fields.items()}


def _build_infrastructure_block() -> Sql:
    has_sports_court = (
        f"IF({flag('in_quadra_esportes')}, true, {flag('in_quadra_esportes_coberta')})"
    )
    return record(
        {
            **_parse_fields(flag, _FACILITY_FIELDS),
            "possuiQuadraEsportes": has_sports_court,
            "possuiAcessibilidadePcd": f"greatest(false, {', '.join(map(flag, _ACCESSIBILITY_COLUMNS))})",
            "internet": _parse_fields(flag, _INTERNET_FIELDS),
            "equipamentos": _parse_fields(flag, _EQUIPMENT_FIELDS),
            "salas": _parse_fields(whole, _ROOM_FIELDS),
        }
    )


def _build_indicator_block(records: DataFrame) -> Sql:
    ideb_fields = {
        camel_case(stage.ideb): (
            stage.ideb if stage.ideb in records.columns else "double(NULL)"
        )
        for stage in GRADED_STAGES
    }
    return record(
        {
            "anoReferencia": "bigint(ano)",
            "municipioIdIbge": whole("string(id_municipio)"),
            "zonaLocalizacao": capitalize(trimmed("localizacao")),
            "redeAdministrativa": capitalize(trimmed("rede")),
            "complexidadeGestao": MANAGEMENT_LEVEL,
            **ideb_fields,
            **{camel_case(stage.block): stage.block for stage in STAGES},
        }
    )


def with_published_names(documents: DataFrame) -> DataFrame:
    """Rename the fields nested in ``indicadores`` to camelCase, leaving other columns unchanged."""
    renamed_expr = camel_case_fields(
        "indicadores", documents.schema["indicadores"].dataType
    )
    return documents.withColumn("indicadores", F.expr(renamed_expr))


def build_flat_measures() -> dict[str, Sql]:
    """Return SQL expressions for the 25 flattened measures, keyed by short name.

    The expressions expect documents that have been passed through ``with_published_names``.
    """
    ideb_paths = {
        stage.ideb: f"indicadores.{camel_case(stage.ideb)}" for stage in GRADED_STAGES
    }
    measure_paths = {
        f"{MEASURES[name]}_{stage.code}": camel_case(
            f"indicadores.{stage.block}.{name}"
        )
        for name, stages in _FLATTENED_MEASURE_STAGES.items()
        for stage in stages
    }
    return {name: finite(path) for name, path in (ideb_paths | measure_paths).items()}


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document as one line of strict JSON, omitting nulls and NaNs at any depth."""
    fields = {
        field.name: sanitize_for_json(identifier(field.name), field.dataType)
        for field in documents.schema
    }
    return project(
        documents, value=f"to_json({record(fields)}, map('ignoreNullFields', 'true'))"
    )


def school_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build school documents with identity, address, location, enrolments, facilities, indicators.

    Returns the main fields, read back from the stored documents.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    records = indicator_records(tables.optional("indicator_sheets"))
    documents = build_documents(geocoded_schools(tables, warehouse), records)
    return project(
        warehouse.write(SCHOOL_DOCUMENTS_TABLE, documents),
        *("co_entidade", "escola_id_inep", "escola_nome", "municipio_id_ibge"),
        *("dependencia_adm", "tipo_localizacao"),
        total_alunos="matriculas.totalAlunos",
        salas_utilizadas="infraestrutura.salas.utilizadas",
        possui_internet="infraestrutura.internet.possuiInternet",
        possui_quadra_esportes="infraestrutura.possuiQuadraEsportes",
        possui_acessibilidade_pcd="infraestrutura.possuiAcessibilidadePcd",
        longitude="localizacao.coordinates[0]",
        latitude="localizacao.coordinates[1]",
        ano_referencia="indicadores.anoReferencia",
        zona_localizacao="indicadores.zonaLocalizacao",
        ideb_anos_iniciais="indicadores.idebAnosIniciais",
    )


def flatten_school_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the coordinates and 25 nested measures of the published school documents."""
    return project(
        with_published_names(published_schools(Tables(spark, data_dir), warehouse)),
        "doc_id",
        school_id=SCHOOL_ID,
        **valid_point_coordinates("localizacao"),
        **build_flat_measures(),
    )


def school_document_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the published school documents as JSON lines, with camelCase indicators and no nulls.

    Returns the leaf fields of each document's indicators, read back from the export. A leaf is a
    number or an object left empty after removing nulls and NaNs.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    documents = with_published_names(
        published_schools(Tables(spark, data_dir), warehouse)
    )
    json_lines = warehouse.export("school_documents", to_json_lines(documents))
    schema = StructType([documents.schema["doc_id"], documents.schema["indicadores"]])
    leaf_exprs = []
    for path, data_type in field_paths("indicadores", schema["indicadores"].dataType):
        if isinstance(data_type, StructType):
            is_empty = all_of(f"{path}.{name} IS NULL" for name in data_type.names)
            leaf_exprs.append(
                f"{literal(path)}, double(NULL), {path} IS NOT NULL AND {is_empty}"
            )
        elif isinstance(data_type, NumericType):
            leaf_exprs.append(f"{literal(path)}, double({path}), {path} IS NOT NULL")
    stack_expr = f"stack({len(leaf_exprs)}, {', '.join(leaf_exprs)}) AS (field_path, field_value, is_leaf)"
    parsed = json_lines.select(F.inline(F.array(F.from_json("value", schema))))
    return parsed.selectExpr("doc_id", stack_expr).filter("is_leaf").drop("is_leaf")
