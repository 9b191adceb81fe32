"""Schemas of the input tables."""

from collections.abc import Iterable

from tractwise.functions.geo import POINT_TYPE, SHAPE_TYPE


def _prefix_names(prefix: str, names: str) -> tuple[str, ...]:
    return tuple(prefix + name for name in names.split())


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


# Columns selected from the school census, grouped by domain.
SCHOOL_DOMAINS = {
    "identificacao": _prefix_names(
        "",
        "co_entidade no_entidade no_regiao sg_uf co_municipio no_municipio tp_dependencia"
        " tp_localizacao tp_localizacao_diferenciada tp_situacao_funcionamento"
        " ds_endereco nu_endereco no_bairro co_cep",
    ),
    "infraestrutura": _prefix_names(
        "in_",
        "agua_potavel energia_rede_publica esgoto_rede_publica lixo_servico_coleta biblioteca"
        " laboratorio_informatica laboratorio_ciencias quadra_esportes quadra_esportes_coberta"
        " cozinha piscina refeitorio patio_coberto patio_descoberto",
    ),
    "acessibilidade": _prefix_names(
        "in_acessibilidade_",
        "corrimao elevador pisos_tateis rampas sinal_visual sinal_sonoro sinal_tatil inexistente",
    ),
    "tecnologia": _prefix_names(
        "in_",
        "internet internet_alunos internet_administrativo equip_impressora equip_lousa_digital"
        " equip_multimidia desktop_aluno comp_portatil_aluno tablet_aluno",
    ),
    "profissionais": _prefix_names(
        "qt_prof_",
        "administrativos servicos_gerais bibliotecario saude coordenador pedagogia secretario"
        " seguranca monitores assist_social",
    ),
    "matriculas": _prefix_names(
        "qt_mat_",
        "inf inf_cre inf_pre fund fund_ai fund_af med med_prop med_ct med_nm eja eja_fund eja_med",
    ),
    "docentes": _prefix_names("qt_doc_", "inf fund med prof eja esp"),
    "salas": _prefix_names(
        "qt_salas_", "utilizadas utiliza_climatizadas utilizadas_acessiveis"
    ),
    "transporte": _prefix_names("qt_transp_", "publico resp_est resp_mun"),
}
SCHOOL_COLUMNS = tuple(
    column for columns in SCHOOL_DOMAINS.values() for column in columns
)

_EDUCATION_STAGES = ("ed_inf", "fun", "fun_ai", "fun_af", "med")

# Columns of the school indicator spreadsheets. Each sheet contains only a subset.
SHEET_COLUMNS = (
    *"co_entidade nu_ano_censo no_regiao sg_uf co_municipio no_municipio no_entidade".split(),
    "no_categoria",
    "no_dependencia",
    *(f"{stage}_cat_{group}" for group in range(3) for stage in _EDUCATION_STAGES),
    *(
        f"c{rate}_cat_{stage}"
        for rate in range(1, 5)
        for stage in _EDUCATION_STAGES[1:]
    ),
    "complex",
    *_prefix_names("vl_", "observado_2023 meta_2023"),
    *_prefix_names("vl_nota_", "matematica_2023 portugues_2023 media_2023"),
    *_prefix_names("inse_", "valor_absoluto classificacao"),
)

# Measures in the yearly table, by education stage. Columns are named <measure>_<stage>.
YEARLY_MEASURES = {
    "ei": ("atu", "had", "dsu", "afd"),
    **dict.fromkeys(
        ("ef_anos_iniciais", "ef_anos_finais", "em"),
        tuple(
            "atu had dsu tdi taxa_aprovacao taxa_reprovacao taxa_abandono tnr afd ied".split()
        ),
    ),
}
YEARLY_COLUMNS = tuple(
    f"{measure}_{stage}"
    for stage, measures in YEARLY_MEASURES.items()
    for measure in measures
)


def build_variable_names(first: int, last: int) -> tuple[str, ...]:
    """Return the population census variable names from ``first`` to ``last``, inclusive."""
    return tuple(f"v{number:05}" for number in range(first, last + 1))


# Variables selected from the population census, grouped by theme.
THEME_VARIABLES = {
    "basico": ("v0001", "v0002", "v0003", "v0004", "v0005"),
    "demografia": ("v01006", *build_variable_names(1031, 1041)),
    "cor_ou_raca": build_variable_names(1317, 1321),
    "caracteristicas_domicilio1": (
        *("v00001", "v00002", "v00005", "v00011", "v00014"),
        *build_variable_names(17, 26),
        *build_variable_names(47, 52),
    ),
    "caracteristicas_domicilio2": (
        *build_variable_names(111, 118),
        *("v00201", "v00238"),
        *build_variable_names(309, 316),
        *build_variable_names(397, 402),
    ),
    "alfabetizacao": (*build_variable_names(748, 760), "v00901"),
    "obitos": ("v01224", "v01228", "v01239"),
    "parentesco": ("v01042", "v01063"),
}
THEMES = tuple(THEME_VARIABLES)
DOWNLOADED_THEMES = (*THEMES, "caracteristicas_domicilio3")
THEME_LABEL_COLUMNS = ("cd_mun", "nm_mun", "nm_bairro")
THEME_COLUMNS = (
    *THEME_LABEL_COLUMNS,
    *(name for names in THEME_VARIABLES.values() for name in names),
)

BOUNDARY_ATTRIBUTES = ("cd_mun", "nm_mun", "nm_bairro", "situacao", "cd_tipo")

_COORDINATES_SCHEMA = "latitude double, longitude double"
POSTAL_ENTRY_SCHEMA = (
    f"{build_string_schema(('cep', 'logradouro', 'bairro', 'municipio', 'id_mundv', 'sg_uf'))},"
    f" {_COORDINATES_SCHEMA}"
)

_FILES_SCHEMA = (
    "file_id bigint, file_path string, kind string, nivel string, dataset string, uf string,"
    " content binary"
)

SCHEMAS = {
    "landed_files": _FILES_SCHEMA,
    "projected_archives": _FILES_SCHEMA,
    "dictionary_workbooks": _FILES_SCHEMA,
    "school_census": build_string_schema(SCHOOL_COLUMNS),
    "indicator_sheets": f"row_no bigint, fonte string, {build_string_schema(SHEET_COLUMNS)}",
    "yearly_indicators": "row_no bigint, ano int, id_municipio string, id_escola string,"
    " localizacao string, rede string, icg_nivel_complexidade_gestao_escola string, "
    + ", ".join(f"{name} double" for name in YEARLY_COLUMNS),
    "directories": f"codigo string, tipo string, nome string, {_COORDINATES_SCHEMA}",
    "known_coordinates": f"row_no bigint, co_entidade string, {_COORDINATES_SCHEMA}",
    "geocode_cache": f"row_no bigint, endereco_completo string, {_COORDINATES_SCHEMA}",
    "postal_codes": f"row_no bigint, {POSTAL_ENTRY_SCHEMA}",
    "boundaries": "row_no bigint, nivel string, cd_area string, uf string,"
    f" {build_string_schema(BOUNDARY_ATTRIBUTES)}, geometria {SHAPE_TYPE}",
    "census_themes": "row_no bigint, nivel string, tema string, cd_area string,"
    f" {build_string_schema(THEME_COLUMNS)}",
    "published_schools": "doc_id bigint, escola_id_inep string, co_entidade string,"
    " inse_valor double",
    "published_areas": "cd_area string, nivel string, nome string, cd_municipio string, uf string,"
    f" centroide {POINT_TYPE}, geometria {SHAPE_TYPE},"
    " educacao struct<totalEscolas: bigint, pctComInternet: double, mediaIdebAnosIniciais: double>,"
    " socioeconomico struct<anoReferencia: int, populacao: struct<total: bigint>,"
    " saneamento: struct<pctAguaRedeGeral: double, pctEsgotoRedeGeral: double,"
    " pctLixoColetado: double>, educacaoPopulacao: struct<taxaAnalfabetismo15Mais: double>>,"
    " total_escolas bigint,"
    " pct_com_internet double, ano_referencia int, populacao struct<total: bigint>",
}

# Tables read with their stored schema instead of the declared one: a merge must preserve unknown
# fields, and a facility that the census did not ask about differs from one that no school has.
FLEXIBLE_SCHEMA_TABLES = ("school_census", "published_schools", "published_areas")
