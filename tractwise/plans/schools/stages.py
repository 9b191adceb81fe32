"""The four stages of basic education, their measures, and their names in each data source."""

from dataclasses import dataclass

# Measure name in an indicator record -> short name used in the source data.
MEASURES = {
    "alunos_por_turma": "atu",
    "horas_aula_diarias": "had",
    "docentes_superior": "dsu",
    "tdi": "tdi",
    "taxa_aprovacao": "taxa_aprovacao",
    "taxa_reprovacao": "taxa_reprovacao",
    "taxa_abandono": "taxa_abandono",
    "tnr": "tnr",
    "afd": "afd",
    "ied": "ied",
}
_PRESCHOOL_MEASURES = (
    "alunos_por_turma",
    "horas_aula_diarias",
    "docentes_superior",
    "afd",
)


@dataclass(frozen=True)
class Stage:
    """A stage of education. Preschool has fewer measures and no IDEB (quality index) score."""

    code: str
    block: str
    sheet_stem: str
    yearly_suffix: str
    ideb: str | None = None
    ideb_sheet: str | None = None
    measures: tuple[str, ...] = tuple(MEASURES)


PRESCHOOL = Stage(
    "ei", "educacao_infantil", "ed_inf", "ei", measures=_PRESCHOOL_MEASURES
)
PRIMARY = Stage(
    "efi",
    "fundamental_anos_iniciais",
    "fun_ai",
    "ef_anos_iniciais",
    "ideb_anos_iniciais",
    "ideb_ai",
)
LOWER_SECONDARY = Stage(
    "eff",
    "fundamental_anos_finais",
    "fun_af",
    "ef_anos_finais",
    "ideb_anos_finais",
    "ideb_af",
)
UPPER_SECONDARY = Stage(
    "em", "ensino_medio", "med", "em", "ideb_ensino_medio", "ideb_em"
)

GRADED_STAGES = (PRIMARY, LOWER_SECONDARY, UPPER_SECONDARY)
STAGES = (PRESCHOOL, *GRADED_STAGES)
