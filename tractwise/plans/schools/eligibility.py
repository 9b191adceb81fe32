"""Eligibility rules for the schools included in the indicators."""

from pyspark.sql import DataFrame

from tractwise.functions.parsing import number
from tractwise.functions.sql import is_in
from tractwise.territory import NORTHEAST, Region

# School census codes for ownership, zone and operating status.
OWNERSHIP = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}
ZONES = {1: "Urbana", 2: "Rural"}
RURAL = 2
ACTIVE = 1

PUBLIC_OWNERSHIP = (1, 2, 3)
PUBLIC_NETWORKS = tuple(OWNERSHIP[code] for code in PUBLIC_OWNERSHIP)


def filter_eligible_schools(census: DataFrame, region: Region = NORTHEAST) -> DataFrame:
    """Filter the census to active public schools in the region."""
    return census.filter(
        f"{region.has_state('sg_uf')} AND {is_in(number('tp_dependencia'), PUBLIC_OWNERSHIP)}"
        f" AND {number('tp_situacao_funcionamento')} = {ACTIVE}"
    )
