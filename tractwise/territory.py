"""The territorial hierarchy: regions, states, municipalities, neighbourhoods and census tracts."""

from dataclasses import dataclass

from tractwise.functions.sql import Sql, is_in, map_code_to_label

MUNICIPALITY = "municipio"
NEIGHBOURHOOD = "bairro"
TRACT = "setor"
LEVELS = (MUNICIPALITY, NEIGHBOURHOOD, TRACT)
AREA_KEY = ("nivel", "cd_area")

# Official two-digit Brazilian state codes. Every area code is prefixed with its state's code.
STATE_CODES = {
    "RO": "11",
    "AC": "12",
    "AM": "13",
    "RR": "14",
    "PA": "15",
    "AP": "16",
    "TO": "17",
    "MA": "21",
    "PI": "22",
    "CE": "23",
    "RN": "24",
    "PB": "25",
    "PE": "26",
    "AL": "27",
    "SE": "28",
    "BA": "29",
    "MG": "31",
    "ES": "32",
    "RJ": "33",
    "SP": "35",
    "PR": "41",
    "SC": "42",
    "RS": "43",
    "MS": "50",
    "MT": "51",
    "GO": "52",
    "DF": "53",
}


@dataclass(frozen=True)
class Region:
    """The geographic scope of a run, defined by its census name and state abbreviations."""

    name: str
    states: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.states or not set(self.states) <= set(STATE_CODES):
            raise ValueError(f"A region needs state abbreviations, got {self.states}")

    def has_state(self, abbreviation: Sql) -> Sql:
        """Return a SQL predicate matching the region's state abbreviations."""
        return is_in(abbreviation, self.states)

    def has_state_code(self, state_code: Sql) -> Sql:
        """Return a SQL predicate matching the region's two-digit state codes."""
        return is_in(state_code, [STATE_CODES[state] for state in self.states])

    def has_area(self, area_code: Sql) -> Sql:
        """Return a SQL predicate matching area codes of any level within the region."""
        return self.has_state_code(extract_state_code(area_code))


NORTHEAST = Region("NORDESTE", ("MA", "PI", "CE", "RN", "PB", "PE", "AL", "SE", "BA"))


def extract_state_code(area_code: Sql) -> Sql:
    """Extract the two-digit state code from an area code."""
    return f"substring({area_code}, 1, 2)"


def extract_municipality_code(area_code: Sql) -> Sql:
    """Extract the seven-digit municipality code from an area code."""
    return f"substring({area_code}, 1, 7)"


def get_state_abbreviation(area_code: Sql) -> Sql:
    """Map an area code to its state abbreviation. An unknown state code fails the job."""
    error_expr = f"raise_error(concat('No state has the area code ', coalesce({area_code}, 'null')))"
    abbreviations = {code: state for state, code in STATE_CODES.items()}
    return map_code_to_label(
        extract_state_code(area_code), abbreviations, default=error_expr
    )
