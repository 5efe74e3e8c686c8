"""Road references and positions along link sequences."""

from kerbline.functions.sql import Sql, literal, matches

# The phase code for roads in use, and the road number that identifies test roads.
DRIVABLE_PHASE = "V"
TEST_ROAD_NUMBER = 99999

_POSITION_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_LOCATION_PATTERN = rf"{_POSITION_PATTERN}(?:-{_POSITION_PATTERN})?@\d{{1,18}}"


def is_drivable(road: Sql = "vegsystemreferanse.vegsystem") -> Sql:
    """Check that a road is in use and not a test road. A null number passes; a null phase fails."""
    in_use = f"{road}.fase <=> {literal(DRIVABLE_PHASE)}"
    return f"({in_use} AND NOT ({road}.nummer <=> {TEST_ROAD_NUMBER}))"


def parse_location(short_form: Sql) -> Sql:
    """Split 'from-to@sequence' or 'position@sequence' into numeric strings; null if malformed."""
    return f"IF({matches(short_form, _LOCATION_PATTERN)}, split({short_form}, '[-@]'), NULL)"
