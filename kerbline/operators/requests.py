"""Apply the read service's request parameters as filters on stored rows.

- `fylke`, `kommune`: comma-separated county or municipality numbers.
- `vegsystemreferanse`: comma-separated roads such as `EV6`; phase and number are optional.
- `tidspunkt`: only rows that were valid on that date.
- `alle_versjoner`, `inkluder` (objects): whether to return history, and which sections.
- `veglenketype`, `detaljniva` (segments): comma-separated link types and levels of detail.
"""

import logging
import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from kerbline.functions.dates import DATE_PATTERN, day_literal, is_active_on, parse_date
from kerbline.functions.lists import lookup_first
from kerbline.functions.sql import (
    Sql,
    alias_columns,
    all_of,
    literal,
    literals,
    matches,
)
from kerbline.operators.frames import first_per_key
from kerbline.operators.ordered import total
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import (
    HIGHEST_VERSION_FIRST,
    VALIDITY_PERIOD,
    scan_versions,
    get_latest_rows_per_version,
)
from kerbline.schemas import OBJECT_SECTIONS

log = logging.getLogger(__name__)

_ROAD_TOKEN_PATTERN = "([A-Z])([A-Z]?)([0-9]*)"
_NUMBER_LIST_PATTERN = "[0-9]++(?:,[0-9]++)*+"
_PARAMETER_PATTERNS = {
    "fylke": _NUMBER_LIST_PATTERN,
    "kommune": _NUMBER_LIST_PATTERN,
    "vegsystemreferanse": f"{_ROAD_TOKEN_PATTERN}(?:,{_ROAD_TOKEN_PATTERN})*+",
    "tidspunkt": DATE_PATTERN,
    "alle_versjoner": "true|false",
}
_SHARED_KEYS = ("fylke", "kommune", "vegsystemreferanse", "tidspunkt")
OBJECT_KEYS = (*_SHARED_KEYS, "alle_versjoner", "inkluder")
SEGMENT_KEYS = (*_SHARED_KEYS, "veglenketype", "detaljniva")
ALL_SECTIONS = "alle"

_AREA_LIST_PATHS = {"fylke": "lokasjon.fylker", "kommune": "lokasjon.kommuner"}
_OBJECT_ROADS_PATH = "lokasjon.vegsystemreferanser.vegsystem"


def parse_request(query_string: str | None) -> dict[str, str]:
    """Parse 'key=value&key=value' into a dict; raise ValueError on a malformed or repeated pair."""
    parameters = {}
    for pair in query_string.split("&") if query_string else ():
        key, separator, value = pair.partition("=")
        if not separator or key in parameters:
            raise ValueError(f"Malformed or repeated parameter {pair!r}")
        parameters[key] = value
    return parameters


def _validate_parameters(
    parameters: dict[str, str | None], allowed_keys: Collection[str]
) -> dict[str, str]:
    provided = {
        key: str(value) for key, value in parameters.items() if value is not None
    }
    for key, value in provided.items():
        if key not in allowed_keys:
            raise ValueError(
                f"Unknown parameter {key!r}; choose from {', '.join(allowed_keys)}"
            )
        if key in _PARAMETER_PATTERNS and not re.fullmatch(
            _PARAMETER_PATTERNS[key], value
        ):
            raise ValueError(f"Malformed value {value!r} for {key}")
    return provided


def parse_road_tokens(tokens: str) -> list[tuple[str, str | None, int | None]]:
    """Parse comma-separated roads into (category, phase, number), with None for omitted parts."""
    _validate_parameters({"vegsystemreferanse": tokens}, _SHARED_KEYS)
    groups = re.findall(_ROAD_TOKEN_PATTERN, tokens)
    return [
        (category, phase or None, int(number) if number else None)
        for category, phase, number in groups
    ]


def matches_road_tokens(road: Sql, tokens: str) -> Sql:
    """Build a predicate that the `vegsystem` struct matches all specified parts of any token."""
    token_conditions = []
    for token in parse_road_tokens(tokens):
        fields = zip(("vegkategori", "fase", "nummer"), token)
        predicates = (
            f"{road}.{name} = {literal(value)}"
            for name, value in fields
            if value is not None
        )
        token_conditions.append(all_of(predicates))
    return f"({' OR '.join(token_conditions)})"


def _case_insensitive_pattern(values: list[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, values))})"


def segment_condition(**parameters: str | None) -> Sql:
    """Build a request's segment filter, in a form that supports Parquet predicate pushdown."""
    validity_period = parse_date("startdato"), parse_date("sluttdato")
    condition_builders = {
        "fylke": lambda numbers: f"fylke IN ({numbers})",
        "kommune": lambda numbers: f"kommune IN ({numbers})",
        "vegsystemreferanse": lambda tokens: matches_road_tokens(
            "vegsystemreferanse.vegsystem", tokens
        ),
        "tidspunkt": lambda day: is_active_on(*validity_period, day_literal(day)),
        "veglenketype": lambda types: matches(
            "type", _case_insensitive_pattern(types.split(","))
        ),
        "detaljniva": lambda levels: f"detaljniva IN ({literals(levels.split(','))})",
    }
    validated = _validate_parameters(parameters, SEGMENT_KEYS)
    return all_of(condition_builders[key](value) for key, value in validated.items())


def object_condition(**parameters: str | None) -> Sql:
    """Build the filter that a request applies to each object version."""
    validated = _validate_parameters(parameters, OBJECT_KEYS)
    conditions = [
        f"arrays_overlap({path}, array({literals(map(int, validated[key].split(',')))}))"
        for key, path in _AREA_LIST_PATHS.items()
        if key in validated
    ]
    if tokens := validated.get("vegsystemreferanse"):
        conditions.append(
            f"exists({_OBJECT_ROADS_PATH}, _road -> {matches_road_tokens('_road', tokens)})"
        )
    if day := validated.get("tidspunkt"):
        conditions.append(is_active_on(*VALIDITY_PERIOD.values(), day_literal(day)))
    return all_of(conditions)


def select_objects(
    objects_df: DataFrame, type_id: int | None = None, /, **parameters: str | None
) -> DataFrame:
    """Return the stored object versions that match a request, optionally limited to one type.

    Only an object's highest version of that type is considered, unless the request asks for all
    versions or specifies a date. Deliveries are ranked on a narrow projection before filtering by
    type, since a delivery may be superseded by one of another type. Full rows are read only where
    the request's filters match.
    """
    type_filter = "true" if type_id is None else f"type_id = {int(type_id)}"
    matched_df = objects_df.filter(type_filter).filter(object_condition(**parameters))
    latest_df = get_latest_rows_per_version(objects_df).filter(type_filter)
    if not requires_history(parameters):
        latest_df = first_per_key(latest_df, ["object_id"], "versjon DESC")
    return select_included_sections(matched_df, parameters).join(
        latest_df, "row_id", "left_semi"
    )


def requires_history(parameters: dict[str, str | None]) -> bool:
    """Return whether a request needs more than each object's highest version."""
    return parameters.get("alle_versjoner") == "true" or bool(
        parameters.get("tidspunkt")
    )


def select_included_sections(
    objects_df: DataFrame, parameters: dict[str, str | None]
) -> DataFrame:
    """Drop sections that were not requested, except `metadata`, which identifies the version."""
    requested_sections = set((parameters.get("inkluder") or ALL_SECTIONS).split(","))
    if unknown_sections := requested_sections - {ALL_SECTIONS, *OBJECT_SECTIONS}:
        log.warning(
            "Unknown sections %s; choose from %s",
            sorted(unknown_sections),
            list(OBJECT_SECTIONS),
        )
    if ALL_SECTIONS in requested_sections:
        return objects_df
    return objects_df.drop(
        *(OBJECT_SECTIONS.keys() - requested_sections - {"metadata"})
    )


def parse_saved_requests(requests_df: DataFrame) -> DataFrame:
    """Validate a table of object requests and parse their parameters into typed columns.

    `problem` holds the validation error, or null for a valid request.
    """
    pairs = "IF(query_string != '', split(query_string, '&'), array())"
    key_values_df = requests_df.selectExpr(
        "*",
        f"transform({pairs}, p -> IF(contains(p, '='), substring_index(p, '=', 1), NULL)) AS keys",
        f"transform({pairs}, p -> substr(p, instr(p, '=') + 1)) AS texts",
    )
    raw_parameters_df = key_values_df.selectExpr(
        "*",
        *(
            f"{lookup_first('keys', literal(key), 'texts')} AS {key}"
            for key in OBJECT_KEYS
        ),
    )
    validation_errors = {
        "exists(keys, key -> key IS NULL)": "pair without a value",
        f"exists(keys, key -> key NOT IN ({literals(OBJECT_KEYS)}))": "unknown key",
        "size(array_distinct(keys)) < size(keys)": "repeated key",
        **{
            f"NOT {matches(key, pattern)}": f"malformed {key}"
            for key, pattern in _PARAMETER_PATTERNS.items()
        },
        f"tidspunkt IS NOT NULL AND {parse_date('tidspunkt')} IS NULL": "no such day",
    }
    category, phase, number = (
        f"nullif(regexp_extract(token, '{_ROAD_TOKEN_PATTERN}', {group}), '')"
        for group in (1, 2, 3)
    )
    typed_columns = {
        "problem": "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{message}'"
            for condition, message in validation_errors.items()
        )
        + " END",
        **{
            key: f"try_cast(split({key}, ',') AS ARRAY<BIGINT>)"
            for key in _AREA_LIST_PATHS
        },
        "roads": "transform(split(vegsystemreferanse, ','), token ->"
        f" named_struct('category', {category}, 'phase', {phase}, 'digits', {number}))",
        "day": parse_date("tidspunkt"),
        "history": "alle_versjoner <=> 'true' OR tidspunkt IS NOT NULL",
        "sections": f"split(IF(inkluder != '', inkluder, '{ALL_SECTIONS}'), ',')",
    }
    return raw_parameters_df.selectExpr(
        *requests_df.columns, *alias_columns(typed_columns)
    )


def match_saved_requests(
    objects_df: DataFrame, parsed_requests_df: DataFrame
) -> DataFrame:
    """Return extract_id, sections, row_id and object_id for versions matching each valid request.

    All requests are evaluated in one batch, reading only the fields they can filter on.
    """
    versions_df = scan_versions(
        objects_df,
        {**VALIDITY_PERIOD, **_AREA_LIST_PATHS, "roads": _OBJECT_ROADS_PATH},
        order=HIGHEST_VERSION_FIRST,
        per=["type_id"],
        recency=total(),
    )
    token_condition = all_of(
        [
            "road.vegkategori = token.category",
            "token.phase IS NULL OR road.fase = token.phase",
            "token.digits IS NULL OR road.nummer = try_cast(token.digits AS BIGINT)",
        ]
    )
    conditions = [
        "asked.history OR recency = 1",
        *(
            f"asked.{key} IS NULL OR arrays_overlap(asked.{key}, {key})"
            for key in _AREA_LIST_PATHS
        ),
        f"asked.day IS NULL OR {is_active_on('start_day', 'end_day', 'asked.day')}",
        f"asked.roads IS NULL OR exists(roads, road -> exists(asked.roads, token -> {token_condition}))",
    ]
    valid_requests_df = parsed_requests_df.filter("problem IS NULL").selectExpr(
        "type_id", "struct(*) AS asked"
    )
    matched_df = skew_safe_join(versions_df, valid_requests_df, ["type_id"]).filter(
        all_of(conditions)
    )
    return matched_df.select(
        "asked.extract_id", "asked.sections", "row_id", "object_id"
    )


def join_sections(
    matched_df: DataFrame, objects_df: DataFrame, parsed_requests_df: DataFrame
) -> DataFrame:
    """Return each match's extract_id, id, versjon, type_id and sections (null unless requested)."""
    requested_types_df = parsed_requests_df.filter("problem IS NULL").select("type_id")
    candidates_df = skew_safe_join(
        objects_df, requested_types_df, ["type_id"], "left_semi"
    )
    section_columns = {
        name: f"IF(arrays_overlap(sections, array('{name}', '{ALL_SECTIONS}')), {name}, NULL)"
        for name in OBJECT_SECTIONS
    }
    return candidates_df.join(matched_df, "row_id").selectExpr(
        "extract_id",
        "id",
        "metadata.versjon",
        "type_id",
        *alias_columns(section_columns),
    )
