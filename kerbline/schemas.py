"""Schema definitions for the registry's records and the tables that store them.

Each schema maps field names to Spark types, so a job can select only the fields it needs to
parse. Field names match those used by the registry.
"""

Fields = dict[str, str]


def table_ddl(fields: Fields) -> str:
    """Return the DDL schema string for a table with the given columns."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def struct_type(fields: Fields) -> str:
    """Return the DDL type string for a struct with the given fields."""
    return f"struct< {table_ddl(fields)} >"


def _struct(**fields: str) -> str:
    return struct_type(fields)


def _struct_array(**fields: str) -> str:
    return f"array<{struct_type(fields)}>"


# Geometry quality metadata: measurement method, capture method, accuracy and visibility,
# followed by the height equivalents of the first three.
QUALITY_FIELDS = (
    "målemetode",
    "datafangstmetode",
    "nøyaktighet",
    "synbarhet",
    "målemetodeHøyde",
    "datafangstmetodeHøyde",
    "nøyaktighetHøyde",
)

_OBJECT_TYPE = _struct(id="bigint", navn="string")
_ROAD = _struct(vegkategori="string", fase="string", nummer="bigint")
_RELATIONS = _struct_array(type=_OBJECT_TYPE, vegobjekter="array<bigint>")
_ALLOWED_RELATIONS = _struct_array(innhold=_struct(type=_OBJECT_TYPE))

OBJECT_SECTIONS: Fields = {
    "metadata": _struct(
        type=_OBJECT_TYPE,
        versjon="bigint",
        startdato="string",
        sluttdato="string",
        sist_modifisert="string",
    ),
    "egenskaper": _struct_array(
        id="bigint",
        navn="string",
        verdi="string",
        kvalitet=struct_type(dict.fromkeys(QUALITY_FIELDS, "string")),
        datafangstdato="string",
        høydereferanse="string",
    ),
    "relasjoner": _struct(foreldre=_RELATIONS, barn=_RELATIONS),
    "lokasjon": _struct(
        kommuner="array<bigint>",
        fylker="array<bigint>",
        lengde="double",
        geometri=_struct(wkt="string"),
        kontraktsområder=_struct_array(navn="string"),
        vegforvaltere=_struct_array(vegforvalter="string"),
        adresser=_struct_array(navn="string", adressekode="bigint"),
        riksvegruter=_struct_array(riksvegrute="string"),
        stedfestinger=_struct_array(type="string", kortform="string"),
        vegsystemreferanser=_struct_array(
            vegsystem=_ROAD,
            strekning="string",
            kryssystem="string",
            sideanlegg="string",
            metrertLokasjon=_struct(retning="string", sideposisjon="string"),
            kortform="string",
        ),
    ),
    "geometri": _struct(
        wkt="string",
        lengde="double",
        areal="double",
        srid="bigint",
        egengeometri="boolean",
    ),
}

OBJECT: Fields = {"id": "bigint", **OBJECT_SECTIONS}

SEGMENT: Fields = {
    "segment_id": "bigint",
    "veglenkesekvensid": "bigint",
    "startposisjon": "double",
    "sluttposisjon": "double",
    "startnode": "bigint",
    "sluttnode": "bigint",
    "type": "string",
    "detaljniva": "string",
    "fylke": "bigint",
    "kommune": "bigint",
    "startdato": "string",
    "sluttdato": "string",
    "lengde": "double",
    "geometri": _struct(wkt="string", srid="bigint"),
    "vegsystemreferanse": _struct(vegsystem=_ROAD, kortform="string"),
}

PAGE_METADATA = _struct(returnert="bigint", neste=_struct(href="string"))

CATALOGUE_ENTRY: Fields = {
    "navn": "string",
    "egenskapstyper": _struct_array(
        id="bigint",
        navn="string",
        datatype="string",
        obligatorisk="boolean",
        tillatte_verdier="array<string>",
    ),
    "relasjonstyper": _struct(foreldre=_ALLOWED_RELATIONS, barn=_ALLOWED_RELATIONS),
}

_RESPONSE_FIELDS: Fields = {
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
}

TABLES: dict[str, Fields] = {
    "road_objects": {
        "row_id": "bigint",
        "fetched_at": "timestamp",
        "type_id": "bigint",
        **OBJECT,
    },
    "road_segments": SEGMENT,
    "object_pages": {
        "page_id": "bigint",
        "download_id": "bigint",
        "type_id": "bigint",
        "request_url": "string",
        **_RESPONSE_FIELDS,
    },
    "segment_pages": {
        "page_id": "bigint",
        "download_id": "bigint",
        "request_url": "string",
        **_RESPONSE_FIELDS,
    },
    "survey_lines": {"geom_id": "bigint", "wkt": "string"},
    "change_sets": {
        "changeset_id": "bigint",
        "operation": "string",
        "type_id": "bigint",
        "created_at": "timestamp",
    },
    "change_entries": {
        "entry_id": "bigint",
        "changeset_id": "bigint",
        "object_id": "bigint",
        "versjon": "bigint",
        "kaskade": "boolean",
        "lukkedato": "string",
        "stedfesting": "string",
        "egenskaper": "string",
        "added_at": "timestamp",
    },
    "submissions": {
        "request_id": "string",
        "submitted_at": "timestamp",
        "environment": "string",
        "client": "string",
        "dryrun": "boolean",
        "document": "string",
    },
    "submit_responses": {
        "response_id": "bigint",
        "request_id": "string",
        "stage": "string",
        "status": "int",
        "body": "string",
        "received_at": "timestamp",
    },
    "catalogue_types": {"type_id": "bigint", **CATALOGUE_ENTRY},
    "catalogue_versions": {"lookup_id": "bigint", **_RESPONSE_FIELDS},
    "extract_requests": {
        "extract_id": "bigint",
        "type_id": "bigint",
        "query_string": "string",
    },
}
