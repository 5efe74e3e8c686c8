"""Generate a small synthetic registry with a high rate of edge cases and dirty data.

The data includes nulls at every nesting level, deliberately truncated or malformed strings,
dangling and cyclic references, and tied values. Each table is skewed, with one hot key accounting
for about a third of the rows.
"""

import json
import random

from kerbline.operations import OPERATIONS
from kerbline.schemas import QUALITY_FIELDS
from tests.builders import timestamp_at

LARGE_INT = 10**10
TYPES = (487, 487, 601, 50, 50, 210, 210, 220, 220, 603, 999)
VALID_DATES = (
    "1999-01-01",
    "2000-01-01",
    "2000-01-02",
    "2010-06-30",
    "2015-01-01",
    "2025-01-01",
)
INVALID_DATES = (
    "",
    "2015-02-30",
    "2015-1-1",
    "2015-01-01\n",
    " 2015-01-01",
    "0000-01-01",
    None,
)
TEXTS = (
    "",
    " ",
    "a;b",
    'say "x"',
    "back\\slash",
    "two\r\nlines",
    " å ",
    "å",
    "${x}",
    None,
)
VALUES = (
    *TEXTS,
    "Betong",
    "Tre",
    "Tre ",
    "1",
    "-2",
    "3.50",
    "1.",
    "1\n",
    "true",
    "2020-02-29",
)
# Polygon rings overlapping the generated objects, some of which fall exactly on a vertex or edge.
OUTLINES = ["0 0, 4 0, 4 4, 2 1.5, 0 4, 0 0.5", "1 1, 900 -50, 3 3, -70 800, 1 1"]
INVALID_GEOMETRIES = (
    None,
    "",
    "LINESTRING EMPTY",
    "LINESTRING (1 1)",
    "LINESTRING (0 0, 1 1 1)",
    "LINESTRING (0 0,, 1 1)",
    "LINESTRING (0 0, 1 1",
    "LINESTRING (0 0, 1 1) x",
    "LINESTRING (0 0, 1e999 1)",
    "LINESTRING (0 0, 1-1 1)",
    "LINESTRING (0 0, NaN 1)",
    "LINESTRING M (0 0 0, 1 1 1)",
    "POINT (1 1, 2 2)",
    "POLYGON ((0 0, 1 0, 1 1, 0 0))",
)
REQUESTS = (
    None,
    "",
    "&",
    "kommune",
    "fylke=",
    "fylke=050,34",
    "fylke=99999999999999999999",
    "fylke=50&fylke=50",
    "fylke=50\n",
    "Fylke=50",
    "alle_versjoner=true",
    "alle_versjoner=TRUE",
    "alle_versjoner=false&tidspunkt=2015-01-01",
    "tidspunkt=2015-02-30",
    "inkluder=",
    "inkluder=a=b",
    "inkluder=lokasjon&kommune=5071,5072",
    "vegsystemreferanse=EV6,F",
    "vegsystemreferanse=R3&alle_versjoner=true",
    "vegsystemreferanse=E99999999999999999999",
    "vegsystemreferanse=ev6",
)


class _RegistryGenerator(random.Random):
    """Random generator for registry records and field values."""

    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def some(self, factory, max_size=3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def record(self, **fields):
        return {name: self.maybe(value) for name, value in fields.items()}

    def key(self, cardinality):
        return LARGE_INT + (0 if self.random() < 1 / 3 else self.randrange(cardinality))

    def day(self, null_rate=0.0):
        return self.maybe(
            self.choice(VALID_DATES if self.random() < 0.8 else INVALID_DATES),
            null_rate,
        )

    def position(self):
        return self.randint(0, 20) / 20

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def json_text(self, value):
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.3, indent=self.choice([None, 1])
        )
        malformed = (
            None,
            "",
            text[:-1],
            text + "}",
            text + " x",
            f"{text},{text}",
            "<html>",
            "7",
        )
        return text if self.random() < 0.85 else self.choice(malformed)

    def shape(self, max_offset=4, geom_types=("POINT", "LINESTRING")):
        if self.random() < 0.12:
            return self.choice(INVALID_GEOMETRIES)
        geom_type = self.choice(geom_types)
        has_z = self.random() < 0.5
        x = self.randint(0, max_offset)
        y = self.randint(0, max_offset)
        step = self.choice([0.5, 1, 8])
        vertices = [
            (
                x + step * self.randint(0, 3),
                y + step * self.randint(0, 3),
                self.randint(0, 1),
            )
            for _ in range(
                1 if geom_type == "POINT" else self.choice([2, 3, 3, 4, 4, 5, 7, 110])
            )
        ]
        if geom_type != "POINT" and self.random() < 0.3:
            vertices.append(vertices[0])
        coordinates = ", ".join(
            " ".join(map(str, vertex[: 2 + has_z])) for vertex in vertices
        )
        wkt = self.choice(["{} ({})", "{} Z ({})", " {}Z( {} )\n"]).format(
            geom_type, coordinates
        )
        return wkt.lower() if self.random() < 0.2 else wkt

    def road(self):
        return self.record(
            vegkategori=self.choice("ERFFKPe"),
            fase=self.choice("VVVVVVAv"),
            nummer=self.choice([6, 6, 60, 3, 65, 99999]),
        )

    def attribute(self, type_id):
        first_id = type_id * 100 + 1
        accuracies = ["1", "07", "25", "x", "", None]
        return self.record(
            id=self.choice([*range(first_id, first_id + 6), first_id, 10**5]),
            navn=self.choice(["Merknad", "merknad"]),
            verdi=self.choice(VALUES),
            kvalitet={field: self.choice(accuracies) for field in QUALITY_FIELDS},
            datafangstdato=self.day(),
            høydereferanse=self.choice(TEXTS),
        )

    def relation(self):
        related_type = {"id": self.choice([601, 300, 603])}
        return self.record(
            type=related_type, vegobjekter=self.some(lambda: self.key(260), 2)
        )

    def place(self):
        sequence_id = self.key(9)
        a = self.position()
        b = self.position()
        valid_ranges = (
            f"{min(a, b)}-{max(a, b)}@{sequence_id}",
            f"{a}-{a + 0.05:.2f}@{sequence_id}",
        )
        edge_cases = (
            f"{a}@{sequence_id}",
            f"{a}-{b}@{sequence_id}",
            f"{a}@",
            f"{a}@{sequence_id}{LARGE_INT}",
            "1@1\n",
        )
        return self.record(
            type=self.choice(TEXTS), kortform=self.choice(valid_ranges * 3 + edge_cases)
        )

    def road_reference(self):
        metered_location = self.record(
            retning=self.choice(["MED", "MOT"]), sideposisjon=self.choice("HV")
        )
        parts = {
            name: self.maybe("", 0.6)
            for name in ("strekning", "kryssystem", "sideanlegg")
        }
        short_form = self.choice(TEXTS)
        return self.record(
            vegsystem=self.road(),
            metrertLokasjon=metered_location,
            kortform=short_form,
            **parts,
        )

    def location(self):
        def make_text_records(field):
            return self.some(lambda: {field: self.choice(TEXTS)})

        return self.record(
            kommuner=self.some(lambda: self.choice([5071, 5072, 3471])),
            fylker=self.some(lambda: self.choice([50, 34, 11])),
            lengde=self.randint(0, 99) / 4,
            geometri={"wkt": self.shape()},
            kontraktsområder=make_text_records("navn"),
            vegforvaltere=make_text_records("vegforvalter"),
            adresser=self.some(lambda: self.record(navn="Vegen", adressekode=7)),
            riksvegruter=make_text_records("riksvegrute"),
            stedfestinger=self.some(self.place, 5),
            vegsystemreferanser=self.some(self.road_reference),
        )

    def road_object(self, object_id, type_id):
        metadata = self.record(
            type={"id": type_id, "navn": self.choice(TEXTS)},
            versjon=self.randint(1, 60 if object_id == LARGE_INT else 4),
            startdato=self.day(),
            sluttdato=self.day(0.6),
            sist_modifisert=self.day(),
        )
        geometry = self.record(
            wkt=self.shape(150 if type_id == 50 else 2),
            lengde=self.randint(0, 9) / 2,
            areal=1.5,
            srid=5973,
            egengeometri=self.random() < 0.5,
        )
        return self.record(
            metadata=metadata,
            egenskaper=self.some(lambda: self.attribute(type_id), 7),
            relasjoner={
                kind: self.some(self.relation, 2) for kind in ("foreldre", "barn")
            },
            lokasjon=self.location(),
            geometri=geometry,
        )

    def segment(self, segment_id):
        start = self.position()
        fields = self.record(
            startposisjon=start,
            sluttposisjon=min(1.0, start + self.randint(-1, 8) / 20),
            startnode=self.key(150),
            sluttnode=LARGE_INT + self.randrange(150),
            type=self.choice(["HOVED", "Detaljert", "hoved ", "KONNEKTERING"]),
            detaljniva=self.choice(["VT", "VTKB", "vt"]),
            fylke=self.choice([50, 34]),
            kommune=self.choice([5071, 3471]),
            startdato=self.day(),
            sluttdato=self.day(0.8),
            lengde=self.randint(-1, 30) / 4,
            geometri={"wkt": self.shape(500, ["LINESTRING"]), "srid": 5973},
            vegsystemreferanse={
                "vegsystem": self.road(),
                "kortform": self.choice(TEXTS),
            },
        )
        return {"segment_id": segment_id, "veglenkesekvensid": self.key(7), **fields}

    def responses(self, make_element):
        rows, page_counts = [], {}
        for page_id in range(130):
            download_id, type_id = self.key(14), self.choice([487, 487, 601])
            page_counts[download_id] = page_num = page_counts.get(download_id, 0) + (
                self.random() < 0.85
            )
            bad_url = self.choice(
                [None, "", f"u{page_num}", f"u{page_num + 2}", f"u{self.randint(0, 6)}"]
            )
            next_url = f"u{page_num + 1}" if self.random() < 0.7 else bad_url
            elements = [
                self.maybe(make_element(type_id)) for _ in range(self.randint(1, 3))
            ]
            reported_count = (
                len(elements) if self.random() < 0.85 else self.choice([None, 0, -1, 9])
            )
            metadata = {"returnert": reported_count, "neste": {"href": next_url}}
            rows.append(
                {
                    "page_id": LARGE_INT + page_id,
                    "download_id": download_id,
                    "type_id": type_id,
                    "request_url": f"u{page_num}",
                    "fetched_at": timestamp_at(30 * self.randrange(8)),
                    "status": 200 if self.random() < 0.95 else 503,
                    "body": self.json_text(
                        {"objekter": self.maybe(elements), "metadata": metadata}
                    ),
                }
            )
        return self.with_copies(rows)

    def delivered_object(self, type_id):
        object_id = self.key(60)
        extras = (
            {},
            {"a.b": 1, "a": {"b": None, "c": {}}},
            {"": {"q": "{}"}},
            _nested_dict(11),
        )
        fields = self.road_object(object_id, type_id)
        return {"id": self.maybe(object_id), **fields, **self.choice(extras)}

    def document(self):
        def make_edit():
            flags = {
                op.cascade_key: self.choice(["JA", "NEI", "ja"])
                for op in OPERATIONS[:3]
            }
            target = {
                "typeId": 50,
                "objektId": self.key(20),
                "versjon": self.randint(1, 3),
            }
            return self.record(lukkedato=self.day(), **flags, **target)

        operation_keys = self.sample(
            [operation.key for operation in OPERATIONS] + ["Lukk"], 2
        )
        edits_by_operation = {
            key: {"vegobjekter": self.some(make_edit, 5)} for key in operation_keys
        }
        return self.json_text(
            self.record(datakatalogversjon="2.42", **edits_by_operation)
        )

    def answer(self, response_id):
        def make_link():
            return self.record(
                rel=self.choice(["start", "Start"]), src=self.choice(["", "a", "b"])
            )

        validation_result = self.record(
            fremdrift=self.choice(["UTFØRT", "utført"]), avvistårsak=self.day()
        )
        stage, status, body = self.choice(
            [
                ("validate", 200, validation_result),
                ("register", 201, self.some(make_link)),
                ("start", 202, {}),
            ]
        )
        return {
            "response_id": response_id,
            "request_id": f"r{self.key(45)}",
            "stage": stage if self.random() < 0.97 else stage.upper(),
            "status": status if self.random() < 0.9 else 500,
            "body": self.json_text(body),
            "received_at": timestamp_at(30 * self.randrange(12)),
        }


def _nested_dict(depth: int) -> dict:
    return {"deep": _nested_dict(depth - 1) if depth else 1, "leaf": None}


def _catalogue_entry(type_id: int) -> dict:
    attribute_specs = (
        ('Slag; "grovt"', "Tekstenum", True, ["Betong", "Tre", None]),
        ("Høyde `m`", "Flyttall", None, []),
        ("Ant. ${deler}", "Heltall", True, None),
        ("Notat om geometri", "Dato" if type_id == 487 else "Boolsk", False, None),
        ("Geometri, flate", "Geometri", False, None),
    )
    fields = ("navn", "datatype", "obligatorisk", "tillatte_verdier")
    attributes = [
        {"id": type_id * 100 + index, **dict(zip(fields, spec, strict=True))}
        for index, spec in enumerate(attribute_specs, 1)
    ]
    related_types = [
        {"innhold": {"type": {"id": n, "navn": f"Type, {n}"}}}
        for n in (601, 603, 10**5)
    ]
    return {
        "type_id": type_id,
        "navn": f"Type {type_id}",
        "egenskapstyper": [{"id": 10**5, "navn": "Geometri, skjult"}, *attributes],
        "relasjonstyper": {"foreldre": related_types, "barn": related_types[1:]},
    }


def _misspelt_deliveries() -> list[dict]:
    """Return active objects with malformed enum, height and date values, only some repairable."""
    malformed_values = (
        (" BETONG", "-3,50 ", "29.02.2020"),
        ("\ttre", "3,", "29.02.2021"),
    )
    return [
        {
            "row_id": LARGE_INT + index,
            "fetched_at": timestamp_at(0),
            "type_id": 487,
            "id": LARGE_INT + index,
            "metadata": {"versjon": 1},
            "egenskaper": [
                {"id": 48700 + n, "verdi": value} for n, value in zip((1, 2, 4), values)
            ],
        }
        for index, values in enumerate(malformed_values, 600)
    ]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every registry table, keyed by table name."""
    rng = _RegistryGenerator(seed)

    def make_delivery(row_id):
        object_id = rng.key(240)
        type_id = (
            TYPES[object_id % len(TYPES)] if rng.random() < 0.9 else rng.choice(TYPES)
        )
        ingestion_fields = {
            "row_id": LARGE_INT + row_id,
            "fetched_at": timestamp_at(20_000 * rng.randrange(4)),
        }
        fields = rng.road_object(object_id, type_id)
        return {**ingestion_fields, "type_id": type_id, "id": object_id, **fields}

    segments = [rng.segment(LARGE_INT + n) for n in range(160)]

    def make_page_segment(_):
        existing_segment = rng.choice(segments[:60])
        return rng.choice([existing_segment, rng.segment(rng.maybe(rng.key(200)))])

    operations = [op.name for op in (*OPERATIONS, *OPERATIONS[:2], *OPERATIONS[:5])] + [
        "lukk"
    ]
    return {
        "road_objects": [make_delivery(row_id) for row_id in range(600)]
        + _misspelt_deliveries(),
        "road_segments": rng.with_copies(segments),
        "object_pages": rng.responses(rng.delivered_object),
        "segment_pages": rng.responses(make_page_segment),
        "survey_lines": rng.with_copies(
            [
                {"geom_id": LARGE_INT + n, "wkt": rng.shape(600, ["LINESTRING"])}
                for n in range(200)
            ]
        )
        + [
            {"geom_id": -n, "wkt": f"LINESTRING ({ring})"}
            for n, ring in enumerate(OUTLINES)
        ],
        "change_sets": [
            {
                "changeset_id": LARGE_INT + n,
                "operation": rng.choice(operations) if n else "Fjern",
                "type_id": rng.choice([487, 50]),
                "created_at": timestamp_at(rng.randrange(12)),
            }
            for n in range(70)
        ],
        "change_entries": [
            {
                "entry_id": 7 * entry_id,
                "changeset_id": rng.key(80),
                "object_id": rng.key(260),
                "versjon": rng.randint(1, 4),
                "kaskade": rng.choice([True, False, None]),
                "lukkedato": rng.choice([rng.day(), rng.day(), '["å"]']),
                "stedfesting": rng.maybe(rng.json_text({"punkt": [0.5]}), 0.5),
                "egenskaper": rng.maybe(rng.json_text([{"verdi": ["å\n"]}]), 0.5),
                "added_at": timestamp_at(rng.randrange(5)),
            }
            for entry_id in rng.sample(range(300), 300)
        ],
        "submissions": [
            {
                "request_id": f"r{LARGE_INT + n}",
                "submitted_at": timestamp_at(
                    1440 * 31 * rng.randrange(3) - rng.randrange(2)
                ),
                "environment": rng.choice(
                    ["prod", "prod", "test", "stm", "Test", None]
                ),
                "client": rng.choice(["a-1", "b-2", None]),
                "dryrun": rng.random() < 0.2,
                "document": rng.document(),
            }
            for n in range(40)
        ],
        "submit_responses": rng.with_copies(
            [rng.answer(response_id) for response_id in range(400)]
        ),
        "catalogue_types": [
            *map(_catalogue_entry, (487, 601, 50, 210, 300)),
            {"type_id": 220, "navn": "Uten lister"},
        ],
        "catalogue_versions": [
            {
                "lookup_id": lookup_id,
                "fetched_at": timestamp_at(rng.randint(2, 10)),
                "status": rng.choice([200, 200, 200, 503]),
                "body": rng.json_text(rng.record(versjon=f"2.{lookup_id}'")),
            }
            for lookup_id in range(20)
        ],
        "extract_requests": [
            {
                "extract_id": extract_id,
                "type_id": rng.choice([487, 50]),
                "query_string": query_string,
            }
            for extract_id, query_string in enumerate(REQUESTS * 2)
        ],
    }
