"""Generate input tables that cover the edge cases their schemas allow.

All names and corrupted pages are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random

from tests.rows import Row, at, box, make_message, page, record, shape

NAN, INF = math.nan, math.inf

# Cluster centers for generated records: inland, on cell edges, at the date line and at a pole.
_COORDINATES = [
    (51.5, 11.5),
    (51.5, 11.5),
    (5.0, -75.0),
    (-17.0, 180.0),
    (89.995, 40.0),
    (-70.0, 3.0),
]
_EDGE_CASE_LATITUDES = [
    None,
    NAN,
    INF,
    -INF,
    1e9,
    -999_999_999.0,
    0.0,
    -0.0,
    90.0,
    -90.0,
    95.0,
    -0.1,
]
_EDGE_CASE_LONGITUDES = [
    None,
    NAN,
    INF,
    1e12,
    999_999_999.0,
    0.0,
    -0.0,
    180.0,
    -180.0,
    200.0,
    -5.0,
]

# U+FF5E sorts before U+1F426 by code point, and after it in UTF-16.
_EDGE_CASE_STRINGS = [None, "", " ", "UNKNOWN", "ALL", "it's", "～", "\U0001f426"]

_VALUES_BY_COLUMN = {
    "species": [
        *(f"Avis {n}" for n in range(14)),
        *["Avis 0"] * 9,
        " Avis 1",
        *_EDGE_CASE_STRINGS,
    ],
    "genus": ["Avis", "Avis", None],
    "family": ["Avidae", "Altidae", *_EDGE_CASE_STRINGS],
    "taxon_order": ["Aviformes", None],
    "taxon_class": ["Aves", "Aves", "UNKNOWN", None],
    "kingdom": ["Animalia", None],
    "country_code": ["AA", "AA", " aa ", "BB", "bb\t", "ZZ", "unknown", "", None],
    "state_province": ["Nord", "nord", *_EDGE_CASE_STRINGS],
    "event_date": [
        *(
            "2024-05-17",
            "2024-05-18T23:59:59-11:00",
            "2024-05-19T",
            "2024-02-29",
            "2023-02-29",
        ),
        *(
            "2024-05-01/2024-05-20",
            "2024-05-17T10:00/11:00",
            "2024-05",
            "2024",
            "2023/2025",
        ),
        *(
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            " 2024-05-17",
            "2024-05-17\n",
            "2024-5-7",
        ),
        *("2024-05-17 10:00", "2024-01-05", "2024-13", "soon", "", None),
    ],
    "year": [
        *[2024] * 12,
        2025,
        2026,
        2026,
        2022,
        2021,
        1999,
        2000,
        1900,
        1899,
        2027,
        None,
    ],
    "month": [*[5] * 12, 1, 2, 4, 6, 11, 12, 12, 0, 13, None],
    "day": [*[17] * 8, 1, 31, 32, -1, None],
    "recorded_by": [
        *["Ada"] * 8,
        " ADA ",
        "Émile",
        "émile",
        "Ада",
        "Anonymous",
        *_EDGE_CASE_STRINGS,
    ],
    "institution_code": ["MUS", "MUS", "mus", "CLUB", "UNKNOWN", "", None],
    "basis_of_record": [
        "HUMAN_OBSERVATION",
        "OCCURRENCE",
        "human_observation",
        "",
        None,
    ],
    "occurrence_status": ["PRESENT", "PRESENT", "ABSENT", "PRESENT ", None],
}

_JSON_NUMBERS = [
    *(
        12,
        -3,
        12.7,
        -0.5,
        1e3,
        2**31,
        10**20,
        "12",
        " 12 ",
        "+7",
        "12.7",
        "1e2",
        ".5",
        "5.",
    ),
    *(
        "NaN",
        "Infinity",
        "51,2",
        "12d",
        "0x10",
        "1_0",
        "n/a",
        "",
        True,
        [],
        [1],
        {},
        None,
    ),
]

_MALFORMED_BODIES = [
    *(None, "", "<html>busy</html>", "null", "7", '"text"', "[]", '[{"results": []}]'),
    '{"results": [{"occurrenceID": "cut"}',
    '{"results": [{"occurrenceID": "trailing"}]} and more',
    '{"results": [{"occurrenceID": "twice"}]}, {"results": []}',
    "{'results': [{'occurrenceID': 'quotes'}]}",
]
_BODIES_WITHOUT_RECORDS = [
    *("{}", '{"results": null}', '{"results": 3}', '{"results": "[]"}'),
    '{"results": {"occurrenceID": "object"}}',
]


def generate_edge_case_tables() -> dict[str, list]:
    """Generate all input tables deterministically from a fixed seed."""
    rng = random.Random(11)
    return {
        "occurrences": _generate_occurrences(rng),
        "occurrence_feed": _generate_feed(rng),
        "harvest_pages": _generate_pages(rng),
        "source_batches": _generate_inventory(rng),
        "taxa": _generate_taxa(),
        "land_shapes": _shapes(),
        "countries": [
            ("AA", "Aland", 1000.0, 500),
            ("BB", "Beland", 0.0, None),
            ("CC", None, NAN, 0),
            ("DD", "Deland", INF, -4),
            ("EE", "Eland", 20.0, 7),
            ("FF", "Efland", 30.0, 7),
        ],
        "settlements": [
            (1, "Inland", "AA", 51.52, 11.55, 9000),
            (2, "Inland", "AA", 51.52, 11.55, None),
            (3, "West of the line", None, -17.0, -179.99, 0),
            (4, "Pole", None, 90.0, 180.0, 3),
            (5, "Coast", "BB", 7.0, -71.0, -1),
            (6, "Nowhere", None, 95.0, 11.0, 10),
            (7, None, None, NAN, INF, 10),
        ],
    }


def _fields(rng: random.Random) -> Row:
    latitude, longitude = rng.choice(_COORDINATES)
    jitter = rng.choice([0.0, 0.01, 0.01, 0.06, 2.0, 25.0])
    latitude = round(
        latitude + rng.uniform(-jitter, jitter), rng.choice([0, 2, 4, 4, 6])
    )
    longitude = round((longitude + rng.uniform(-jitter, jitter) + 180) % 360 - 180, 4)
    if rng.random() < 0.15:
        latitude = rng.choice(_EDGE_CASE_LATITUDES)
        longitude = rng.choice(_EDGE_CASE_LONGITUDES)
    values = {name: rng.choice(choices) for name, choices in _VALUES_BY_COLUMN.items()}
    return {**values, "latitude": latitude, "longitude": longitude}


def _generate_occurrences(rng: random.Random) -> list[Row]:
    """Generate records with up to four versions per ID, plus a hot key and exact duplicates."""
    timestamps = [
        at(-21_000),
        at(-140),
        at(-98),
        at(-7, microseconds=-1),
        at(-7),
        at(-3),
        at(2),
    ]
    rows = [
        record(occurrence_id, ingested_at=timestamp, **_fields(rng))
        for occurrence_id in ["", " 1", *range(900)]
        for timestamp in rng.sample(timestamps, rng.choice([1, 1, 1, 2, 4]))
    ]
    rows += [
        record("hot", ingested_at=at(-50, hours=n), **_fields(rng)) for n in range(60)
    ]
    rows += [
        record("zero", ingested_at=at(n), latitude=0.0 * n, longitude=NAN)
        for n in (-1, 1)
    ]
    return rows + rng.choices(rows, k=80) + [record("copied")] * 60


def _generate_feed(rng: random.Random) -> list[Row]:
    """Generate tied and out-of-order versions at and around the lateness and gap thresholds."""
    rows = []
    for message_id in rng.sample(range(-50, 5000), 500):
        arrival_day = rng.choice([0, 1, 2, 3, 5, 6, 7, 8, 9, 23, 24, 70])
        delay_days = rng.choice([0, 0, 1, 3, 3, 4, 100, -2])
        rows.append(
            make_message(
                message_id,
                rng.choice(
                    [rng.randrange(820, 1200), rng.randrange(820, 1200), "busy"]
                ),
                taxon_key=rng.choice([None, 1, 3, 4, 10, 11, 20, 21, 22, 30, 404]),
                class_key=rng.choice([212, 212, 7, None]),
                has_geospatial_issue=rng.choice([False, False, True, None]),
                received_at=at(arrival_day),
                last_interpreted=at(
                    arrival_day - delay_days, microseconds=rng.choice([0, 0, -1])
                ),
                **_fields(rng),
            )
        )
    return rows + rng.choices(rows, k=40) + [make_message(9000)] * 60


def _generate_pages(rng: random.Random) -> list[Row]:
    def generate_result() -> object:
        occurrence_id = rng.randrange(850, 1100)
        fields = {
            "occurrenceID": rng.choice(
                [str(occurrence_id)] * 6
                + [occurrence_id, occurrence_id, None, "", True]
            ),
            "species": rng.choice(
                [*_VALUES_BY_COLUMN["species"], 5, 1.5, False, ["a", 1], {"b": None}]
            ),
            "Species": "another field",
            "order": rng.choice(["Aviformes", None]),
            "recordedBy": rng.choice(['A "quoted"\nname\\', "Ада"]),
            "media": rng.choice([[], [{"species": "nested"}], {"year": 1}]),
            **{
                name: rng.choice(_JSON_NUMBERS)
                for name in (
                    "decimalLatitude",
                    "decimalLongitude",
                    "year",
                    "month",
                    "day",
                )
            },
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        return rng.choice(
            [sampled_fields] * 40 + [None, 7, "text", [], [sampled_fields], {}]
        )

    valid_bodies = [
        json.dumps(
            {"results": [generate_result() for _ in range(8)]},
            indent=rng.choice([None, 1]),
        )
        for _ in range(50)
    ]
    responses = [
        (200, body)
        for body in valid_bodies + _MALFORMED_BODIES + _BODIES_WITHOUT_RECORDS
    ]
    responses += [(503, valid_bodies[0]), (None, valid_bodies[1]), (None, None)]
    rng.shuffle(responses)
    pages = [
        page(
            page_id,
            harvest_id=rng.randrange(6),
            page_offset=rng.choice([0, 20, 40, 50, 60, 80, 100, 120, 400, 420, 900]),
            page_limit=rng.choice([20, 20, 20, 300, 0]),
            http_status=status,
            fetched_at=at(minutes=rng.randrange(12), microseconds=rng.randrange(2)),
            body=body,
        )
        for page_id, (status, body) in enumerate(responses)
    ]
    return [
        *pages,
        page(500, [{"occurrenceID": "beyond"}], harvest_id=7, page_offset=100_000),
        page(501, harvest_id=8, page_offset=0, http_status=503),
        page(
            502,
            ['{"occurrenceID": "only text"}', {"occurrenceID": "beside"}],
            harvest_id=9,
        ),
    ]


def _generate_inventory(rng: random.Random) -> list[tuple]:
    """Generate batches microseconds to decades apart, with ties, duplicates and null or over-limit counts."""
    counts = [
        *[400, 9000] * 9,
        60_000,
        95_000,
        100_000,
        100_001,
        2**31 - 1,
        None,
        0,
        -1,
    ]
    offsets = [sign * 7**power for sign in (-1, 1) for power in range(19)]
    rows = [
        (batch_id, at(microseconds=sum(rng.sample(offsets, 2))), rng.choice(counts))
        for batch_id in range(400)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_taxa() -> list[tuple]:
    """Return a taxonomy with a missing parent, cycles, duplicate names and synonym chains."""
    return [
        (1, None, None, "KINGDOM", "Animalia", None),
        (2, 1, None, "CLASS", "Aves", None),
        (3, 2, None, "GENUS", "Avis 9", "CR"),
        (4, 3, None, "SPECIES", "Avis 0", None),
        (5, 3, None, "SPECIES", "Avis 0", "EN"),
        (6, 3, 7, "SPECIES", "Avis 1", "VU"),
        (7, 3, 8, "SPECIES", "Avis 2", None),
        (8, 3, 9, "SPECIES", "Avis 3", None),
        (9, 3, 4, "SPECIES", "Avis 4", "LC"),
        (10, 4, None, "SPECIES", "Avis 4", "NT"),
        (11, 10, 404, "SPECIES", "Avis 5", None),
        (12, 404, 11, "SPECIES", "Avis 6", None),
        (20, 21, 21, "SPECIES", "Avis 7", None),
        (21, 20, 20, "SPECIES", "Avis 8", None),
        (22, 21, 2, "SPECIES", "", "DD"),
        (30, 30, 30, "SPECIES", "Avis 10", None),
    ]


def _shapes() -> list[Row]:
    """Return concave, overlapping, unclosed, self-intersecting and degenerate polygon rings."""
    return [
        shape(1, [(0, 0), (1, 1)]),
        shape(2, [(0, 40), (30, 40), (NAN, 60)]),
        shape(3, [(0, 40), (30, 40), (30, None)]),
        shape(4, []),
        shape(
            5,
            [(3.13, 43.7), (22.41, 44.3), (11.507, 51.493), (21.9, 62.2), (2.7, 60.6)],
        ),
        shape(6, reversed(box(10.21, 48.37, 31.77, 55.11)), "Asia"),
        shape(
            7,
            [(-85.3, -3.2), (-66.1, 13.9), (-65.7, -4.4), (-84.2, 14.3)],
            "South America",
        ),
        shape(8, box(171.23, -25.31, 179.99731, -9.77), "Oceania"),
        shape(9, box(-12.37, -96.13, 14.71, -64.29), "Antarctica"),
    ]
