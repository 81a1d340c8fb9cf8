"""A small edge-case dataset covering every table. All data is synthetic, and much of it is deliberately corrupt.

Values are sampled from short lists, so rows often collide, tie or differ only in case, whitespace or a null.
"""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.builders import make_response_body, landed, make_response, user

_UUIDS = [f"u{number:02}" for number in range(70)] + [
    "U01",
    "u01 ",
    " u02",
    "é",
    "é",
    "😀",
    "～",
    "\t",
]

# Values that pass the data quality checks and fit the dimension table columns.
_VALID_VALUES = {
    "username": [
        "kim",
        "Kim",
        " kim ",
        "KIM",
        "",
        " ",
        "жук",
        "ЖУК",
        "lee",
        "x" * 150 + "  ",
    ],
    "title": [None, "", "Dr", "dr"],
    "first_name": ["Ann", "ann ", "Anna", "Änn", "\t", "Jo", "😀o"],
    "last_name": ["Lee", "LEE", "Li", "Leee"],
    "gender": [None, "female", "male", "Male"],
    "email": [
        "a@x.example",
        " A@X.example",
        "b@x",
        "c@@x.example",
        "d@x..example",
        "e@x.example\n",
        "5551",
    ],
    "phone": [None, None, None, "", "000-000", "555-1", "(555) 1", "٥٥٥"],
    "cell": [None, None, None, "5551", "555 2"],
    "nationality": [None, "", "XA", "XA", "XB", "xb", "😀" * 10],
    "street_number": [None, -1, 0, 1, 1, 1, 2, 2**31 - 1],
    "street_name": [
        None,
        "",
        "Mill Lane",
        "Mill Lane",
        "mill  lane ",
        "Öd Weg",
        "😀",
        "～",
    ],
    "city": [None, "", "Northby", "northby", "Southby", "Eastby", "Westby", "Åby"],
    "state": [None, "Upland"],
    "country": [None, "Examplia", "Examplia", "Testland"],
    "postcode": ["None", "", "40100", "40100", "40100", " 40100"],
    "latitude": [
        None,
        "0",
        " 48.25 ",
        "-90",
        "90.5",
        "1.0000005",
        "-1.0000005",
        "4.8e1",
        ".5",
        "999.9999994",
    ],
    "longitude": [None, "0", "180", "-180", "+11.", "181"],
    "timezone_offset": [None, "-1:00"],
    "timezone_desc": [None, "Upland Time"],
    "dob_date": [
        "2008-02-29",
        "2008-02-29",
        "2006-01-01",
        "2005-12-31",
        "2010-06-15",
        "1969-12-31",
    ],
    "dob_age": [None, 18, 15, -(2**31)],
    "registered_date": [
        "2021-02-28",
        "2021-03-01",
        "2009-02-28",
        "2008-01-01",
        "2026-12-31",
        "2027-01-01",
    ],
    "registered_age": [None, 5, 0],
}

# Each override makes a record invalid in one way.
_INVALID_OVERRIDES = [
    {"uuid": None},
    {"uuid": "  "},
    {"first_name": " "},
    {"last_name": None},
    {"email": ""},
    {"dob_date": None},
    {"dob_date": "2008-02-29\n"},
    {"dob_date": "٢٠٠٨-٠٢-٢٩"},
    {"registered_date": "2021-2-28"},
    {"registered_date": "2021-02-30"},
    {"dob_date": "0000-01-01"},
    {"username": None},
    {"nationality": "x" * 11},
    {"city": "x" * 40_000},
    {"latitude": "48,25"},
    {"latitude": "NaN"},
    {"longitude": "999.9999995"},
    {"longitude": "1e400"},
]

_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"results": [{"gender": "male"}',
    '{"results": [{}]} trailing',
    '{"results": [{}]},{"seal":0}',
    "{'results': [{}]}",
    '[{"results": [{}]}]',
    "null",
    "7",
    '{"Results": [{}]}',
    '{"results": null}',
    '{"results": {"gender": "male"}}',
    '{"results": []}',
]

_EDGE_CASE_RECORDS = [
    {},
    None,
    7,
    "text",
    [{"gender": "inside an array"}],
    '{"gender": "inside a string"}',
    {"location": None, "name": {}, "login": {"uuid": "bare"}},
    {
        "location": "nowhere",
        "name": ["Ann"],
        "email": 'quote " and \\ and  ',
        "nat": "XA",
    },
    {
        "location": {"postcode": 4010, "street": {"number": "12b"}},
        "dob": {"date": "2021-02-30T10:00:00Z", "age": "7"},
    },
    {
        "location": {"street": {"number": 2**31}},
        "dob": {"date": "", "age": 1.5},
        "registered": {"age": True},
    },
    {
        "registered": {"date": "2021-02-28T23:30:00-09:00"},
        "a": {"b": {"c": {"d": {"e": [1], "f": -2.5e3, "g": None}}}},
    },
    {
        "name.first": "flat",
        "name": {"first": "nested"},
        "Name": {"first": "other case"},
        "": {"": "{}"},
    },
]

_COORDINATES = [
    (None, None),
    ("48.25", None),
    ("48.25", "11.5"),
    ("48.25", "11.5"),
    ("48.250001", "11.5"),
    ("48.258", "11.5"),
    ("48.35", "11.6"),
    ("48.55", "11.6"),
    ("-0.05", "-0.05"),
    ("0.15", "0"),
    ("10", "179.999"),
    ("10", "-180"),
    ("90", "0"),
    ("90", "77"),
    ("90.5", "0"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        **_deliveries(rng),
        **_generate_star_tables(rng),
        **_generate_auxiliary_tables(rng),
        "api_responses": _generate_response_log(rng),
    }


def _generate_valid_users(rng: Random, count: int) -> list[dict]:
    return [
        user(
            uuid, **{name: rng.choice(values) for name, values in _VALID_VALUES.items()}
        )
        for uuid in rng.sample(_UUIDS, count)
    ]


def _generate_users_with_fault(rng: Random, invalid_override: dict) -> list[dict]:
    first, *others = _generate_valid_users(rng, 4)
    return [first | invalid_override, *others]


def _deliveries(rng: Random) -> dict[str, list[dict]]:
    runs = [_generate_valid_users(rng, size) for size in (25, 25, 60, 1, 25)]
    runs += [
        _generate_users_with_fault(rng, override) for override in _INVALID_OVERRIDES
    ]
    runs.append(
        [
            user(None),
            user(None, title=None),
            *[user("u03")] * 80,
            user("u03", phone=None),
            user("U03"),
        ]
    )
    run_dates = rng.sample([date(2026, 6, day) for day in range(1, 31)], len(runs))
    landed_users = landed(dict(zip(run_dates, runs, strict=True)))
    for record in landed_users:
        record["extracted_at"] += timedelta(
            minutes=rng.choice([0, 0, 0, 120, 121, 7 * 24 * 60])
        )
    staging_users = _generate_valid_users(rng, 60)
    overrides_passing_checks = _INVALID_OVERRIDES[
        _INVALID_OVERRIDES.index({"registered_date": "2021-02-30"}) :
    ]
    for staging_user, override in zip(
        staging_users, overrides_passing_checks, strict=False
    ):
        staging_user.update(override)
    return {"landed_users": landed_users, "staging_users": staging_users}


def _generate_response_log(rng: Random) -> list[dict]:
    bodies_by_day = [
        _MALFORMED_BODIES,
        [make_response_body(*_generate_users_with_fault(rng, {"username": None}))],
        [make_response_body(*_generate_valid_users(rng, 30)), "<html>busy</html>"],
        [json.dumps({"results": _EDGE_CASE_RECORDS}, indent=1)],
        [make_response_body(*_generate_users_with_fault(rng, {"latitude": "north"}))],
        [make_response_body(user("twice")), make_response_body(user("twice"))],
        [make_response_body(*_generate_valid_users(rng, 30))],
    ]
    log = []
    for day, bodies in enumerate(bodies_by_day, 1):
        failures = [
            (make_response_body(user("refused")), rng.choice([None, 400, 503]))
            for _ in range(6)
        ]
        for body, status in [
            (body, rng.choice([200, 399])) for body in bodies
        ] + failures:
            response = make_response(
                len(log),
                body,
                date(2026, 7, day),
                http_status=status,
                elapsed_ms=rng.randrange(999),
            )
            response["requested_at"] += timedelta(
                seconds=rng.choice([0, 300, 360, 720, 1081])
            )
            response["url"] = rng.choice(
                [
                    "https://a.example/x",
                    "https://a.example",
                    "https://A.example/",
                    "nohost",
                ]
            )
            log.append(
                response
                | {"request_id": rng.randrange(20), "attempt": rng.randint(1, 4)}
            )
    return log + rng.sample(log, 25)


def _generate_star_tables(rng: Random) -> dict[str, list[dict]]:
    days = [
        date(2005, 12, 31),
        date(2008, 2, 29),
        date(2020, 2, 3),
        *(date(2021, 2, day) for day in (1, 7, 8, 28)),
    ]
    date_rows = [_make_dim_date_row(day) for day in (*days, date(2021, 3, 1))]
    date_rows[-1]["date_key"] = 20210301
    date_keys = [row["date_key"] for row in date_rows] + [
        None,
        5,
        0,
        -86_400,
        1614556800,
        86_400 * 2**40,
    ]
    locations = []
    for key, record in enumerate(_generate_valid_users(rng, 45)):
        latitude, longitude = (
            text and Decimal(text) for text in rng.choice(_COORDINATES)
        )
        postcode = rng.choice([record["postcode"]] * 5 + [None])
        locations.append(
            record
            | {"location_key": 3 * key, "latitude": latitude, "longitude": longitude}
        )
        locations[-1]["postcode"] = postcode
    users = [
        record
        | {
            "user_uuid": record["uuid"],
            "updated_at": datetime(2026, 5, rng.randint(1, 2)),
        }
        for record in _generate_valid_users(rng, 35)
    ]
    for dim_user in users[:25]:
        dim_user["email"] = rng.choice([None, "", f"{dim_user['uuid']}@y.example"])
    facts = [
        {
            "registration_id": 2 * index,
            "user_uuid": uuid,
            "location_key": rng.choice(
                [None, 1, 3, 3, 3, 3 * rng.randrange(45), 3 * rng.randrange(45)]
            ),
            "dob_date_key": rng.choice(date_keys),
            "reg_date_key": rng.choice(date_keys),
            "age_at_registration": rng.choice([None, -2, 0, 12, 13, 16, 18]),
            "current_age": rng.choice([None, 18]),
            "registered_years": rng.choice([None, 5]),
            "created_at": datetime(2026, 5, 1),
        }
        for index, uuid in enumerate(rng.sample(_UUIDS, 45))
    ]
    return {
        "dim_users": users,
        "dim_locations": locations,
        "dim_dates": date_rows,
        "fact_user_registrations": facts,
    }


def _make_dim_date_row(day: date) -> dict:
    return {
        "date_key": (day - date(1970, 1, 1)).days * 86_400,
        "full_date": day,
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "quarter": (day.month + 2) // 3,
        "day_of_week": f" {day:%A}".upper() if day.day == 1 else f"{day:%A}".ljust(9),
        "is_weekend": day.weekday() >= 5,
    }


def _generate_auxiliary_tables(rng: Random) -> dict[str, list[dict]]:
    deletions = [
        {
            "deletion_id": deletion_id,
            "user_uuid": rng.choice([None, "unknown", "u03", *_UUIDS[:12]]),
            "requested_at": datetime.combine(
                date(2026, 6, rng.randint(1, 30)), time(0, 5)
            ),
        }
        for deletion_id in range(25)
    ]
    file_names = [
        "users_raw_1.parquet",
        "users_raw_.parquet",
        "usersXrawX1.parquet",
        "users_raw_1.PARQUET",
        ".hidden",
        "",
    ]
    files = [
        {
            "file_path": directory + file_name,
            "size_bytes": rng.choice([0, 2**40]),
            "modified_at": datetime(2026, 6, 28)
            + timedelta(microseconds=rng.randint(-1, 1)),
        }
        for directory in ("", "/", "a/", "a/b/", "users_raw_x/", "😀\n/")
        for file_name in file_names
    ]
    order_times = [
        None,
        datetime(1997, 12, 31, 23, 59),
        datetime(1998, 1, 1),
        datetime(1998, 3, 1, 12),
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([None, -5, 7, 7, 8]),
            "o_totalprice": rng.choice([None, 9.5]),
            "o_orderdate": rng.choice(order_times),
        }
        for key in range(40)
    ]
    pairs = [
        {
            "pair_id": pair_id,
            "left_uuid": rng.choice(_UUIDS),
            "right_uuid": rng.choice(_UUIDS),
            "same_person": rng.choice([None, True, False]),
        }
        for pair_id in range(-20, 130)
    ]
    return {
        "user_deletions": deletions + deletions[:8],
        "landing_files": files,
        "reviewed_pairs": pairs,
        "quality_rules": [
            {
                "check_name": "has_rows",
                "sql_text": "SELECT COUNT(*) > 0 FROM staging_users",
            }
        ],
        "customer": [{"c_custkey": key} for key in (7, -5, 100)],
        "orders": orders,
    }
