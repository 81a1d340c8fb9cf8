"""DuckDB expressions for the data model, shared by the reference queries used to verify the jobs.

These are deliberately independent of the Spark code and its constants, so a bug in either causes a mismatch.
"""


def is_blank(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"coalesce(trim({expr}, ' ') = '', true)"


def normalize_text(expr: str) -> str:
    """Return SQL that lowercases a string and trims leading and trailing spaces."""
    return f"lower(trim({expr}, ' '))"


def matches_date_format(expr: str) -> str:
    """Return SQL that checks whether a string matches the YYYY-MM-DD format."""
    return f"coalesce(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)"


def try_parse_date(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string as a date, or null if it is invalid."""
    return f"(CASE WHEN {matches_date_format(expr)} AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END)"


def years_between(start: str, end: str) -> str:
    """Return SQL for the full years between two dates; negative if ``end`` precedes ``start``."""
    earlier = f"least({start}, {end})"
    later = f"greatest({start}, {end})"
    before_anniversary = (
        f"((month({later}), day({later})) < (month({earlier}), day({earlier})))::INT"
    )
    return f"(sign({end} - {start}) * (year({later}) - year({earlier}) - {before_anniversary}))::INT"


def number(expr: str) -> str:
    """Return SQL that parses a string as a double, or null if it is not numeric."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END)"


def great_circle_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance between two points, in metres."""
    return (
        f"(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


def _max_length_rules(columns: str, max_length: int) -> list[tuple[str, str, str]]:
    return [
        (name, "too_long", f"length(rtrim({name}, ' ')) > {max_length}")
        for name in columns.split()
    ]


# Each constraint is a (column, rule name, violation condition) tuple.
USER_RULES = [
    *(
        (name, "not_null", f"{name} IS NULL")
        for name in ("uuid", "username", "first_name", "last_name")
    ),
    *_max_length_rules("nationality", 10),
    *_max_length_rules("title gender", 50),
    *_max_length_rules("phone cell", 100),
    *_max_length_rules("username", 150),
    *_max_length_rules("uuid first_name last_name email", 255),
]
LOCATION_RULES = [
    *_max_length_rules("timezone_offset", 50),
    *_max_length_rules("postcode", 100),
    *_max_length_rules("street_name city state country timezone_desc", 255),
    *(
        (name, "not_numeric", f"{name} IS NOT NULL AND {number(name)} IS NULL")
        for name in ("latitude", "longitude")
    ),
    *(
        (name, "out_of_range", f"abs({number(name)}) >= 999.9999995")
        for name in ("latitude", "longitude")
    ),
]
IS_VALID_USER = (
    f"(({' OR '.join(violation for _, _, violation in USER_RULES)}) IS NOT TRUE)"
)
IS_VALID_LOCATION = (
    f"(({' OR '.join(violation for _, _, violation in LOCATION_RULES)}) IS NOT TRUE)"
)

ADDRESS_COLUMNS = "street_number, street_name, postcode"
HAS_ADDRESS = (
    "(street_number IS NOT NULL AND street_name IS NOT NULL AND postcode IS NOT NULL)"
)
ATTRIBUTE_COLUMNS = (
    "title, first_name, last_name, gender, email, phone, cell, nationality"
)
MISSING_REQUIRED_FIELDS = (
    f"({is_blank('first_name')} OR {is_blank('last_name')} OR {is_blank('email')})"
)
HAS_MALFORMED_DATE = f"(NOT ({matches_date_format('dob_date')} AND {matches_date_format('registered_date')}))"
BIRTH_DATE = try_parse_date("dob_date")
REGISTRATION_DATE = try_parse_date("registered_date")
