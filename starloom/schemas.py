"""The data model: the flattened user record, the star schema tables and their constraints."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.operators.constraints import Limits

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
DEGREES = DecimalType(9, 6)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each flattened user column to its JSON path in an API user record.
USER_JSON_PATHS = {
    "uuid": "login.uuid",
    "username": "login.username",
    "title": "name.title",
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "email": "email",
    "phone": "phone",
    "cell": "cell",
    "nationality": "nat",
    "street_number": "location.street.number",
    "street_name": "location.street.name",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "timezone_offset": "location.timezone.offset",
    "timezone_desc": "location.timezone.description",
    "dob_date": "dob.date",
    "dob_age": "dob.age",
    "registered_date": "registered.date",
    "registered_age": "registered.age",
}
USER_COLUMNS = list(USER_JSON_PATHS)
INTEGER_COLUMNS = ["street_number", "dob_age", "registered_age"]
DATE_COLUMNS = ["dob_date", "registered_date"]
USER_TYPES = {name: INT if name in INTEGER_COLUMNS else TEXT for name in USER_COLUMNS}

# User dimension columns that are overwritten on upsert. The username is deliberately excluded.
USER_ATTRIBUTES = [
    "title",
    "first_name",
    "last_name",
    "gender",
    "email",
    "phone",
    "cell",
    "nationality",
]

# The natural key of a location. City and country are not part of it.
ADDRESS_COLUMNS = ["street_number", "street_name", "postcode"]

# Placeholder for a missing postcode, so that the address can still be looked up.
MISSING_POSTCODE = "None"

API_RESPONSES_SCHEMA = schema(
    response_id=LONG,
    request_id=LONG,
    attempt=INT,
    run_date=DATE,
    requested_at=TIME,
    url=TEXT,
    http_status=INT,
    elapsed_ms=INT,
    transport_error=TEXT,
    body=TEXT,
)
EXTRACTED_USERS_SCHEMA = schema(
    run_date=DATE, response_id=LONG, position=INT, **USER_TYPES
)
LANDED_USERS_SCHEMA = schema(
    record_id=LONG, run_date=DATE, extracted_at=TIME, **USER_TYPES
)
# All columns that the extract writes to a landing folder. The two schemas above are projections of it.
LANDING_BATCH_SCHEMA = schema(
    record_id=LONG,
    run_date=DATE,
    extracted_at=TIME,
    response_id=LONG,
    position=INT,
    **USER_TYPES
)
STAGING_USERS_SCHEMA = schema(**USER_TYPES)
DIM_USERS_SCHEMA = schema(
    user_uuid=TEXT,
    username=TEXT,
    **dict.fromkeys(USER_ATTRIBUTES, TEXT),
    updated_at=TIME
)
# Hidden lineage columns of the user dimension. They track the source records of the username and the other values,
# so that older data never overwrites newer data. Null sorts before every record. Batch loads set no record ID.
RECORD_REF_SCHEMA = schema(run_date=DATE, record_id=LONG)
USER_LINEAGE_SCHEMA = schema(
    username_from=RECORD_REF_SCHEMA, values_from=RECORD_REF_SCHEMA
)
DIM_LOCATIONS_SCHEMA = schema(
    location_key=LONG,
    street_number=INT,
    street_name=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    postcode=TEXT,
    latitude=DEGREES,
    longitude=DEGREES,
    timezone_offset=TEXT,
    timezone_desc=TEXT,
)
DIM_DATES_SCHEMA = schema(
    date_key=LONG,
    full_date=DATE,
    year=INT,
    month=INT,
    day=INT,
    quarter=INT,
    day_of_week=TEXT,
    is_weekend=BOOLEAN,
)
FACT_USER_REGISTRATIONS_SCHEMA = schema(
    registration_id=LONG,
    user_uuid=TEXT,
    location_key=LONG,
    dob_date_key=LONG,
    reg_date_key=LONG,
    age_at_registration=INT,
    current_age=INT,
    registered_years=INT,
    created_at=TIME,
)
USER_DELETIONS_SCHEMA = schema(deletion_id=LONG, user_uuid=TEXT, requested_at=TIME)
LANDING_FILES_SCHEMA = schema(file_path=TEXT, size_bytes=LONG, modified_at=TIME)
REVIEWED_PAIRS_SCHEMA = schema(
    pair_id=LONG, left_uuid=TEXT, right_uuid=TEXT, same_person=BOOLEAN
)
QUALITY_RULES_SCHEMA = schema(check_name=TEXT, sql_text=TEXT)

# Audit log schemas for warehouse loads.
REJECTED_RECORDS_SCHEMA = schema(run_date=DATE, uuid=TEXT, reasons=TEXT)
INVALID_RECORDS_SCHEMA = schema(run_date=DATE, record_id=LONG, uuid=TEXT, reasons=TEXT)
RECOVERED_RUNS_SCHEMA = schema(run_date=DATE, records=LONG, loaded_at=TIME)
UNPUBLISHED_ROWS_SCHEMA = schema(
    table_name=TEXT, row_key=TEXT, uuid=TEXT, outcome=TEXT, reasons=TEXT, content=TEXT
)
SKIPPED_RUNS_SCHEMA = schema(run_date=DATE, records=LONG, reasons=TEXT)
RUN_LEDGER_SCHEMA = schema(
    run_date=DATE,
    records=LONG,
    outcome=TEXT,
    cause=TEXT,
    user_rows=LONG,
    location_rows=LONG,
    date_rows=LONG,
    fact_rows=LONG,
    finished_at=TIME,
    undeleted_batches=TEXT,
)

LOCATION_COLUMNS = DIM_LOCATIONS_SCHEMA.names[1:]

# Column constraints of the user and location dimensions, using the column names of the flattened user record.
USER_CONSTRAINTS = Limits(
    not_null=("uuid", "username", "first_name", "last_name"),
    widths={
        "uuid": 255,
        "username": 150,
        "title": 50,
        "first_name": 255,
        "last_name": 255,
        "gender": 50,
        "email": 255,
        "phone": 100,
        "cell": 100,
        "nationality": 10,
    },
)
LOCATION_CONSTRAINTS = Limits(
    widths={
        "street_name": 255,
        "city": 255,
        "state": 255,
        "country": 255,
        "postcode": 100,
        "timezone_offset": 50,
        "timezone_desc": 255,
    },
    decimals={"latitude": DEGREES, "longitude": DEGREES},
)
STAR_CONSTRAINTS = USER_CONSTRAINTS | LOCATION_CONSTRAINTS
