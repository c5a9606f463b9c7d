"""Schemas of the input tables. The first column of each table is its id column."""

from pyspark.sql.types import (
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

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()
DAY = DateType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "store_customer": _build_schema(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        company=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        fax=TEXT,
    ),
    "invoice": _build_schema(
        invoice_id=ID,
        customer_id=ID,
        invoice_date=TIME,
        billing_city=TEXT,
        billing_state=TEXT,
        billing_country=TEXT,
        total=MONEY,
        posted_date=DAY,
    ),
    "invoice_line": _build_schema(
        invoice_id=ID,
        track_id=ID,
        quantity=IntegerType(),
        employee_id=ID,
        discount=DecimalType(4, 2),
    ),
    "track": _build_schema(
        track_id=ID,
        name=TEXT,
        album_id=ID,
        genre_id=ID,
        unit_price=MONEY,
        composer=TEXT,
    ),
    "album": _build_schema(album_id=ID, title=TEXT, artist_id=ID),
    "artist": _build_schema(artist_id=ID, name=TEXT),
    "genre": _build_schema(genre_id=ID, name=TEXT),
    "employee": _build_schema(employee_id=ID, name=TEXT, reports_to=ID),
    "album_release": _build_schema(album_id=ID, year_text=TEXT, reported_at=TIME),
    "campaign": _build_schema(
        campaign_id=ID,
        name=TEXT,
        channel=TEXT,
        country=TEXT,
        start_date=DAY,
        end_date=DAY,
    ),
    "campaign_event": _build_schema(
        event_id=ID,
        ts=TIME,
        customer_id=ID,
        campaign_id=ID,
        event_type=TEXT,
        received_date=DAY,
    ),
    "country_indicator": _build_schema(
        country=TEXT, population=LongType(), income=DoubleType()
    ),
}

# Columns that a source may omit, each mapped to the SQL expression used as its default.
OPTIONAL_COLUMNS = {
    "invoice": {"posted_date": "invoice_date"},
    "invoice_line": {"employee_id": "NULL", "discount": "NULL"},
}

# Tables from the store's own database; the remaining tables are external feeds.
DATABASE_TABLES = (
    "store_customer",
    "invoice",
    "invoice_line",
    "track",
    "album",
    "artist",
    "genre",
    "employee",
)

# (table, foreign key column, referenced table)
FOREIGN_KEYS = (
    ("invoice", "customer_id", "store_customer"),
    ("invoice_line", "invoice_id", "invoice"),
    ("invoice_line", "track_id", "track"),
    ("invoice_line", "employee_id", "employee"),
    ("track", "album_id", "album"),
    ("track", "genre_id", "genre"),
    ("album", "artist_id", "artist"),
    ("employee", "reports_to", "employee"),
)


class SchemaError(ValueError):
    """Raised when a stored table is missing a declared column or has a mismatched column type."""


def get_id_column(table: str) -> str:
    """Return the name of the table's id column, which is its first column."""
    return SCHEMAS[table].names[0]


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type.

    Extra columns in ``actual_schema`` are ignored.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            mismatches.append(f"{table}.{field.name} is missing")
        elif not _is_same_type(actual_type, field.dataType):
            mismatches.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return mismatches


def _is_same_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the types match, ignoring string collation."""
    return actual == expected or (isinstance(actual, StringType) and expected == TEXT)
