"""Table schemas, feed schemas and business constants for the film catalog."""

import datetime
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, LongType, StringType, TimestampType

from castlake.schema import ColumnSpec, ForeignKeyTarget, TableSpec

DEFAULT_TITLE = "Dunkirk"

# Inclusive lower bound of each rating bucket. Reports depend on the exact spelling of the labels.
RATING_BUCKETS = (
    (Decimal("4.5"), "Excellent"),
    (Decimal("4.0"), "GOOD"),
    (Decimal("3.0"), "Average"),
)
DEFAULT_RATING_BUCKET = "Poor"

CERTIFICATES = ("ALL", "7+", "12+", "16+", "18+")

# Sentinel values entered when the real name or date is unknown.
PLACEHOLDER_NAME = "Name Withheld"
PLACEHOLDER_DATES = (datetime.date(1900, 1, 1), datetime.date(2099, 12, 31))

# Shared actor record for all unnamed cast members. It does not represent an individual.
COLLECTIVE_NAME = "Uncredited Ensemble"

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_INSTANT = TimestampType()
_FILM = ForeignKeyTarget("films", "film_id")
_ACTOR = ForeignKeyTarget("actors", "actor_id")

USERS = TableSpec(
    "users",
    (
        ColumnSpec("id", _ID, "Account number", required=True),
        ColumnSpec("first_name", _TEXT, "Given name", max_length=50),
        ColumnSpec("last_name", _TEXT, "Family name", max_length=50),
        ColumnSpec("email", _TEXT, "Mail address as entered", max_length=100),
        ColumnSpec("date_of_birth", _DATE, "Birthday as entered"),
    ),
    key=("id",),
    serial=True,
    description="One row per account",
)

FILMS = TableSpec(
    "films",
    (
        ColumnSpec("film_id", _ID, "Film number", required=True),
        ColumnSpec(
            "title", _TEXT, "Title; need not be unique", required=True, max_length=255
        ),
        ColumnSpec("release_date", _DATE, "Day of the first showing"),
        ColumnSpec("price", DecimalType(5, 2), "Ticket price"),
        ColumnSpec("rating", _TEXT, "Age certificate", max_length=10),
        ColumnSpec("user_rating", DecimalType(2, 1), "Viewers' score", between=(1, 5)),
    ),
    key=("film_id",),
    serial=True,
    description="One row per film",
)

FILM_CATEGORY = TableSpec(
    "film_category",
    (
        ColumnSpec("category_id", _ID, "Number of the assignment", required=True),
        ColumnSpec("film_id", _ID, "Film that is in the category", parent=_FILM),
        ColumnSpec("category_name", _TEXT, "Category", required=True, max_length=50),
    ),
    key=("category_id",),
    serial=True,
    description="One row per assignment of a category to a film",
)

ACTORS = TableSpec(
    "actors",
    (
        ColumnSpec("actor_id", _ID, "Number of the actor record", required=True),
        ColumnSpec(
            "actor_name", _TEXT, "Name as credited", required=True, max_length=255
        ),
    ),
    key=("actor_id",),
    serial=True,
    description="One row per actor record; a person may have several",
)

FILM_ACTORS = TableSpec(
    "film_actors",
    (
        ColumnSpec(
            "film_id", _ID, "Film that gives the credit", required=True, parent=_FILM
        ),
        ColumnSpec(
            "actor_id", _ID, "Actor who is credited", required=True, parent=_ACTOR
        ),
    ),
    key=("film_id", "actor_id"),
    description="One row per credit of an actor on a film",
)

SOURCE_TABLES = (USERS, FILMS, FILM_CATEGORY, ACTORS, FILM_ACTORS)
SOURCE_NAMES = tuple(spec.name for spec in SOURCE_TABLES)

_INSERT_METADATA_COLUMNS = (
    ColumnSpec("row_id", _ID, "Position in the order of entry; repeats are copies"),
    ColumnSpec("batch_id", _ID, "The insert statement that offered the row"),
)
_RAW_FILM_COLUMNS = tuple(
    ColumnSpec(name, _TEXT, "Text as typed") for name in FILMS.value_names
)

FILM_INSERTS = TableSpec("film_inserts", _INSERT_METADATA_COLUMNS + _RAW_FILM_COLUMNS)
CAST_INSERTS = TableSpec("cast_inserts", _INSERT_METADATA_COLUMNS + FILM_ACTORS.columns)

LOADED_FILMS = TableSpec(
    "loaded_films",
    (
        *FILMS.columns,
        ColumnSpec("loaded_at", _INSTANT, "Time of the load that added the row"),
    ),
)

DUMP_LINES = TableSpec(
    "dump_lines",
    (
        ColumnSpec("line_no", _ID, "Order of the lines; may have gaps"),
        ColumnSpec("line_text", _TEXT, "The line without its line end"),
    ),
    key=("line_no",),
)

_CHANGE_METADATA_COLUMNS = (
    ColumnSpec("change_id", _ID, "Position in the commit log; repeats are copies"),
    ColumnSpec("change_type", _TEXT, "insert, update or delete"),
)
_CHANGE_TIMESTAMP_COLUMNS = (
    ColumnSpec("changed_at", _INSTANT, "Commit time"),
    ColumnSpec("received_at", _INSTANT, "Time of first arrival"),
)

FILM_CHANGES = TableSpec(
    "film_changes", _CHANGE_METADATA_COLUMNS + FILMS.columns + _CHANGE_TIMESTAMP_COLUMNS
)
CAST_CHANGES = TableSpec(
    "cast_changes",
    _CHANGE_METADATA_COLUMNS + FILM_ACTORS.columns + _CHANGE_TIMESTAMP_COLUMNS,
)

SOURCE_JOURNAL = TableSpec(
    "source_journal",
    (
        ColumnSpec("entry_id", _ID, "Position in the source's log; repeats are copies"),
        ColumnSpec("txn_id", _ID, "Transaction"),
        ColumnSpec("entry_type", _TEXT, "insert, update, delete, commit or rollback"),
        ColumnSpec("logged_at", _INSTANT, "Time of the entry"),
        ColumnSpec(
            "table_name", _TEXT, "Table written to; null at the end of a transaction"
        ),
        *{
            column.name: column for spec in SOURCE_TABLES for column in spec.columns
        }.values(),
    ),
)

IMPORTED_ACTORS = TableSpec("imported_actors", ACTORS.columns, ACTORS.key)
IMPORTED_CREDITS = TableSpec("imported_credits", FILM_ACTORS.columns)

ACTOR_REVIEWS = TableSpec(
    "actor_reviews",
    (
        ColumnSpec("review_id", _ID, "Number of the opinion"),
        ColumnSpec("actor_id", _ID, "One of the two records"),
        ColumnSpec("other_actor_id", _ID, "The other record"),
        ColumnSpec("verdict", _TEXT, "same, different or unsure"),
    ),
    key=("review_id",),
)
