"""Table definitions for the exchange: columns, defaults, primary keys and foreign keys.

These definitions drive reading, loading, validation, cascades and installation.

*Declared* tables are the fourteen that users query. *Stored* tables are the layout of an export,
which combines categories, languages and publishers into `lookups`, and the three book link tables
into `books_links`. *Feeds* hold incoming requests that have not been applied yet.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum, auto

# Default run timestamp for jobs that are not given one. A fixed clock keeps the output
# deterministic across reruns.
DEFAULT_CLOCK = datetime(2021, 3, 1)

# Allowed vote labels, ordered from worst to best. The spelling matches the stored data.
VOTE_LABELS = ("Awfull", "Bad", "Normal", "Good", "Perfect")

# Default names in Russian: "unknown", "untitled" and "miscellaneous".
UNKNOWN = "Неизвестно"
UNTITLED = "Без названия"
MISCELLANEOUS = "Прочее"


class FieldKind(Enum):
    """A column's logical type, which determines its SQL type, text format and valid range."""

    ID = auto()
    COUNT = auto()
    YEAR = auto()
    STRING = auto()
    TEXT = auto()
    JSON = auto()
    LABEL = auto()
    DATE = auto()
    STAMP = auto()


class OnDelete(Enum):
    """The referential action applied to a row when its parent row is deleted."""

    CASCADE = auto()
    SET_NULL = auto()


_SQL_TYPES = {
    FieldKind.ID: "bigint",
    FieldKind.COUNT: "int",
    FieldKind.YEAR: "int",
    FieldKind.DATE: "date",
    FieldKind.STAMP: "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `default` is raw text; timestamps default to the job clock."""

    name: str
    kind: FieldKind
    comment: str
    length: int | None = None
    required: bool = False
    default: str | None = None
    unique: bool = False
    parent: str | None = None
    on_delete: OnDelete = OnDelete.CASCADE

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES.get(self.kind, "string")


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key is a generated `id` or a composite of foreign keys."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def has_id(self) -> bool:
        return self.key == ("id",)

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields that an insert may supply: all except the generated id."""
        return [field for field in self.fields if field.name != "id"]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


def _name_field(
    column: str, comment: str, length: int, default: str | None = None
) -> Field:
    return Field(
        column, FieldKind.STRING, comment, length, required=True, default=default
    )


def _composite_key_field(parent: str, comment: str) -> Field:
    return Field(f"id_{parent}", FieldKind.ID, comment, required=True, parent=parent)


def _nullable_foreign_key(
    column: str, parent: str, on_delete: OnDelete, comment: str
) -> Field:
    return Field(column, FieldKind.ID, comment, parent=parent, on_delete=on_delete)


def _link_table(parent: str, entity_name: str) -> Table:
    fields = (_TITLE, _composite_key_field(parent, f"The linked {entity_name}"))
    key = tuple(field.name for field in fields)
    return Table(f"books_{parent}", f"Links from titles to their {parent}", fields, key)


_ID = Field("id", FieldKind.ID, "Generated identifier", required=True)
_TITLE = _composite_key_field("books", "The title")
_MEMBER = _composite_key_field("users", "The member")
_CREATED = Field("created_at", FieldKind.STAMP, "When the row was added")
_UPDATED = Field("updated_at", FieldKind.STAMP, "When the row last changed")

CATEGORIES = Table(
    "categories",
    "Genres under which titles are shelved",
    (_ID, _name_field("name_category", "Name of the genre", 255, MISCELLANEOUS)),
)
LANGUAGES = Table(
    "languages",
    "Languages in which titles are written",
    (_ID, _name_field("name_language", "Name of the language", 150, UNKNOWN)),
)
PUBLISHERS = Table(
    "publishers",
    "Publishing houses",
    (
        _ID,
        _name_field("name_publisher", "Name of the house", 150, UNKNOWN),
        Field("publisher_information", FieldKind.JSON, "Free attributes as JSON"),
    ),
)
AUTHORS = Table(
    "authors",
    "Writers of titles",
    (
        _ID,
        _name_field("last_name", "Family name", 100, ""),
        _name_field("first_name", "Given names", 100, ""),
        Field("author_information", FieldKind.JSON, "Free attributes as JSON"),
    ),
)
USERS = Table(
    "users",
    "Members of the exchange",
    (
        _ID,
        _name_field("last_name", "Family name", 100, UNKNOWN),
        _name_field("first_name", "Given names", 100, UNKNOWN),
        Field("male", FieldKind.STRING, "Gender as one Cyrillic letter", length=1),
        Field("date_of_birth", FieldKind.DATE, "Birthday"),
        Field(
            "books_count", FieldKind.COUNT, "Cached points", required=True, default="0"
        ),
        Field(
            "e_mail",
            FieldKind.STRING,
            "Contact address",
            length=100,
            required=True,
            unique=True,
        ),
        _name_field("user_password_hash", "Hash of the password", 100),
        Field("registred_at", FieldKind.STAMP, "When the member signed up"),
        _UPDATED,
    ),
)
BOOKS = Table(
    "books",
    "The catalogue of titles",
    (
        _ID,
        _name_field("name_book", "Name of the title", 255, UNTITLED),
        Field("isbn", FieldKind.STRING, "ISBN as printed, if any", length=20),
        Field("anotation", FieldKind.TEXT, "The blurb"),
        Field(
            "publish_year",
            FieldKind.YEAR,
            "Year, or 0 if unknown",
            required=True,
            default="0",
        ),
        Field(
            "book_count",
            FieldKind.COUNT,
            "Cached copies on hand",
            required=True,
            default="0",
        ),
        _nullable_foreign_key(
            "id_publishers", "publishers", OnDelete.SET_NULL, "The publisher"
        ),
        _CREATED,
        _UPDATED,
    ),
)
LEDGER = Table(
    "books_on_stock",
    "The ledger, with one row for every copy ever handed in",
    (
        _ID,
        _nullable_foreign_key("id_books", "books", OnDelete.SET_NULL, "The title"),
        _nullable_foreign_key("received_from", "users", OnDelete.SET_NULL, "The donor"),
        Field("registred_at", FieldKind.STAMP, "When the copy was handed in"),
        _UPDATED,
        _nullable_foreign_key(
            "reserved_by", "users", OnDelete.SET_NULL, "The reserver"
        ),
        _nullable_foreign_key(
            "received_by", "users", OnDelete.CASCADE, "The taker, or null while on hand"
        ),
    ),
)
WISHES = Table(
    "users_wishlists",
    "Titles that members would like to get",
    (
        _MEMBER,
        _TITLE,
        Field("wish_count", FieldKind.COUNT, "Copies wanted", default="1"),
        _CREATED,
        _UPDATED,
    ),
    key=("id_users", "id_books"),
)
VOTES = Table(
    "books_rating",
    "Votes of members on titles",
    (
        _MEMBER,
        _TITLE,
        _CREATED,
        _UPDATED,
        Field("rating", FieldKind.LABEL, "Verdict", default="Normal"),
    ),
    key=("id_users", "id_books"),
)
COMMENTS = Table(
    "users_comments",
    "Comments of members on titles",
    (
        _ID,
        Field("user_comment", FieldKind.TEXT, "The text"),
        _CREATED,
        _UPDATED,
        _nullable_foreign_key("id_users", "users", OnDelete.SET_NULL, "The writer"),
        _nullable_foreign_key("id_books", "books", OnDelete.CASCADE, "The title"),
    ),
)
PHOTOS = Table(
    "books_photos",
    "Pictures of titles",
    (
        _ID,
        Field("photo", FieldKind.STRING, "Path of the picture", length=255),
        _nullable_foreign_key("id_books", "books", OnDelete.CASCADE, "The title"),
        _CREATED,
        _UPDATED,
    ),
)
LINK_TABLES = (
    _link_table("authors", "author"),
    _link_table("categories", "category"),
    _link_table("languages", "language"),
)

LOOKUPS = Table(
    "lookups",
    "Categories, languages and publishers under one sequence of ids",
    (
        _ID,
        Field(
            "kind", FieldKind.STRING, "Which of the three the entry is", required=True
        ),
        Field(
            "entry_name",
            FieldKind.STRING,
            "Name, as long as its kind allows",
            required=True,
        ),
        Field("information", FieldKind.JSON, "Free attributes as JSON"),
    ),
)
LINKS = Table(
    "books_links",
    "Links from titles to authors, categories and languages",
    (
        _TITLE,
        _nullable_foreign_key(
            "id_authors", "authors", OnDelete.CASCADE, "The linked author"
        ),
        _nullable_foreign_key(
            "id_categories", "categories", OnDelete.CASCADE, "The linked category"
        ),
        _nullable_foreign_key(
            "id_languages", "languages", OnDelete.CASCADE, "The linked language"
        ),
    ),
    key=("id_books", "id_authors", "id_categories", "id_languages"),
)
ARCHIVE = replace(
    LEDGER, name="archived_copies", comment="Copies that were issued long ago"
)

# Maps each declared lookup table to its `kind` value in `lookups`.
LOOKUP_KINDS = {
    "categories": "category",
    "languages": "language",
    "publishers": "publisher",
}

_STORED_AS_DECLARED = (AUTHORS, USERS, BOOKS, LEDGER, WISHES, VOTES, COMMENTS)

DECLARED = {
    table.name: table
    for table in (
        CATEGORIES,
        LANGUAGES,
        PUBLISHERS,
        *_STORED_AS_DECLARED,
        *LINK_TABLES,
        PHOTOS,
    )
}
EXPORTED = (LOOKUPS, *_STORED_AS_DECLARED, LINKS)

# Stored tables that are not part of an export. They read as empty until a job populates them.
OPTIONAL = (PHOTOS, ARCHIVE)
CARRIED_BALANCES = "carried_balances"

FEEDS = {
    "stock_requests": (
        "seq bigint, statement_id bigint, op string, id_copy bigint, id_books bigint, "
        "id_users bigint, requested_at timestamp_ntz"
    ),
    "catalog_requests": (
        "request_id bigint, op string, name_book string, isbn string, anotation string, "
        "publish_year int, id_publishers bigint, id_categories bigint, id_authors bigint, "
        "id_languages bigint, id_books bigint, id_users bigint, new_id_books bigint, "
        "new_id_users bigint"
    ),
    "load_rows": "row_no bigint, target_table string, col_names array<string>, cells array<string>",
}

SCHEMAS = {
    **{table.name: table.ddl for table in (*EXPORTED, *OPTIONAL)},
    CARRIED_BALANCES: (
        "id_users bigint, given bigint, taken bigint, reserved bigint, taken_by_others bigint"
    ),
    **FEEDS,
}
