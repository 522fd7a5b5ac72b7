"""SQL predicates for the value constraints declared in the schema.

Checks and loads combine dozens of these strings into one expression that Spark parses in one call.
"""

from swapshelf.schema import VOTE_LABELS, Field, FieldKind

MAX_COUNT = 65_535
MAX_TEXT_BYTES = 65_535
FIRST_YEAR, LAST_YEAR = 1901, 2155

# RFC 8259 tokens. Possessive quantifiers prevent a regex stack overflow on long documents.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_TOKENS = (
    rf"\A(?:[ \t\r\n\[\]{{}},:]|{_JSON_STRING}|{_JSON_NUMBER}|true|false|null)*+\z"
)


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values) -> str:
    return ", ".join(map(quoted, values))


def is_json(text: str) -> str:
    """Build a SQL predicate that checks whether `text` holds exactly one JSON value.

    Spark's parsers either accept single quotes and trailing text or reject duplicate keys, so a
    regex validates the tokens and the parser validates only the structure. Wrapping the value in
    an array must give length 1, and appending an element must give length 2. The second check
    rejects input that closes the array early.
    """
    return (
        f"({text} RLIKE {quoted(_JSON_TOKENS)}"
        f" AND json_array_length(concat('[', {text}, ']')) <=> 1"
        f" AND json_array_length(concat('[', {text}, ',0]')) <=> 2)"
    )


def outside_domain(field: Field) -> str:
    """Build a SQL predicate for length, range, label or syntax violations; false for nulls."""
    column = field.name
    rules = {
        FieldKind.ID: f"{column} < 0",
        FieldKind.COUNT: f"{column} NOT BETWEEN 0 AND {MAX_COUNT}",
        FieldKind.YEAR: f"{column} <> 0 AND {column} NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
        FieldKind.STRING: (
            f"char_length({column}) > {field.length}" if field.length else "false"
        ),
        FieldKind.TEXT: f"octet_length({column}) > {MAX_TEXT_BYTES}",
        FieldKind.JSON: f"NOT {is_json(column)}",
        FieldKind.LABEL: f"{column} NOT IN ({quoted_list(VOTE_LABELS)})",
    }
    return f"({column} IS NOT NULL AND {rules.get(field.kind, 'false')})"
