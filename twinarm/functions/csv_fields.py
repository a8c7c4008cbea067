"""Column expressions for CSV field splitting, null handling, parsing and type inference."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers commonly found in exports from spreadsheets and statistics packages.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Value kinds used for type inference.
NULL = "null"
INTEGER = "integer"
WIDE_INTEGER = "integer beyond 64 bits"
NUMBER = "number"
BOOLEAN = "boolean"
DATE_TIME = "date and time"
TEXT = "text"

COMPATIBLE_KINDS = {
    "bigint": {NULL, INTEGER},
    "double": {NULL, INTEGER, WIDE_INTEGER, NUMBER},
    "boolean": {NULL, BOOLEAN},
    "timestamp_ntz": {NULL, DATE_TIME},
    "string": {NULL, INTEGER, WIDE_INTEGER, NUMBER, BOOLEAN, DATE_TIME, TEXT},
}

# Casts alone are too permissive: they accept `y` as a boolean and `1d` as a number.
_INTEGER = r" *[+-]?[0-9]++ *"
_DECIMAL = r" *[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *"
_INFINITY = r" *[+-]?(?i:inf|infinity) *"
_BOOLEAN = r"(?i:true|false)"
_DATE_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Possessive quantifiers prevent a stack overflow on very long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'({_OPEN_QUOTED_FIELD}"|[^,]*+),'
_UNTERMINATED_LINE = (
    rf'(?:(?:{_OPEN_QUOTED_FIELD}"|(?!")[^,]*+),)*+{_OPEN_QUOTED_FIELD}'
)


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a CSV export.

    Attributes:
        null_tokens: Values to read as null, quoted or not. They are matched exactly.
        infinity: Whether to parse `inf` as a number.
        multi_line: Whether quoted fields may contain line breaks. Multiline files cannot be split
            across tasks, so large exports should be supplied as a folder of part files.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    infinity: bool = True
    multi_line: bool = False


DEFAULT_FORMAT = CsvFormat()


def null_tokens_except(*values: str) -> tuple[str, ...]:
    """Return the default null tokens, excluding valid values such as Namibia's country code `NA`."""
    return tuple(token for token in NULL_TOKENS if token not in values)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or has only spaces, tabs and control characters, as Spark's reader does."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends with an unterminated quoted field."""
    return line.contains('"') & _matches(line, _UNTERMINATED_LINE)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def column_name(header_field: str) -> str:
    """Normalize a header field to a column name: trim, lowercase and replace spaces with underscores."""
    return header_field.strip(" \t").lower().replace(" ", "_")


def column_names(header_line: Column) -> Column:
    """Parse a header line into column names, normalized as in `column_name`."""

    def normalize_name(field: Column) -> Column:
        return F.translate(F.lower(F.btrim(unquoted(field), F.lit(" \t"))), " ", "_")

    return F.transform(split_fields(header_line), normalize_name)


def _matches(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A(?:{pattern})\z")


def _is_null(field: Column, csv_format: CsvFormat) -> Column:
    return field.isNull() | field.isin(*csv_format.null_tokens)


def _cast_field(field: Column, data_type: str, csv_format: CsvFormat) -> Column:
    if data_type == "string":
        return field
    patterns = {
        "bigint": _INTEGER,
        "double": f"{_DECIMAL}|{_INFINITY}" if csv_format.infinity else _DECIMAL,
        "boolean": _BOOLEAN,
        "timestamp_ntz": _DATE_TIME,
    }
    if data_type not in patterns:
        raise ValueError(f"a CSV field cannot be read as {data_type}")
    return F.when(_matches(field, patterns[data_type]), field.try_cast(data_type))


def parse_field(
    field: Column, data_type: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> Column:
    """Parse an unquoted field as `data_type`, returning null for null tokens and invalid values."""
    return F.when(
        ~_is_null(field, csv_format), _cast_field(field, data_type, csv_format)
    )


def is_type_mismatch(
    field: Column, data_type: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> Column:
    """Check whether an unquoted field is non-null and cannot be parsed as `data_type`."""
    return (
        ~_is_null(field, csv_format)
        & _cast_field(field, data_type, csv_format).isNull()
    )


def infer_value_kind(field: Column, csv_format: CsvFormat = DEFAULT_FORMAT) -> Column:
    """Infer the narrowest value kind for an unquoted field."""

    def can_parse_as(data_type: str) -> Column:
        return _cast_field(field, data_type, csv_format).isNotNull()

    # Regex matching is slow, and most text can skip it: digits, signs, decimal points and spaces all sort
    # before a colon, and the only words that parse as typed values are infinity and the booleans.
    may_be_value = (
        field.startswith("i")
        | field.startswith("I")
        | F.octet_length(field).isin(len("true"), len("false"))
    )
    integer_kind = F.when(field.try_cast("bigint").isNotNull(), INTEGER).otherwise(
        WIDE_INTEGER
    )
    return (
        F.when(_is_null(field, csv_format), NULL)
        .when((field >= ":") & ~may_be_value, TEXT)
        .when(_matches(field, _INTEGER), integer_kind)
        .when(field.contains(":") & ~field.contains("-"), TEXT)
        .when(can_parse_as("double"), NUMBER)
        .when(can_parse_as("boolean"), BOOLEAN)
        .when(can_parse_as("timestamp_ntz"), DATE_TIME)
        .otherwise(TEXT)
    )


def infer_storage_type(kinds: Collection[str]) -> str:
    """Infer a column's storage type from the value kinds it contains.

    Integer columns with nulls stay integers, and integers beyond 64 bits make the column a string, because
    a double would lose the last digits of an ID. Dates are stored as strings unless a schema declares them.
    """
    if not kinds or WIDE_INTEGER in kinds:
        return "string"
    if set(kinds) == {NULL}:
        return "double"
    candidates = ("bigint", "double", "boolean", "string")
    return next(
        data_type
        for data_type in candidates
        if COMPATIBLE_KINDS[data_type].issuperset(kinds)
    )
