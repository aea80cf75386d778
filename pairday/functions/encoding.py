"""Wire encodings for records: base64, UTF-8 and JSON string literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    ceil,
    concat,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    substring,
    to_json,
    translate,
    try_to_binary,
    when,
)

from pairday.functions.expressions import bind

# Matches the contents of a JSON string. Possessive quantifiers avoid stack overflow on long input.
JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches a string, a run of other text without brackets, or a single character such as a bracket.
JSON_TOKEN = rf'"{JSON_STRING_BODY}"|[^"{{}}\[\]]+|.'


def from_base64(value: Column) -> Column:
    """Decode strict base64 to bytes; null for invalid input.

    Strict means the standard alphabet, no whitespace, and padding either complete or absent. Spark
    validates all of these except whitespace, which it skips. Comparing input and output lengths
    detects skipped characters at a fraction of the cost of a regex over the whole value.
    """
    text = value.cast("string")
    padding = when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    unpadded_len = octet_length(text) - padding
    return bind(
        try_to_binary(text, lit("base64")),
        lambda decoded: when(
            ceil(octet_length(decoded) * 4.0 / 3) == unpadded_len, decoded
        ),
    )


def from_lenient_base64(value: Column) -> Column:
    """Like ``from_base64``, but accept line wraps, bad padding and the URL-safe alphabet."""
    return from_base64(translate(utf8_text(value), "-_ \t\r\n=", "+/"))


def to_base64(data: Column) -> Column:
    """Encode as single-line padded base64; Spark wraps lines, which strict decoders reject."""
    return replace(base64(data.cast("binary")), lit("\r\n"), lit(""))


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def remove_line_breaks(text: Column) -> Column:
    """Remove every CR and LF from ``text``."""
    return replace(replace(text, lit("\n"), lit("")), lit("\r"), lit(""))


def to_string_literal(text: Column) -> Column:
    """Quote ``text`` as a JSON string, escaping only quotes, backslashes and control characters."""
    json_array = when(text.isNotNull(), to_json(array(text)).cast("binary"))
    return bind(json_array, lambda data: substring(data, 2, length(data) - 2)).cast(
        "string"
    )


def from_string_literal(text: Column) -> Column:
    """Decode ``text`` if it is exactly one JSON string literal; otherwise return null."""
    parsed_array = from_json(concat(lit("["), text, lit("]")), "array<string>")
    return when(text.rlike(rf'\A"{JSON_STRING_BODY}"\z'), get(parsed_array, 0))
