"""Lossless access to JSON with an unknown schema, using only built-in expressions.

When parsing to strings, ``from_json`` normalizes numbers (``1.50`` becomes ``1.5``) and does not
distinguish an object from a string containing one. Before parsing, ``parse_document`` therefore
rewrites affected values as marked strings, ``"~<number>~"`` and ``"~~<string>"``. A *node* is one
value of the rewritten JSON, held in a string column whose first character indicates its type:
``{`` for an object, ``[`` for an array, ``~`` for a marked value, anything else for plain text.
JSON null and missing values are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substring,
    when,
    zeroifnull,
)

from pairday.functions.encoding import JSON_STRING_BODY, JSON_TOKEN
from pairday.functions.expressions import bind

JsonPath = Sequence[str | int]
"""Path from the document root, made up of member names and zero-based array indexes."""

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_JSON_OPTIONS,
}

_NEXT_VALUE_TO_MARK = rf"""(?x) \G
    ( (?: [^"0-9-]++                              # punctuation, true, false, null
        | "(?![~{{\[\\]) {JSON_STRING_BODY} "     # strings that cannot be mistaken
        | " {JSON_STRING_BODY} " (?=\s*:)         # member names
      )*+ )
    (?: ( -? (?:0|[1-9]\d*+) (?:\.\d++)? (?:[eE][+-]?\d++)? ) | " ({JSON_STRING_BODY}) " )
    (?= \s*[,\]}}] )
"""
_MARKED_NUMBER = r'(?<=[:,\[])"~([^~"]+)~"(?!:)'
_MARKED_STRING = rf'(?<=[:,\[])"~~({JSON_STRING_BODY})"(?!:)'
_NUMERIC_NODE = r"\A(?:[+-]?\d+(\.\d+)?|~[-.\d]+([eE][+-]?\d+)?~)\z"
# No decimal type has digits beyond this many places on either side of the decimal point.
_MAX_DECIMAL_EXPONENT = 40
_MAX_NESTING_DEPTH = 900


def parse_document(payload: Column) -> Column:
    """Parse the leading JSON object in ``payload`` into a map of nodes; null if there is none.

    Spark can validate and skip values of any depth, but cannot return them as strings. A document
    nested too deeply for that is reparsed, truncated to its first 900 levels.
    """

    def parse(text: Column) -> Column:
        marked = regexp_replace(text, _NEXT_VALUE_TO_MARK, '$1"~$2~$3"')
        return from_json(marked, "map<string,string>", STRICT_JSON)

    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_bad"}
    validation = from_json(payload, "_bad string", options)
    is_too_deep = (octet_length(payload) > _MAX_NESTING_DEPTH) & validation[
        "_bad"
    ].isNull()
    return coalesce(
        parse(payload), when(is_too_deep, parse(_truncate_nesting(payload)))
    )


def _truncate_nesting(payload: Column) -> Column:
    def consume_token(acc: Column, token: Column) -> Column:
        outer_depth = acc["depth"] - token.isin("]", "}").cast("int")
        text = concat(
            acc["text"], when(outer_depth < _MAX_NESTING_DEPTH, token).otherwise("")
        )
        depth = outer_depth + token.isin("[", "{").cast("int")
        return struct(depth.alias("depth"), text.alias("text"))

    tokens = regexp_extract_all(payload, lit(JSON_TOKEN), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(tokens, initial_state, consume_token)["text"]


def members(node: Column) -> Column:
    """Return the members of an object node as a map of nodes; null for any other node."""
    return when(
        node.startswith("{"),
        from_json(node, "map<string,string>", _UNLIMITED_JSON_OPTIONS),
    )


def elements(node: Column) -> Column:
    """Return the elements of an array node as an array of nodes; null for any other node."""
    return when(
        node.startswith("["), from_json(node, "array<string>", _UNLIMITED_JSON_OPTIONS)
    )


def as_object_array(node: Column) -> Column:
    """Return the object elements of an array node, or wrap a single object node in an array."""
    return F.filter(
        coalesce(elements(node), array(node)), lambda item: item.startswith("{")
    )


def get_node(root: Column, path: JsonPath) -> Column:
    """Look up ``path`` in ``parse_document`` output; null on a missing step or type mismatch."""
    if not path or not isinstance(path[0], str):
        raise ValueError(f"a path must start with a member name: {path!r}")
    node = root[path[0]]
    for step in path[1:]:
        if isinstance(step, int):
            node = get(bind(node, elements), step)
        else:
            node = bind(node, members)[step]
    return node


def as_text(node: Column) -> Column:
    """Return a string's value, or a number or boolean verbatim; null for objects and arrays."""
    return when(~node.rlike(r"\A[{\[]"), regexp_replace(node, r"\A~([^~]*)~", "$1"))


def as_text_or_json(node: Column) -> Column:
    """Like ``as_text``, but return objects and arrays as compact JSON."""
    numbers_restored = regexp_replace(node, _MARKED_NUMBER, "$1")
    return coalesce(
        as_text(node), regexp_replace(numbers_restored, _MARKED_STRING, '"$1"')
    )


def as_decimal(node: Column, decimal_type: str) -> Column:
    """Cast a number or plain decimal string to a decimal, rounding half up; null on overflow."""
    return _as_number(node, decimal_type, only_whole=False)


def as_bigint(node: Column) -> Column:
    """Like ``as_decimal``, but cast to bigint; null for any nonzero fractional part."""
    return _as_number(node, "decimal(38,0)", only_whole=True).try_cast("long")


def _as_number(node: Column, decimal_type: str, only_whole: bool) -> Column:
    """Cast a numeric node using its significant digits and decimal point position.

    This supports arbitrarily long exponents and checks for a fractional part before rounding.
    """

    def extract(pattern: str) -> Column:
        return regexp_extract(node, pattern, 1)

    def to_decimal(number: Column) -> Column:
        digits = rtrim(number["digits"], lit("0"))
        point_pos = length(number["digits"]) + number["shift"]
        clamped_pos = greatest(
            least(point_pos, lit(_MAX_DECIMAL_EXPONENT)), lit(-_MAX_DECIMAL_EXPONENT)
        )
        mantissa = substring(digits, 1, 2 * _MAX_DECIMAL_EXPONENT)
        normalized = format_string(
            "%s0.%sE%d", number["sign"], mantissa, clamped_pos.cast("int")
        )
        is_valid = length(digits) <= point_pos if only_whole else lit(True)
        return when(digits == "", "0").when(is_valid, normalized).try_cast(decimal_type)

    exponent = zeroifnull(extract(r"[eE]([+-]?\d+)").try_cast("double"))
    number = struct(
        extract(r"\A~?(-?)").alias("sign"),
        ltrim(replace(extract(r"([.\d]+)"), lit(".")), lit("0")).alias("digits"),
        (exponent - length(extract(r"\.(\d+)"))).alias("shift"),
    )
    return when(node.rlike(_NUMERIC_NODE), bind(number, to_decimal))
