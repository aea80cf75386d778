"""Schema-based JSON parsing where a type mismatch nulls only the affected field."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import exists, from_json, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pairday.functions import json_nodes
from pairday.functions.expressions import bind

_CORRUPT_RECORD_COLUMN = "_misfit"

# Matches strings that ``from_json`` may have produced from an object, array or normalized number.
_AMBIGUOUS_TEXT_PATTERN = r'\A(?:[{\["]|0\z|-?\d+\.\d+(E-?\d+)?\z)'


def parse_with_schema(payload: Column, schema: StructType) -> Column:
    """Parse the leading JSON object in ``payload`` using ``schema``; null if there is none.

    The schema may contain structs, arrays of structs, strings, bigints and decimals. String fields
    accept any scalar verbatim, numeric fields accept numbers and numeric strings, and array fields
    accept the objects in an array or a single object. Anything else is parsed as null;
    an array without objects may be parsed as null or as empty.

    Nearly all payloads match the schema and need only one ``from_json`` call. Only those where it
    fails or may be lossy are reparsed node by node, at several times the cost.
    """
    options = {
        **json_nodes.STRICT_JSON,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    first_pass = from_json(
        payload,
        _with_string_leaves(schema).add(_CORRUPT_RECORD_COLUMN, "string"),
        options,
    )

    def cast_or_reparse(parsed: Column) -> Column:
        needs_reparse = parsed[_CORRUPT_RECORD_COLUMN].isNotNull() | _needs_exact_parse(
            parsed, schema
        )
        reparsed = _parse_members(json_nodes.parse_document(payload), schema)
        return when(needs_reparse, reparsed).otherwise(
            parsed.dropFields(_CORRUPT_RECORD_COLUMN).cast(schema)
        )

    return bind(first_pass, cast_or_reparse)


def _with_string_leaves(schema: DataType) -> DataType:
    match schema:
        case StructType():
            return StructType(
                [StructField(f.name, _with_string_leaves(f.dataType)) for f in schema]
            )
        case ArrayType():
            return ArrayType(_with_string_leaves(schema.elementType))
    return StringType()


def _needs_exact_parse(parsed: Column, schema: DataType) -> Column:
    """Return true where casting the first-pass result could differ from an exact parse."""
    match schema:
        case StructType():
            return reduce(
                or_, (_needs_exact_parse(parsed[f.name], f.dataType) for f in schema)
            )
        case ArrayType():
            return exists(
                parsed,
                lambda item: item.isNull()
                | _needs_exact_parse(item, schema.elementType),
            )
        case DecimalType():
            integer_digits = schema.precision - schema.scale
            return ~parsed.rlike(
                rf"\A-?\d{{1,{integer_digits}}}(\.(?=\d)\d{{0,{schema.scale}}})?\z"
            )
        case LongType():
            return ~parsed.rlike(r"\A-?\d{1,18}\z")
        case StringType():
            return parsed.rlike(_AMBIGUOUS_TEXT_PATTERN)
    raise ValueError(f"a shape cannot hold {schema.simpleString()}")


def _parse_members(members: Column, schema: StructType) -> Column:
    def to_struct(nodes: Column) -> Column:
        fields = [_parse_node(nodes[f.name], f.dataType).alias(f.name) for f in schema]
        return when(nodes.isNotNull(), struct(*fields))

    return bind(members, to_struct)


def _parse_node(node: Column, schema: DataType) -> Column:
    match schema:
        case StructType():
            return _parse_members(json_nodes.members(node), schema)
        case ArrayType():
            items = json_nodes.as_object_array(node)
            return transform(items, lambda item: _parse_node(item, schema.elementType))
        case DecimalType():
            return json_nodes.as_decimal(node, schema.simpleString())
        case LongType():
            return json_nodes.as_bigint(node)
    return json_nodes.as_text(node)
