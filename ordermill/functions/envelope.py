"""Parse the JSON CDC envelope with Spark's built-in parser.

A row image is parsed either into a struct of selected fields or, when most of its fields are needed,
into a map. In both cases field names are case-sensitive and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_overlap,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ordermill.functions.columns import bind, nested_literal

# Envelope field names for the after image, the before image and the change headers.
AFTER_IMAGE_FIELD = "data"
BEFORE_IMAGE_FIELD = "beforeData"
CHANGE_HEADERS = (
    "operation",
    "changeSequence",
    "timestamp",
    "streamPosition",
    "transactionId",
)

# Image schemas: parse every field, or only detect whether the image is present.
ALL_FIELDS = MapType(StringType(), StringType())
NO_FIELDS = StructType()

_END_SENTINEL = "end_of_framed_envelope"
_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Spark's parser round-trips an unquoted number like 5.000 through a double. To preserve its text, such a number is
# quoted first and prefixed with a Unicode noncharacter that distinguishes it from real strings after parsing.
_NUMBER_MARKER = "\ufdd0"
_POSSIBLE_FRACTION_PATTERN = r"[-.eE]\+?[0-9]++\s*+[,}\]]"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,}\]])"
)
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})'


def build_string_schema(fields: Iterable[str]) -> StructType:
    """Build a schema with one string field per distinct name."""
    return StructType(
        [StructField(name, StringType()) for name in dict.fromkeys(fields)]
    )


def build_envelope_schema(after: DataType, before: DataType = NO_FIELDS) -> StructType:
    """Build the envelope schema using the given types for the after and before images."""
    message = (
        StructType()
        .add(AFTER_IMAGE_FIELD, after)
        .add(BEFORE_IMAGE_FIELD, before)
        .add("headers", build_string_schema(CHANGE_HEADERS))
    )
    return build_string_schema(["magic", "type"]).add("message", message)


def parse_envelope(
    text: Column, after: DataType, before: DataType = NO_FIELDS
) -> Column:
    """Parse the envelope into a struct, or return null unless the text is exactly one JSON object.

    ``from_json`` stops after one value and ignores the rest. The text is therefore wrapped as the first
    element of an array ending in a sentinel, which trailing text or a second object would displace.
    The parser also tolerates type mismatches, as intended, but lets some syntax errors through too.
    The few records flagged for either are revalidated with a strict parser. Numbers keep their original text.
    """
    element_type = build_envelope_schema(after, before).add(
        _END_SENTINEL, BooleanType()
    )
    schema = (
        StructType()
        .add("marked", BooleanType())
        .add("parts", ArrayType(element_type))
        .add("flawed", StringType())
    )

    def wrap(marked: str) -> Column:
        return concat(
            lit(f'{{"marked":{marked},"parts":['),
            text,
            lit(f',{{"{_END_SENTINEL}":true}}]}}'),
        )

    def unwrap(wrapper: Column) -> Column:
        parts = wrapper["parts"]
        corrupt_record = wrapper["flawed"]
        first = get(wrapper["parts"], 0)
        is_single_value = (size(parts) == 2) & get(parts, 1)[_END_SENTINEL]
        is_well_formed = (
            corrupt_record.isNull() | json_object_keys(corrupt_record).isNotNull()
        )
        envelope = when(
            wrapper["marked"], _strip_number_markers(first, element_type)
        ).otherwise(first)
        return when(is_single_value & is_well_formed, envelope)

    with_quoted_numbers = regexp_replace(
        wrap("true"), _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    wrapped_json = when(
        text.rlike(_POSSIBLE_FRACTION_PATTERN), with_quoted_numbers
    ).otherwise(wrap("false"))
    return bind(from_json(wrapped_json, schema, _READER_OPTIONS), unwrap)


def _strip_number_markers(value: Column, data_type: DataType) -> Column:
    """Recursively remove number markers, and unquote marked numbers inside nested JSON strings."""
    if isinstance(data_type, StringType):
        return regexp_replace(
            value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value,
            lambda _, map_value: _strip_number_markers(map_value, data_type.valueType),
        )
    if isinstance(data_type, StructType) and data_type.fields:
        fields = (
            _strip_number_markers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value


def field_value(image: Column, name: Column | str) -> Column:
    """Return the last value for ``name`` in a map-typed image. A plain lookup would return the first duplicate."""
    position_from_end = array_position(reverse(map_keys(image)), name).cast("int")
    # A missing key has position 0, which indexes just past the last value and yields null.
    return get(map_values(image), size(image) - position_from_end)


def field_values(
    image: Column, table: Column, table_fields: Mapping[str, Sequence[str]]
) -> Column:
    """Extract the values of the fields configured for ``table`` from a map-typed image, in configured order.

    The source normally writes the configured fields in order, followed by any extra fields.
    In that case values are read by position. Other layouts fall back to a hash lookup by name.
    """
    indices = {
        name: {field: i for i, field in enumerate(dict.fromkeys(fields))}
        for name, fields in table_fields.items()
    }
    template = nested_literal(indices, "map<string,map<string,int>>")[table]
    expected_keys = map_keys(template)
    count = size(template)
    keys = map_keys(image)
    values = map_values(image)
    extra_keys = F.slice(keys, count + 1, size(keys))
    aligned_values = (
        when(image.isNull() | template.isNull(), None)
        .when(keys == expected_keys, values)
        .when(
            (F.slice(keys, 1, count) == expected_keys)
            & ~arrays_overlap(extra_keys, expected_keys),
            F.slice(values, 1, count),
        )
        .otherwise(F.slice(map_values(_align_to_template(image, template)), 1, count))
    )
    if all(len(indices[name]) == len(fields) for name, fields in table_fields.items()):
        return aligned_values
    order_by_table = {
        name: [indices[name][field] for field in fields]
        for name, fields in table_fields.items()
    }
    order = nested_literal(order_by_table, "map<string,array<int>>")[table]
    return bind(
        aligned_values,
        lambda arr: when(arr.isNotNull(), transform(order, lambda i: get(arr, i))),
    )


def _align_to_template(image: Column, template: Column) -> Column:
    """Reorder the image so the keys of the ``template`` map come first, filling missing keys with null."""
    has_duplicate_keys = size(array_distinct(map_keys(image))) < size(image)
    resolved_image = when(
        has_duplicate_keys,
        transform_values(image, lambda name, _: field_value(image, name)),
    )
    return map_zip_with(
        template, resolved_image.otherwise(image), lambda name, index, value: value
    )
