"""Expressions over nested documents, generated from their schemas when the query plan is built."""

import re
from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from tractwise.functions.parsing import finite
from tractwise.functions.sql import Sql, identifier, record


def camel_case(name: str) -> str:
    """Convert a snake_case name to its published camelCase form. Ranges use "a": 0_9 becomes 0a9."""
    name_with_ranges = re.sub(r"(?<=\d)_(?=\d)", "a", name)
    return re.sub(r"_+(.)", lambda match: match[1].upper(), name_with_ranges)


def camel_case_fields(value: Sql, data_type: DataType) -> Sql:
    """Recursively rename struct fields to camelCase.

    A table with both legacy and current documents has some fields under both naming conventions;
    these are coalesced into one field.
    """
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {camel_case_fields('item', data_type.elementType)})"
    if not isinstance(data_type, StructType):
        return value
    fields = {}
    for field in data_type:
        name = camel_case(field.name)
        field_expr = camel_case_fields(
            f"{value}.{identifier(field.name)}", field.dataType
        )
        fields[name] = (
            f"coalesce({fields[name]}, {field_expr})" if name in fields else field_expr
        )
    return f"IF({value} IS NULL, NULL, {record(fields)})"


def sanitize_for_json(value: Sql, data_type: DataType) -> Sql:
    """Recursively replace NaN and infinity with null and drop null array elements.

    ``to_json`` then omits the null fields, so the output is strict JSON without nulls.
    """
    if isinstance(data_type, DoubleType | FloatType):
        return finite(value)
    if isinstance(data_type, ArrayType):
        return f"array_compact(transform({value}, item -> {sanitize_for_json('item', data_type.elementType)}))"
    if isinstance(data_type, StructType):
        fields = {
            field.name: sanitize_for_json(
                f"{value}.{identifier(field.name)}", field.dataType
            )
            for field in data_type
        }
        return f"IF({value} IS NULL, NULL, {record(fields)})"
    return value


def field_paths(path: str, data_type: DataType) -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of ``path`` itself and of every nested struct field."""
    yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(f"{path}.{field.name}", field.dataType)
