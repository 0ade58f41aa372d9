"""Typed access to a source whose fields may be missing, differently cased or differently typed.

Fields are resolved from the schema while the plan is built, so schema drift adds no per-row cost.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from dialhouse.functions.json_text import to_compact_json, json_fields
from dialhouse.functions.text import flag, real_number, whole_number
from dialhouse.functions.times import instant, utc_instant
from dialhouse.quoting import identifier


@dataclass(frozen=True, eq=False)
class Field:
    """A source field and its data type. ``path`` is relative to ``base`` if set, otherwise to the row."""

    data_type: DataType
    path: tuple[str, ...] = ()
    base: Column | None = None

    @classmethod
    def row(cls, df: DataFrame) -> "Field":
        """Return the root field, which represents the entire source row."""
        return cls(df.schema)

    @property
    def column(self) -> Column:
        if not self.exists:
            return F.lit(None)
        if self.base is None:
            return F.col(".".join(map(identifier, self.path)))
        return reduce(getitem, self.path, self.base)

    @property
    def exists(self) -> bool:
        return not isinstance(self.data_type, NullType)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def is_nested(self) -> bool:
        return isinstance(self.data_type, (StructType, ArrayType, MapType, VariantType))

    def child(self, *names: str) -> "Field":
        """Return the struct field for the first of ``names`` found, ignoring case, or a missing field."""
        struct_fields = (
            self.data_type.fields if isinstance(self.data_type, StructType) else []
        )
        for name in names:
            for field in struct_fields:
                if field.name.lower() == name.lower():
                    return Field(field.dataType, (*self.path, field.name), self.base)
        return Field(NullType())

    def at(self, path: str) -> "Field":
        """Resolve a dotted path. Return a missing field if a segment is absent or its parent is not a struct."""
        return reduce(Field.child, path.split("."), self)

    def first(self) -> "Field":
        """Return the first element of an array, or the field itself for any other type."""
        if isinstance(self.data_type, ArrayType):
            return Field(self.data_type.elementType, base=F.get(self.column, 0))
        return self

    def as_text(self) -> Column:
        if self.is_text:
            return self.column
        return (
            to_compact_json(self.column)
            if self.is_nested
            else self.column.cast("string")
        )

    def as_json(self) -> Column:
        """Return a string or nested field as JSON text, or null for any other type."""
        return (
            self.as_text()
            if self.is_text or self.is_nested
            else F.lit(None).cast("string")
        )

    def as_struct(self, keys: Iterable[str]) -> "Field":
        """Return a struct unchanged; otherwise extract ``keys`` from the field's JSON object into a struct."""
        if isinstance(self.data_type, StructType):
            return self
        schema = StructType([StructField(key, StringType()) for key in keys])
        return Field(schema, base=json_fields(self.as_json(), schema.names))

    def as_instant(self, *, date_alone: bool = False) -> Column:
        if isinstance(self.data_type, (TimestampType, NullType)):
            return self.column.cast("timestamp_ltz")
        if isinstance(self.data_type, TimestampNTZType):
            return utc_instant(self.column)
        return instant(self.as_text(), date_alone=date_alone)

    def as_type(self, sql_type: str) -> Column:
        """Cast to string, int, bigint, double, boolean or timestamp_ltz. Invalid values become null."""
        if sql_type == "string":
            return self.as_text()
        if sql_type == "timestamp_ltz":
            return self.as_instant()
        is_numeric_cast = (
            isinstance(self.data_type, NumericType) and sql_type != "boolean"
        )
        if (
            is_numeric_cast
            or not self.exists
            or self.data_type.simpleString() == sql_type
        ):
            return self.column.try_cast(sql_type)
        if sql_type == "boolean":
            return flag(self.as_text())
        return (
            real_number(self.as_text())
            if sql_type == "double"
            else whole_number(self.as_text(), sql_type)
        )
