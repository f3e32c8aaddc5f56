"""External Avro record schemas that define the columns, column order and defaults of a wide table."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormcell.functions.sql import literal, quoted
from stormcell.sources.filesystem import Location
from stormcell.sources.tables import read_table

# Mapping from Avro primitive types to Spark SQL types.
SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
}


class SchemaError(ValueError):
    """Raised when a schema is missing, invalid or incompatible with the table."""


@dataclass(frozen=True)
class Field:
    name: str
    spark_type: str
    nullable: bool
    has_default: bool
    default: Any = None

    @classmethod
    def parse(cls, avro_field: Mapping[str, Any]) -> Field:
        branches = (
            avro_field["type"]
            if isinstance(avro_field["type"], list)
            else [avro_field["type"]]
        )
        type_names = [
            branch["type"] if isinstance(branch, dict) else branch
            for branch in branches
        ]
        non_null_types = [name for name in type_names if name != "null"]
        if len(non_null_types) != 1 or non_null_types[0] not in SPARK_TYPES:
            raise SchemaError(
                f"field {avro_field['name']} is not of one primitive type"
            )
        return cls(
            name=avro_field["name"],
            spark_type=SPARK_TYPES[non_null_types[0]],
            nullable="null" in type_names,
            has_default="default" in avro_field,
            default=avro_field.get("default"),
        )

    @property
    def column(self) -> str:
        """The lowercase column name for this field."""
        return self.name.lower()

    @property
    def fallback(self) -> str:
        """SQL expression for a missing value: the default if set, NULL if nullable, otherwise an error."""
        if self.default is not None:
            value_expr = literal(str(self.default))
        elif self.nullable:
            value_expr = "NULL"
        else:
            value_expr = f"raise_error({literal(f'field {self.name} has no value and no default')})"
        return f"cast({value_expr} AS {self.spark_type})"


@dataclass(frozen=True)
class RecordSchema:
    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, schema_json: str) -> RecordSchema:
        """Parse a flat Avro record schema from JSON."""
        try:
            fields = tuple(map(Field.parse, json.loads(schema_json)["fields"]))
        except (json.JSONDecodeError, KeyError, TypeError) as error:
            raise SchemaError(f"not an Avro record schema: {error!r}") from error
        if len({field.column for field in fields}) != len(fields):
            raise SchemaError("two fields have the same name, ignoring case")
        return cls(fields)

    @property
    def counters(self) -> list[str]:
        """The counter field names (``C`` followed by the counter ID)."""
        return [field.name for field in self.fields if field.name.startswith("C")]

    @property
    def struct(self) -> StructType:
        """The equivalent Spark schema."""
        return StructType.fromDDL(
            ", ".join(f"{quoted(f.column)} {f.spark_type}" for f in self.fields)
        )

    def columns(self, df: DataFrame, keys: Collection[str], *, cast: bool) -> list[str]:
        """Return SQL expressions that project ``df`` onto this schema, filling missing values with defaults.

        Columns are matched case-insensitively. ``keys`` are assumed non-null and get no default. If ``cast``
        is true, columns are cast to the declared types; otherwise they keep their input types. A field with
        no matching column and no default raises ``SchemaError`` before any Spark job runs.
        """
        input_columns = {column.lower(): quoted(column) for column in df.columns}
        select_exprs = []
        for field in self.fields:
            if field.column in input_columns:
                value_expr = input_columns[field.column]
                value_expr = (
                    f"cast({value_expr} AS {field.spark_type})" if cast else value_expr
                )
                value_expr = (
                    value_expr
                    if field.column in keys
                    else f"coalesce({value_expr}, {field.fallback})"
                )
            elif field.has_default:
                value_expr = field.fallback
            else:
                raise SchemaError(f"new field {field.name} has no default")
            select_exprs.append(f"{value_expr} AS {quoted(field.column)}")
        return select_exprs


def read_schema_file(spark: SparkSession, path: str) -> RecordSchema:
    """Read a record schema from an ``.avsc`` file."""
    return RecordSchema.parse(Location(spark, path).read_text())


def read_stored_schema(spark: SparkSession, data_dir: str, name: str) -> RecordSchema:
    """Read the named schema from ``<name>.avsc``, falling back to the ``pm_schemas`` table."""
    if Location(spark, f"{data_dir}/{name}.avsc").exists():
        return read_schema_file(spark, f"{data_dir}/{name}.avsc")
    schema_row = (
        read_table(spark, data_dir, "pm_schemas")
        .filter(f"schema_name = {literal(name)}")
        .first()
    )
    if schema_row is None:
        raise SchemaError(f"no schema is stored under the name {name}")
    return RecordSchema.parse(schema_row.schema_text)
