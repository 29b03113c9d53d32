"""Decoding of JSON record values into declared, all-nullable columns.

Tolerant decoding keeps every record whose value is a JSON object and sends the rest to a
quarantine. Fields are matched by exact name; a missing field or JSON ``null`` gives NULL.
Each declared field has a kind with precise coercion rules:

``string``
    a JSON string as written (escapes decoded, no trimming); a number or boolean gives its
    literal text; an object or array gives NULL.
``int``
    only a JSON integer within the 32-bit range; ``"7"`` and ``7.0`` give NULL.
``double``
    any JSON number (integers included); strings such as ``"12.50"`` give NULL.

The value is parsed once into a Variant, which keeps JSON types, so each rule is a cheap
built-in expression and the whole decode stays inside whole-stage code generation. Text after the
object makes a value invalid. Of a repeated key, the last value counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "int" or "double"

    @property
    def spark_type(self) -> str:
        return {"string": "string", "int": "int", "double": "double"}[self.kind]


# Declared record schemas of the two topics.
CLICK_FIELDS = (Field("click_id", "string"), Field("user_id", "int"), Field("url", "string"))
ORDER_FIELDS = (
    Field("order_id", "string"),
    Field("customer_id", "int"),
    Field("product_id", "string"),
    Field("price", "double"),
)

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")

_VARIANT = "_value"
_IS_OBJECT = "_is_object"

# The parser ignores text after a complete value, so a value is parsed as the first element of an
# array. This element must be the second and last, which shows that nothing else stood before it.
_END = "end of record value"


def _field_type(name: str) -> Column:
    """Variant type name of a top-level field: NULL when absent, 'VOID' for JSON null."""
    return F.expr(f"schema_of_variant(variant_get({_VARIANT}, '$[0].{name}'))")


def _number_text(name: str, payload: str, value: Column) -> Column:
    """A field's number as written: the last number under that name with the parsed value."""
    written = F.regexp_extract_all(F.col(payload), F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda text: text.try_cast("double") == value)
    return F.try_element_at(same, F.lit(-1))


def _decoded(field: Field, payload: str) -> Column:
    path = f"'$[0].{field.name}'"
    typ = _field_type(field.name)
    is_decimal = typ.startswith("DECIMAL")
    if field.kind == "string":
        literal = F.expr(f"to_json(variant_get({_VARIANT}, {path}))")
        number = F.expr(f"try_variant_get({_VARIANT}, {path}, 'double')")
        return (
            F.when(typ == "STRING", F.expr(f"variant_get({_VARIANT}, {path}, 'string')"))
            .when(typ.isin(*_INTEGRAL, "BOOLEAN"), literal)
            .when(typ.isin("FLOAT", "DOUBLE") | is_decimal, F.coalesce(_number_text(field.name, payload, number), literal))
        )
    if field.kind == "int":
        return F.when(typ.isin(*_INTEGRAL), F.expr(f"try_variant_get({_VARIANT}, {path}, 'int')"))
    if field.kind == "double":
        numeric = typ.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | is_decimal
        return F.when(numeric, F.expr(f"try_variant_get({_VARIANT}, {path}, 'double')"))
    raise ValueError(f"unknown field kind {field.kind!r}")


def _json_object_flag(payload: str) -> Column:
    """True when the whole value parsed and its first non-blank character opens an object."""
    first = F.regexp_extract(F.col(payload), r"^[ \t\r\n]*(.)", 1)
    alone = F.expr(f"try_variant_get({_VARIANT}, '$[1]', 'string')") == _END
    return alone & F.expr(f"variant_get({_VARIANT}, '$[2]') IS NULL") & (first == F.lit("{"))


def with_parsed_value(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed Variant and an is-object flag (NULL or invalid JSON gives false)."""
    # Without this setting, the parser takes an object that repeats a key for invalid.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    alone = F.concat(F.lit("["), F.col(payload), F.lit(f',"{_END}"]'))
    return df.withColumn(_VARIANT, F.try_parse_json(alone)).withColumn(
        _IS_OBJECT, F.coalesce(_json_object_flag(payload), F.lit(False))
    )


def decode_columns(fields, payload: str = "payload") -> list[Column]:
    return [_decoded(f, payload).cast(f.spark_type).alias(f.name) for f in fields]


def field_checks(fields, payload: str = "payload") -> tuple[Column, Column]:
    """(type error, missing field) flags over the declared fields of a parsed object.

    A type error is a field that is present and not JSON null, yet decodes to NULL. A
    missing field is one that is absent or JSON null.
    """
    type_error = F.lit(False)
    missing = F.lit(False)
    for f in fields:
        typ = _field_type(f.name)
        present = typ.isNotNull() & (typ != "VOID")
        type_error = type_error | (present & _decoded(f, payload).isNull())
        missing = missing | ~present
    return type_error, missing


def decode_records(records: DataFrame, fields, keep: list[str], payload: str = "payload") -> DataFrame:
    """Decode the objects among ``records``; other values are dropped.

    ``keep`` lists record columns copied next to the decoded fields.
    """
    parsed = with_parsed_value(records, payload)
    return parsed.where(F.col(_IS_OBJECT)).select(*keep, *decode_columns(fields, payload))


def quarantine_records(records: DataFrame, keep: list[str], payload: str = "payload") -> DataFrame:
    """Records whose value is NULL, not JSON, or JSON that is not an object."""
    parsed = with_parsed_value(records, payload)
    return parsed.where(~F.col(_IS_OBJECT)).select(*keep, F.col(payload).alias("raw_value"))


def decode_with_flag(records: DataFrame, fields, keep: list[str], payload: str = "payload") -> DataFrame:
    """Every record with its decoded fields (NULL when undecodable) and a ``decodable`` flag."""
    parsed = with_parsed_value(records, payload)
    obj = F.col(_IS_OBJECT)
    cols = [F.when(obj, c).alias(f.name) for c, f in zip(decode_columns(fields, payload), fields)]
    return parsed.select(*keep, *cols, obj.alias("decodable"))


def decode_strict(records: DataFrame, fields, keep: list[str], payload: str = "payload") -> DataFrame:
    """Decode with parse errors not ignored: the first record that is not a JSON object fails the job."""
    parsed = with_parsed_value(records, payload)
    bad = F.concat(
        F.lit("record is not a well-formed JSON object: partition "),
        F.coalesce(F.col("log_partition").cast("string"), F.lit("?")),
        F.lit(" offset "),
        F.coalesce(F.col("log_offset").cast("string"), F.lit("?")),
    )
    ok = F.when(~F.col(_IS_OBJECT), F.raise_error(bad)).otherwise(F.lit(True))
    return parsed.where(ok).select(*keep, *decode_columns(fields, payload))
