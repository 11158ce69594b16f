"""Typed field access on JSON bodies, via Spark's Variant type.

``try_parse_json`` turns a body into a Variant (NULL when it is not valid
JSON), and ``schema_of_variant`` tells a JSON number from a numeric string, so
each field can be checked against its declared form without a Python UDF.

Fields are typed in staged projections: the field's Variant, then its kind and
text, then the typed value. Spark keeps those stages apart (it does not inline
a non-trivial expression that a later stage uses several times), so each
lookup runs once per row and the generated code stays small. A filter on the
result would undo that: Spark moves filters down and writes every stage out in
them, which parses a body hundreds of times. The typed fields therefore leave
as one struct through ``inline``, which filters do not pass.

A double may be a number or a numeric string, so its text alone decides. All
such fields of a body are read as text in one pass, without a Variant each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_KINDS = ["DOUBLE", "FLOAT"]
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# A decimal number as text: sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


# What may stand before a JSON value.
JSON_SPACE = " \t\n\r\ufeff"


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # "string", "int" (32-bit), "long" (64-bit) or "double"
    required: bool = True


def parse_body(body: Column) -> Column:
    return F.try_parse_json(body)


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def present_col(name: str) -> str:
    return f"_present_{name}"


def mistyped_col(name: str) -> str:
    return f"_mistyped_{name}"


def _typed_sql(spec: FieldSpec) -> str:
    """SQL for the typed value of one field, from its staged Variant (_r), kind (_k) and text (_s)."""
    k, t, r = f"`_k_{spec.name}`", f"`_s_{spec.name}`", f"`_r_{spec.name}`"
    ints = ", ".join(f"'{x}'" for x in INT_KINDS)
    floats = ", ".join(f"'{x}'" for x in FLOAT_KINDS)
    numeric = f"({k} IN ({ints}) OR {k} LIKE 'DECIMAL%')"
    number = f"try_variant_get({r}, '$', 'double')"
    if spec.kind == "string":
        return f"CASE WHEN {k} = 'STRING' THEN {t} END"
    if spec.kind == "double":
        return f"CASE WHEN trim({t}) RLIKE '{DECIMAL_TEXT}' THEN try_cast(trim({t}) AS DOUBLE) END"
    value = (
        f"CASE WHEN {numeric} AND {t} RLIKE '^-?[0-9]+$' THEN try_cast({t} AS BIGINT) "
        f"WHEN {k} IN ({floats}) AND {number} = floor({number}) AND abs({number}) < 9.2e18 THEN CAST({number} AS BIGINT) "
        f"WHEN {k} = 'STRING' AND trim({t}) RLIKE '{INTEGER_TEXT}' THEN try_cast(trim({t}) AS BIGINT) END"
    )
    if spec.kind == "int":
        return f"CASE WHEN ({value}) BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST(({value}) AS INT) END"
    return value


def add_typed_fields(df: DataFrame, body: str, specs: list[FieldSpec]) -> DataFrame:
    """Adds ``is_object`` and, per field, its typed value plus present and mistyped flags.

    A field is present when its key holds a non-null value, and mistyped when
    present but not of its declared form; its value is NULL in both other cases.
    Each stage is one projection written as SQL expressions.
    """
    keep = [f"`{c}`" for c in df.columns]
    texts, variants = [s for s in specs if s.kind == "double"], [s for s in specs if s.kind != "double"]
    staged = df.selectExpr(*keep, f"try_parse_json(`{body}`) AS _v")
    # Valid JSON that opens with a brace is an object; its schema would take another pass over all its fields.
    staged = staged.selectExpr("*", f"(_v IS NOT NULL AND startswith(ltrim('{JSON_SPACE}', `{body}`), '{{')) AS _object")
    if texts:
        form = ", ".join(f"`{s.name}` STRING" for s in texts)
        staged = staged.selectExpr("*", f"from_json(CASE WHEN _object THEN `{body}` END, '{form}') AS _texts")
    staged = staged.selectExpr(
        "*",
        *[f"_texts.`{s.name}` AS `_s_{s.name}`" for s in texts],
        *[f"try_variant_get(_v, '$.{s.name}', 'variant') AS `_r_{s.name}`" for s in variants],
    )
    staged = staged.selectExpr(
        "*",
        *[f"schema_of_variant(`_r_{s.name}`) AS `_k_{s.name}`" for s in variants],
        *[f"try_variant_get(`_r_{s.name}`, '$', 'string') AS `_s_{s.name}`" for s in variants],
    )
    staged = staged.selectExpr("*", *[f"{_typed_sql(s)} AS `_t_{s.name}`" for s in specs])
    out = ["_object AS is_object"]
    for s in specs:
        present = f"(`_s_{s.name}` IS NOT NULL)" if s in texts else f"(`_k_{s.name}` IS NOT NULL AND `_k_{s.name}` <> 'VOID')"
        out += [
            f"CASE WHEN {present} THEN `_t_{s.name}` END AS `{s.name}`",
            f"{present} AS `{present_col(s.name)}`",
            f"({present} AND `_t_{s.name}` IS NULL) AS `{mistyped_col(s.name)}`",
        ]
    return staged.selectExpr(*keep, f"inline(array(struct({', '.join(out)})))")
