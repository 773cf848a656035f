"""Strict decoding of JSON-lines text into typed records.

Lines are parsed once into Spark's VARIANT type, which keeps the JSON type
of every value, so a field declared as text only accepts a JSON string and
an integer field only a JSON integer (or a string of decimal digits).

The work is staged in three projections (parse, inspect each key, decide)
so that each line is parsed once and each key looked up once; written as
one nested expression, the optimizer would inline the parse into every
field.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import DIGITS_ONLY

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def decode_json_lines(df: DataFrame, column: str, fields: Mapping[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a JSON-lines text column.

    ``fields`` maps each known key to ``"string"`` or ``"int"``.  Returns
    ``keep`` columns, ``line`` (the text), ``accepted`` and one column per
    known key.  ``accepted`` is true when the line is exactly one JSON object
    (standard JSON, double quotes only) and every known key that is present
    has an acceptable value; a key's column is null when it is missing or
    JSON null.  Unknown keys are ignored and ``{}`` is a record of nulls."""
    for kind in fields.values():
        if kind not in ("string", "int"):
            raise ValueError(f"unknown field kind {kind!r}")
    # The parser stops after the first complete value and ignores what
    # follows, so the line is parsed inside brackets: text after the object
    # then either breaks the array or becomes a second element.  The array
    # can still close early on a ']' inside the line; such lines are parsed
    # once more with ',null' before the closing bracket.  Both parses share
    # the text up to the end of the line, so an early close gives the same
    # array in both, which cannot have one element and two at once.
    text = F.col(column)
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    with_null = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(",null]"))))
    parsed = df.select(
        *keep, text.alias("line"), F.try_parse_json(wrapped).alias("__v"), with_null.alias("__w")
    )

    inspected = parsed.select(
        *keep,
        "line",
        F.schema_of_variant(F.try_variant_get("__v", "$[0]", "variant")).alias("__top"),
        F.schema_of_variant(F.try_variant_get("__v", "$[1]", "variant")).alias("__more"),
        F.schema_of_variant(F.try_variant_get("__w", "$[1]", "variant")).alias("__null_second"),
        F.schema_of_variant(F.try_variant_get("__w", "$[2]", "variant")).alias("__null_third"),
        *[
            F.schema_of_variant(F.try_variant_get("__v", f"$[0].{k}", "variant")).alias(f"__kind_{k}")
            for k in fields
        ],
        *[F.try_variant_get("__v", f"$[0].{k}", "string").alias(f"__text_{k}") for k in fields],
        *[
            F.try_variant_get("__v", f"$[0].{k}", "int").alias(f"__int_{k}")
            for k, kind in fields.items()
            if kind == "int"
        ],
    )

    # One object and nothing after it; the text must also end with that
    # object's closing brace.
    closes_at_end = ~F.col("line").contains("]") | (
        (F.col("__null_second") == F.lit("VOID")) & F.col("__null_third").isNull()
    )
    ok = (
        F.coalesce(F.col("__top").startswith("OBJECT"), F.lit(False))
        & F.col("__more").isNull()
        & F.coalesce(closes_at_end, F.lit(False))
        & F.coalesce(F.rtrim(F.col("line"), F.lit(" \t\r\n")).endswith("}"), F.lit(False))
    )
    values = []
    for k, kind in fields.items():
        jk = F.col(f"__kind_{k}")
        absent = jk.isNull() | (jk == F.lit("VOID"))
        text = F.col(f"__text_{k}")
        if kind == "string":
            ok = ok & (absent | (jk == F.lit("STRING")))
            values.append(F.when(~absent, text).alias(k))
        else:
            as_number = F.when(jk.isin(*_INTEGER_KINDS), F.col(f"__int_{k}"))
            as_text = F.when((jk == F.lit("STRING")) & text.rlike(DIGITS_ONLY), text.try_cast("int"))
            value = F.coalesce(as_number, as_text)
            ok = ok & (absent | value.isNotNull())
            values.append(F.when(~absent, value).alias(k))
    return inspected.select(*keep, "line", ok.alias("accepted"), *values)


def rows_where(df: DataFrame, condition: str, columns) -> DataFrame:
    """The given columns of the rows where the boolean column ``condition``
    is true.

    Written as a generator over a one-element (or empty) array instead of a
    filter: a filter would be pushed below the staged projections of
    :func:`decode_json_lines`, and rewriting it in terms of the parse would
    repeat the parse once per key check."""
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(F.col(condition), F.array(row)).otherwise(F.array())))
