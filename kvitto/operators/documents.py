"""Conform landed JSON lines into typed bronze columns, labelling bad lines.

Every line gets a ``problem``: NULL when it converts, otherwise
``malformed`` (not a JSON object), ``missing_id`` (no text ``_id.$oid``) or
``bad_value`` (a value that does not convert). Blank lines are flagged and
ignored downstream. One parse of the body per line; nested wrappers are small
texts parsed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvitto import schemas
from kvitto.functions.json import is_json_object, json_text, list_length, wrapped_date, wrapped_oid

MIN_LONG = -(2**63)
# Field that receives the text of a line that is not one JSON object.
CORRUPT = "_corrupt_line"
# Kinds whose JSON type matters: the text "true" is not a boolean.
TYPED = ("decimal", "boolean")
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _long_from_text(text: Column) -> Column:
    """Long from integer text, also accepting an integral decimal like ``5.0``."""
    as_dec = text.try_cast("decimal(38,6)")
    integral = F.when(as_dec == F.floor(as_dec), as_dec.cast("bigint"))
    return F.coalesce(text.try_cast("bigint"), integral)


def _has_value(raw: Column) -> Column:
    """Whether a variant is present, and neither a JSON null nor an empty text."""
    return raw.isNotNull() & ~F.is_variant_null(raw) & (F.coalesce(F.try_variant_get(raw, "$", "string"), F.lit("?")) != "")


def _convert(field: schemas.Field, raw: Column) -> tuple[Column, Column]:
    """(typed value, is_bad) for one bronze field given its raw JSON text or variant."""
    kind = field.kind
    if kind == "text":
        return F.nullif(raw, F.lit("")), F.lit(False)
    if kind == "decimal":
        text = F.when(F.schema_of_variant(raw) == "STRING", raw.cast("string"))
        plain = text.isNull() | text.rlike(PLAIN_DECIMAL)
        value = F.when(plain, F.try_variant_get(raw, "$", schemas.DEC))
        # Variants read booleans as numbers; only numbers and texts count here.
        wrong = F.schema_of_variant(raw) == "BOOLEAN"
        return F.when(~wrong, value), _has_value(raw) & (wrong | value.isNull())
    if kind == "date":
        inner = wrapped_date(raw)
        value = _long_from_text(inner)
        not_wrapper = ~raw.startswith("{") | inner.isNull() & ~raw.contains('"$date":')
        bad = raw.isNotNull() & (not_wrapper | (inner.isNotNull() & value.isNull()))
        return value, bad
    if kind == "boolean":
        value = F.when(F.schema_of_variant(raw) == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
        return value, _has_value(raw) & value.isNull()
    if kind == "list":
        n = list_length(raw)
        value = F.when(raw.isNull() | (n == 0), F.lit("[]")).otherwise(raw)
        return value, raw.isNotNull() & n.isNull()
    if kind in ("ref_oid", "ref_name"):
        not_object = raw.isNotNull() & ~raw.startswith("{")
        if kind == "ref_oid":
            ref_id = json_text(raw, "$id")
            value = wrapped_oid(ref_id)
            return value, not_object | (ref_id.isNotNull() & value.isNull())
        return F.nullif(json_text(raw, "$ref"), F.lit("")), not_object
    raise ValueError(f"unknown field kind {kind}")


def conform_lines(lines: DataFrame, collection: str, keep_body: bool = False) -> DataFrame:
    """Typed bronze columns plus lineage, ``blank`` and ``problem`` per line.

    ``lines`` has the landed columns ``src_file, line_no, landed_at, body``.
    The body is kept only for failing lines unless ``keep_body`` is set.
    """
    fields = schemas.FIELDS[collection]
    keys = {f.key: "variant" if f.kind in TYPED else "string" for f in fields}
    raw_schema = ", ".join(f"`{k}` {t}" for k, t in sorted(keys.items())) + f", `{CORRUPT}` string"
    raw = F.from_json("body", raw_schema, {"columnNameOfCorruptRecord": CORRUPT})
    parsed = lines.select(
        "src_file", "line_no", "landed_at", "body",
        F.col("body").rlike(r"^\s*$").alias("blank"), raw.alias("_raw"),
    ).withColumn("_is_object", F.col("_raw").isNotNull() & F.col(f"_raw.{CORRUPT}").isNull() & is_json_object(F.col("body")))
    typed, bad_flags = [], []
    for field in fields:
        raw = F.col("_raw")[field.key]
        if field.kind == "oid":
            typed.append(wrapped_oid(raw).alias(field.name))
            continue
        value, bad = _convert(field, raw)
        typed.append(value.cast(field.spark_type).alias(field.name))
        bad_flags.append(F.when(bad, F.lit(field.name)))
    bad_fields = F.concat_ws(",", *bad_flags) if bad_flags else F.lit("")
    out = parsed.select("src_file", "line_no", "landed_at", "body", "blank", "_is_object",
                        *typed, bad_fields.alias("_bad_fields"))
    problem = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("_bad_fields") != "", F.lit("bad_value"))
    )
    detail = (
        F.when(problem == "bad_value", F.concat(F.lit("bad_value: "), F.col("_bad_fields")))
        .otherwise(problem)
    )
    body = F.col("body") if keep_body else F.when(problem.isNotNull(), F.col("body"))
    cols = [f.name for f in fields]
    return out.select(
        "src_file", "line_no", "landed_at", "blank",
        problem.alias("problem"), detail.alias("problem_detail"),
        *[F.when(problem.isNull() & ~F.col("blank"), F.col(c)).alias(c) for c in cols],
        body.alias("body"),
    )


def apply_order(collection: str) -> list[Column]:
    """Order in which landed lines apply: file landing order, then within a
    file the greatest ``modifyDate`` (receipts; NULL lowest), then line."""
    order = [F.col("_landed_at"), F.col("_src_file")]
    if collection == "receipts":
        order.append(F.coalesce(F.col("modifyDate"), F.lit(MIN_LONG)))
    order.append(F.col("_line_no"))
    return order


def with_lineage(conformed: DataFrame) -> DataFrame:
    """Rename the landed columns of conformed lines to bronze lineage names."""
    return (conformed.withColumnRenamed("landed_at", "_landed_at")
            .withColumnRenamed("src_file", "_src_file")
            .withColumnRenamed("line_no", "_line_no"))
