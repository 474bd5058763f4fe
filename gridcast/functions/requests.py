"""Decoding prediction requests: JSON text holding series_id, year, round
and upload, bare or as a JSON string under ``body``.

Parsing uses Spark's VARIANT functions, which keep the JSON type of every
field, so a quoted number ("7") is told apart from 7, 7.5 or true without
any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_SEASON = 2026
_INTEGER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT)$"  # 1.0 is a decimal


def decode_requests(df: DataFrame, payload: str = "payload", default_year: int = CURRENT_SEASON) -> DataFrame:
    """Adds ``valid``, ``series_id``, ``year``, ``round``, ``upload`` and
    ``error`` (null when valid) to each request row."""
    top = F.expr(f"try_parse_json({payload})")
    d = df.withColumn("_top", top)
    body_is_text = F.expr("schema_of_variant(variant_get(_top, '$.body'))") == "STRING"
    d = d.withColumn(
        "_req",
        F.when(body_is_text, F.expr("try_parse_json(variant_get(_top, '$.body', 'string'))")).otherwise(
            F.col("_top")
        ),
    )
    is_object = F.expr("schema_of_variant(_req)").startswith("OBJECT")
    d = d.withColumn("_ok_json", F.col("_req").isNotNull() & F.coalesce(is_object, F.lit(False)))

    def typ(name: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(_req, '$.{name}'))")

    def text(name: str) -> Column:
        return F.expr(f"variant_get(_req, '$.{name}', 'string')")

    def integer(name: str) -> Column:
        t = typ(name)
        as_int = F.when(t.rlike(_INTEGER_TYPE), text(name).try_cast("int")).when(
            (t == "STRING") & text(name).rlike(r"^[0-9]+$"), text(name).try_cast("int")
        )
        return as_int

    def present(name: str) -> Column:
        return F.coalesce(~typ(name).isin("VOID", "NULL"), F.lit(False))

    d = d.withColumns(
        {
            "series_id": integer("series_id"),
            "round": integer("round"),
            "_year_given": present("year"),
            "_year": integer("year"),
            "_upload_given": present("upload"),
            "_upload_bool": F.when(typ("upload") == "BOOLEAN", text("upload") == "true"),
        }
    )
    d = d.withColumns(
        {
            "year": F.when(F.col("_year_given"), F.col("_year")).otherwise(
                F.when(F.col("_ok_json"), F.lit(default_year))
            ),
            "upload": F.when(F.col("_upload_given"), F.col("_upload_bool")).otherwise(
                F.when(F.col("_ok_json"), F.lit(True))
            ),
        }
    )
    problems = F.concat_ws(
        "; ",
        F.when(~F.col("_ok_json"), F.lit("payload is not a JSON object")),
        F.when(F.col("_ok_json") & F.col("series_id").isNull(), F.lit("series_id missing or not an integer")),
        F.when(F.col("_ok_json") & F.col("round").isNull(), F.lit("round missing or not an integer")),
        F.when(F.col("_ok_json") & F.col("_year_given") & F.col("_year").isNull(), F.lit("year is not an integer")),
        F.when(
            F.col("_ok_json") & F.col("_upload_given") & F.col("_upload_bool").isNull(),
            F.lit("upload is not a boolean"),
        ),
    )
    d = d.withColumn("error", F.when(problems != "", problems))
    return d.withColumn("valid", F.col("error").isNull()).drop(
        "_top", "_req", "_ok_json", "_year_given", "_year", "_upload_given", "_upload_bool"
    )
