"""External CSV tables over the dashboard exports, for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.schemas import LEDGER_COLUMNS
from gridcast.sources.exports import latest_export
from gridcast.sources.tables import hadoop_fs

# Table name -> export folder.
TABLES = {
    "predictions": "ledger",
    "feature_importance": "feature_importance",
    "model_accuracy": "scorecard",
}
METRICS = [f"{m}_{k}" for m in ("gbt", "mlp") for k in ("accuracy_cumul", "brier", "brier_cumul", "pos_mae_cumul")]
#: Columns of a table before its first export.
COLUMNS = {
    "ledger": LEDGER_COLUMNS,
    "feature_importance": ["feature", "importance_gbt", "importance_mlp", "trained_at"],
    "scorecard": [*LEDGER_COLUMNS, "race_label", *METRICS],
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def declare_tables(spark: SparkSession, exports: str, database: str | None = None) -> DataFrame:
    """CREATE TABLE IF NOT EXISTS for each export, with the columns read from
    the newest export's header (all text). Declaring again changes nothing but the
    location, which follows the newest export. Returns one row per table with its location, column count and row count."""
    rows = []
    for table, folder in TABLES.items():
        path = latest_export(spark, f"{exports}/{folder}")
        if path is None:  # nothing exported yet: an empty table
            path = f"{exports}/{folder}/none"
            fs, empty = hadoop_fs(spark, path)
            fs.mkdirs(empty)
            columns = COLUMNS[folder]
        else:
            columns = spark.read.option("header", True).csv(path).columns
        name = f"{_quote(database)}.{_quote(table)}" if database else _quote(table)
        ddl = ", ".join(f"{_quote(c)} STRING" for c in columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
            f"OPTIONS (header 'true', escape '\"') LOCATION '{path}'"
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        n = spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"]
        rows.append((table, path, len(columns), int(n)))
    return spark.createDataFrame(rows, "table_name string, location string, columns int, row_count bigint").withColumn(
        "declared", F.lit(True)
    )
