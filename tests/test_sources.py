"""Stored copies read back unchanged; versioned tables expose only complete versions."""

from gridcast.sources.tables import VersionedTable, read_csv, write_csv


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    # Invented values chosen to break naive CSV handling.
    rows = [
        (1, "", " padded ", None, 0.1 + 0.2),
        (2, 'comma, "quote"', "Pórt-Azul ŁÓDŹ", "\\N-like", 1e-300),
        (3, "x" * 5000, "tab\there", "", None),
    ]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d double")
    path = str(tmp_path / "copy")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    missing = read_csv(spark, str(tmp_path / "absent"), df.schema)
    assert missing.columns == df.columns and missing.count() == 0


def test_versions_are_immutable_and_newest_complete_wins(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read(spark.range(1).schema) is None
    v1 = table.write(spark.range(3))
    v2 = table.write(spark.range(5))
    (tmp_path / "t" / "version=00000009").mkdir()  # an unfinished write: no commit marker
    assert (v1, v2) == (1, 2)
    assert table.latest_version() == 2
    assert table.read(spark.range(1).schema).count() == 5
    assert table.read(spark.range(1).schema, version=1).count() == 3
