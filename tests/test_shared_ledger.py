"""One ledger with several writers: nothing is lost, and old news changes nothing."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from gridcast.plans import ledger as jobs
from gridcast.plans.base import RaceData
from gridcast.schemas import struct
from gridcast.sources.tables import SharedTable, create_exclusively

RACE = ["series_id", "year", "round"]
WHEN = "2026-01-01T00:00:00+00:00"


def rows(df):
    return sorted(map(str, df.collect()))


def test_one_of_many_writers_creates_a_file(spark, tmp_path):
    path = str(tmp_path / "entries" / "00000001")
    with ThreadPoolExecutor(8) as threads:
        won = list(threads.map(lambda k: create_exclusively(spark, path, str(k)), range(8)))
    assert won.count(True) == 1 and open(path).read() == str(won.index(True))


def test_writers_at_once_lose_nothing(spark, tmp_path):
    table = SharedTable(spark, str(tmp_path / "t"), struct("k int"))
    with ThreadPoolExecutor(4) as threads:
        list(threads.map(lambda k: table.change(lambda old: old.union(spark.range(k, k + 1).select(F.col("id").cast("int")))), range(6)))
    assert sorted(r["k"] for r in table.read().collect()) == list(range(6)) and table.newest() == 6


def test_long_update_numbers_stay_apart(spark, sf0001, tmp_path):
    # Picks made up for the test.
    first, store = RaceData(spark, sf0001).landed.pick_updates.limit(1), str(tmp_path / "ledger")
    for number, name in [(9_007_199_254_740_993_001, "NEW"), (9_007_199_254_740_993_000, "OLD")]:
        jobs.upsert(spark, store, first.withColumns({"update_id": F.lit(number), "predicted_winner_gbt": F.lit(name)}))
    assert jobs.read_ledger(spark, store).first()["predicted_winner_gbt"] == "NEW"
