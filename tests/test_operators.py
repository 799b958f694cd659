"""General operators on small tables made up for the tests."""

import random

import pytest

from civicload.operators.constraints import check_primary_key
from civicload.operators.dedup import number_large_groups, number_rows
from civicload.plans.entities import resolve_place_entities
from civicload.sources.publish import new_folder


@pytest.mark.parametrize("groups", [1, 3, 400])
def test_numbers_of_large_groups_equal_row_number(spark, groups):
    pick = random.Random(groups)
    rows = [(pick.choice([None, *range(groups)]) if groups > 1 else 7, pick.choice([None, n]), n) for n in range(2000)]
    df = spark.createDataFrame(rows, "g int, v int, n int")
    got = number_large_groups(df, ["g"], ["v", "n"], "place", parts=8)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in number_rows(df, ["g"], ["v", "n"], "place").collect()}


def test_a_single_group_is_spread_over_tasks(spark):
    df = spark.range(10_000).selectExpr("1 as g", "id")
    got = number_large_groups(df, ["g"], ["id"], "place", parts=8)
    assert got.filter("place <> id + 1").isEmpty() and got.count() == 10_000
    assert number_large_groups(df.limit(0), ["g"], ["id"]).count() == 0


def test_keys_outside_the_batch_are_not_read(spark):
    folder = new_folder(spark, "keys")
    spark.range(0, 1000, 1, 4).write.parquet(folder)
    stored = spark.read.parquet(folder)
    batch = spark.createDataFrame([(None,), (990,), (2000,), (2000,)], "id long")
    found = check_primary_key(batch, "id", existing=stored)
    assert {(r.id, r.problem) for r in found.collect()} == {(None, "null"), (990, "stored"), (2000, "repeated")}
    assert "LessThanOrEqual(id,2000)" in found._jdf.queryExecution().executedPlan().toString()
    assert check_primary_key(batch.limit(0), "id", existing=stored).count() == 0


def test_records_of_one_place_are_merged_and_distant_ones_kept(spark):
    schema = "zipcode string, major_city string, state string, county string, lat double, lng double, population_2019 long, population_2010_census long"
    place, other = ("10001", "Aville", "NY", None), ("10002", "Bville", "NY", "B")
    rows = [(*place, 40.0, -74.0, 100, 90), (*place, 40.1, -74.0, 110, None), (*place, None, None, 120, 92), (*place, 44.0, -74.0, 7, 7),
            (*other, 41.0, -75.0, None, None)]
    got = {(r.zipcode, r.place_no): (r.records, r.lat, r.population_2019, r.population_2010_census)
           for r in resolve_place_entities(spark.createDataFrame(rows, schema)).collect()}
    far = max(n for z, n in got if z == "10001")
    assert far > 1 and got == {("10001", 1): (3, pytest.approx(40.05), 110, 91), ("10001", far): (1, 44.0, 7, 7), ("10002", 1): (1, 41.0, None, None)}
