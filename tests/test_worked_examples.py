"""Reports on a few made-up rows whose results were worked out by hand."""

from datetime import date, datetime

import pytest

from civicload.plans import complaints as cp
from civicload.plans import reports as rp


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_versions_of_a_complaint(spark):
    fields = "source_file string, line_no int, complaint_id string, company string, company_response_to_consumer string"
    raw = spark.createDataFrame([
        ("jan.zip", 1, "7", "Acme", "In progress"),
        ("feb.zip", 1, "7.0", "Acme", "In progress"),   # no change: the same version
        ("mar.zip", 1, "7", "Acme", "Closed"),
        ("mar.zip", 2, "7", "Acme", "Closed with relief"),  # of one landing the last line counts
        ("apr.zip", 1, "7", "Acme", "In progress"),     # an old value that returns is a new version
        ("apr.zip", 2, "x", "Acme", "Closed"),          # no usable id
    ], fields).selectExpr("*", *[f"'a' as {c}" for c in ("product", "issue", "state", "submitted_via")], "'2024-01-05' as date_received")
    months = [datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    landed = spark.createDataFrame(list(zip(("jan.zip", "feb.zip", "mar.zip", "apr.zip"), months)), "path string, landed_at timestamp")
    got = cp.complaint_history(raw, landed).select("id", "version", "company_response", "valid_from", "valid_to")
    assert _rows(got) == [
        (7, 1, "In progress", months[0], months[2]), (7, 2, "Closed with relief", months[2], months[3]), (7, 3, "In progress", months[3], None)]


def test_missing_states_come_from_the_zip_code(spark):
    profiles = spark.createDataFrame([
        ("10001", "NY"), ("10001", "NY"), ("10001", "NJ"), ("10002", "NJ"), ("10002", "NJ"), ("10002", None), ("20001", "VA"), ("20001", "MD"),
    ], "zipcode string, state string")
    current = spark.createDataFrame([
        (1, " tx", "10001"), (2, None, "10001"), (3, None, "100XX"), (4, None, "10009"), (5, None, "20001"), (6, None, "1000"),
        (7, None, "99999"), (8, None, None), (9, None, "10001\n"),
    ], "id int, state string, raw_zip_code string")
    assert _rows(rp.fill_missing_states(current, profiles)) == [
        (1, " tx", "complaint"), (2, "NY", "zip"), (3, "NJ", "zip3"), (4, "NJ", "zip3"), (5, "MD", "zip"), (6, None, None),
        (7, None, None), (8, None, None), (9, None, None)]


def test_open_complaints_at_the_end_of_a_day(spark):
    complaints = spark.createDataFrame([
        (1, "Acme", date(2024, 1, 1)), (2, "Acme", date(2024, 1, 1)), (3, "Acme", date(2024, 1, 3)), (4, "Bank", date(2024, 1, 2)),
        (5, "nan", date(2024, 1, 2)), (6, "Bank", None), (7, "Bank", date(2024, 1, 9)),
    ], "id long, company string, date_received date")
    responses = spark.createDataFrame([
        (1, "Acknowledged", datetime(2024, 1, 1, 9)), (1, "Closed", datetime(2024, 1, 3, 23, 59)), (1, "Closed", datetime(2024, 1, 5)),
        (2, "In progress", datetime(2024, 1, 2)), (3, "Closed", datetime(2023, 12, 30)),  # answered before it opened
        (4, "Acknowledged", datetime(2024, 1, 2)), (5, "Closed", datetime(2024, 1, 2)), (6, "Closed", datetime(2024, 1, 2)),
    ], "complaint_id long, response string, event_time timestamp")
    assert _rows(rp.daily_open_complaints_by_company(complaints, responses)) == [
        ("Acme", date(2024, 1, 1), 2, 0, 2), ("Acme", date(2024, 1, 3), 1, 2, 1), ("Bank", date(2024, 1, 2), 1, 0, 1)]


def test_complaints_near_a_place(spark):
    # Along a meridian one degree is 111.19 km: the first two places are 44.5 km apart, the third is 55.6 km from the second.
    places = spark.createDataFrame([
        (10001, 1, 40.0, -74.0, 1000), (10002, 1, 40.4, -74.0, 3000), (10003, 1, 40.9, -74.0, None), (10003, 2, 40.0, -74.0, 9),
        (10004, 1, 0.0, 0.0, 50),
    ], "zipcode int, RowID int, lat double, lng double, population_2019 long")
    current = spark.createDataFrame(
        [(1, "10001"), (2, "10001"), (3, "10002"), (4, "10003"), (5, "10004"), (6, "100XX"), (7, None)], "id int, raw_zip_code string")
    assert _rows(rp.complaint_density_by_place(current, places)) == [
        (10001, 3, 4000, pytest.approx(75.0)), (10002, 3, 4000, pytest.approx(75.0)), (10003, 1, None, None)]
    wide = {r.zipcode: r.complaints for r in rp.complaint_density_by_place(current, places, radius_km=60.0).collect()}
    assert wide == {10001: 3, 10002: 4, 10003: 2}
