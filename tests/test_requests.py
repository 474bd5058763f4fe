"""Decoding prediction requests, and answering them as a stream."""

import pytest

from gridcast.functions.requests import decode_requests

# Made-up request payloads for the test, including broken ones.
PAYLOADS = [
    (1, '{"series_id": 1, "year": 2025, "round": 3}'),
    (2, '{"series_id": 1, "year": 2025, "round": "7", "upload": false}'),
    (3, '{"body": "{\\"series_id\\": 2, \\"round\\": 4}", "headers": {}}'),
    (4, '{"series_id": 1, "year": 2025}'),
    (5, '{"series_id": 1, "year": 2025, "round": 7.5}'),
    (6, '{"series_id": 1, "round": 2, "upload": "yes"}'),
    (7, '{"series_id": 1, "round": 2, "note": "' + "x" * 5000 + '"'),
    (8, '{"series_id": "01", "year": "2024", "round": 1, "extra": [1, 2]}'),
    (9, '{"series_id": 1, "year": true, "round": 1}'),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame(PAYLOADS, "request_id long, payload string")
    return {r["request_id"]: r for r in decode_requests(df).collect()}


def test_valid_requests(decoded):
    r = decoded[1]
    assert (r["valid"], r["series_id"], r["year"], r["round"], r["upload"], r["error"]) == (True, 1, 2025, 3, True, None)
    r = decoded[2]
    assert (r["valid"], r["round"], r["upload"]) == (True, 7, False)
    r = decoded[3]
    assert (r["valid"], r["series_id"], r["year"], r["round"]) == (True, 2, 2026, 4)
    r = decoded[8]
    assert (r["valid"], r["series_id"], r["year"], r["round"]) == (True, 1, 2024, 1)


def test_invalid_requests_keep_what_parsed(decoded):
    for rid in (4, 5, 6, 7, 9):
        assert decoded[rid]["valid"] is False and decoded[rid]["error"]
    assert decoded[4]["series_id"] == 1 and decoded[4]["round"] is None
    assert decoded[5]["round"] is None
    assert decoded[6]["upload"] is None and decoded[6]["round"] == 2
    assert decoded[7]["series_id"] is None
    assert decoded[9]["year"] is None
