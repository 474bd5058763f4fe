"""Every query with a DuckDB statement returns exactly what the statement
returns, over the same landed tables."""

import os

import pytest

from gridcast.plans import oracles
from tests.compare import check, duck
from tests.registry import JOBS

KEY_ORDER = [
    "model", "series_id", "year", "round", "session", "driver_abbr", "driver", "lap_number",
    "driver_number", "column", "value", "request_id", "feature", "copy",
]


STATEMENTS = oracles.statements()


@pytest.fixture(scope="module")
def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement(spark, folders, name):
    job = JOBS[name]
    for folder in folders:
        df = job(spark, folder)
        key = [c for c in KEY_ORDER if c in df.columns]
        problems = check(df, duck(folder), STATEMENTS[name], key)
        assert not problems, f"{name} at {folder}: " + "\n".join(problems[:10])
