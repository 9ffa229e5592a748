"""Parsers without a SQL statement, checked against plain Python parsing of the same rows."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tessera.plans import traffic
from tessera.sources.flow_log import FLOW_FIELDS


@pytest.fixture(scope="module")
def broker_rows(medium_dir):
    return pq.read_table(os.path.join(medium_dir, "broker_messages.parquet")).to_pylist()


def test_traffic_to_json_matches_python(spark, medium_dir):
    got = [(r.line, json.loads(r.json)) for r in traffic.traffic_to_json(spark, medium_dir).collect()]
    lines = pq.read_table(os.path.join(medium_dir, "flow_log.parquet")).column("line").to_pylist()
    expected = [(ln, dict(zip(FLOW_FIELDS, ln.split("\t")))) for ln in lines]
    key = lambda x: (x[0], json.dumps(x[1], sort_keys=True))
    assert sorted(got, key=key) == sorted(expected, key=key)


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(str(v).strip())
    except ValueError:
        return None
