"""Jobs that keep tables: reruns change nothing and the stored tables match the pure queries."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from granary.plans import queries as q
from granary.plans.warehouse import (
    load_indicators,
    load_prices,
    warehouse_monthly_refresh,
)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landed(folder: str, source: str, table: str, change) -> str:
    """A folder with one landed table changed row by row, and the countries."""
    for name in ("countries", table):
        rows = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name == table:
            rows = pa.Table.from_pylist([change(r) for r in rows.to_pylist()], rows.schema)
        pq.write_table(rows, os.path.join(folder, f"{name}.parquet"))
    return folder


def test_history_run_by_run_equals_direct_query(spark, sf0001):
    from granary.plans.warehouse import rebuild_indicator_history

    root = tempfile.mkdtemp(prefix="granary-hist-")
    cols = ["snap_id", "time", "country_code", "indicator_code", "indicator_name", "value", "valid_from", "valid_to"]
    rebuilt = rebuild_indicator_history(spark, sf0001, root).select(*cols)
    assert _same(rebuilt, q.indicator_snapshot_history(spark, sf0001).select(*cols))
