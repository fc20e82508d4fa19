"""Listener reports against the equivalent SQL."""

import datetime

import duckdb
import pytest

from playmart.plans import listeners


def _rows(rows):
    same = lambda v: round(v, 6) if isinstance(v, float) else v.isoformat() if isinstance(v, datetime.date) else v
    return sorted((tuple(same(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job, sql", [
    (listeners.upgrade_funnel_job, listeners.UPGRADE_FUNNEL_SQL),
    (listeners.listener_recap_job, listeners.LISTENER_RECAP_SQL),
    (listeners.shared_accounts_job, listeners.SHARED_ACCOUNTS_SQL),
])
def test_report_matches_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for name in ("listen_log", "subscriber_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = _rows(con.execute(sql).fetchall())
    assert want and _rows(job(spark, folder).collect()) == want
