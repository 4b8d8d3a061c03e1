"""Queries on the command log and the store against plain SQL run by DuckDB.

The SQL states the same results independently (string splitting, windows over
each subscriber and criterion, regular expressions), so agreement checks the
DataFrame plans, not a shared helper.
"""

import collections
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tagtally.operators.commands import INVALID_COMMANDS_SQL, PARSE_COMMANDS_SQL
from tagtally.operators.reports import COMMAND_INTAKE_SUMMARY_SQL
from tagtally.operators.store import READ_STAT_TABLE_SQL
from tagtally.operators.subscriptions import (
    ACTIVE_SUBSCRIPTIONS_SQL,
    SUBSCRIBER_WATCHLISTS_SQL,
    SUBSCRIPTION_CHURN_SQL,
)
from tagtally.plans import queries as q
from tagtally.sources.commands import COMMAND_SOURCE_SQL

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

CASES = {
    "command_source": (COMMAND_SOURCE_SQL, q.command_source),
    "parse_commands": (PARSE_COMMANDS_SQL, q.parse_commands),
    "invalid_commands": (INVALID_COMMANDS_SQL, q.invalid_commands),
    "active_subscriptions": (ACTIVE_SUBSCRIPTIONS_SQL, q.active_subscriptions),
    "subscriber_watchlists": (SUBSCRIBER_WATCHLISTS_SQL, q.subscriber_watchlists),
    "subscription_churn": (SUBSCRIPTION_CHURN_SQL, q.subscription_churn),
    "command_intake_summary": (COMMAND_INTAKE_SUMMARY_SQL, q.command_intake_summary),
    "read_stat_table": (READ_STAT_TABLE_SQL, q.read_stat_table),
}


def _plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, list):
        return tuple(v)
    return v


def _spark_rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return df.columns, collections.Counter(tuple(_plain(v) for v in r) for r in df.select(*cols).collect())


def _duck_rows(con, sql, columns):
    rel = con.sql(sql)
    got = rel.project(", ".join(f'"{c}"' for c in columns)).fetchall()
    return collections.Counter(tuple(_plain(v) for v in r) for r in got)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("command_log", "stat_table"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, name):
    folder, con = duck
    sql, query = CASES[name]
    columns, got = _spark_rows(query(spark, folder))
    want = _duck_rows(con, sql, columns)
    assert sum(got.values()) > 0
    assert got == want
