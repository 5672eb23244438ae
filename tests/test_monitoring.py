"""Approximate monitoring jobs within their stated error, and laws of the
exact ones."""

import math

import pandas as pd

from sqlcheck import duck
from tidemark.plans import logs


def test_approx_changed_keys_within_five_percent(spark, sf001):
    exact = duck(
        sf001,
        """
        WITH ev AS (SELECT DISTINCT ON (source, log_seq, log_pos, row_idx) source, tbl, event_time, before, after
                    FROM row_changes WHERE op IN ('insert', 'update', 'delete')),
        k AS (SELECT ev.* FROM ev JOIN table_catalog c ON c.source = ev.source AND c.tbl = ev.tbl WHERE len(c.key_cols) > 0
              AND ev.tbl = 'members'),
        t AS (SELECT source, tbl, CAST(to_timestamp(event_time) AT TIME ZONE 'UTC' AS DATE) AS day,
                CASE WHEN json_valid(before) THEN json_extract_string(before, '$.member_id') END AS kb,
                CASE WHEN json_valid(after) THEN json_extract_string(after, '$.member_id') END AS ka FROM k),
        u AS (SELECT source, tbl, day, kb AS key FROM t WHERE kb IS NOT NULL
              UNION SELECT source, tbl, day, ka FROM t WHERE ka IS NOT NULL)
        SELECT source, tbl, CAST(day AS VARCHAR), count(DISTINCT key) FROM u GROUP BY ALL
        """,
    )
    got = {
        (r["source"], r["tbl"], str(r["day"])): r["approx_keys"]
        for r in logs.approx_changed_keys(spark, sf001).where("tbl = 'members'").collect()
    }
    assert len(got) == len(exact)
    for src, tbl, day, n in exact:
        assert abs(got[(src, tbl, day)] - n) <= 0.05 * n


def test_dedupe_has_one_row_per_event(spark, sf001):
    n_events = duck(sf001, "SELECT count(*) FROM (SELECT DISTINCT source, log_seq, log_pos, row_idx FROM row_changes)")[0][0]
    assert logs.dedupe_change_log(spark, sf001).count() == n_events


def test_segments_hold_at_most_one_statement_as_last_event(spark, sf001):
    seg = logs.segment_log(spark, sf001).toPandas()
    ops = pd.read_parquet(f"{sf001}/row_changes.parquet").drop_duplicates(["source", "log_seq", "log_pos", "row_idx"])
    m = seg.merge(ops[["source", "log_seq", "log_pos", "row_idx", "op"]])
    for _, g in m.groupby(["source", "log_seq", "segment"]):
        g = g.sort_values(["log_pos", "row_idx"])
        ddl = list(g.op == "ddl")
        assert sum(ddl) <= 1 and (not any(ddl) or ddl[-1])
