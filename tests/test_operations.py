import os

import pytest

from ledgerlake.plans import history as h
from ledgerlake.plans import operations as o

from .oracle import assert_same

CASES = [
    (o.raw_partitions, o.RAW_PARTITIONS_SQL),
    (o.pending_partitions, o.PENDING_PARTITIONS_SQL),
    (o.promote_late_loads, o.PROMOTE_LATE_LOADS_SQL),
    (o.crashed_attempts, o.CRASHED_ATTEMPTS_SQL),
    (o.step_status, o.STEP_STATUS_SQL),
    (o.open_failed_steps, o.OPEN_FAILED_STEPS_SQL),
    (o.duplicate_success_entries, o.DUPLICATE_SUCCESS_ENTRIES_SQL),
    (o.load_summary, o.LOAD_SUMMARY_SQL),
    (o.ingest_volume_daily, o.INGEST_VOLUME_DAILY_SQL),
    (o.late_arrivals, o.LATE_ARRIVALS_SQL),
    (o.quarantine_rate_by_sender, o.QUARANTINE_RATE_BY_SENDER_SQL),
    (o.quarantine_reason_summary, o.QUARANTINE_REASON_SUMMARY_SQL),
    (o.quarantine_rate_anomaly, o.QUARANTINE_RATE_ANOMALY_SQL),
    (o.promotion_reconciliation, o.PROMOTION_RECONCILIATION_SQL),
    (h.stale_companies, h.STALE_COMPANIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same(query(spark, tables), tables, sql)


def test_fill_rates_cover_every_mapped_column(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = o.field_fill_rates(spark, tables).collect()
    assert len(rows) == 15 + 6 + 4 + 4 + 12
    by_key = {(r.table_name, r.column_name): r for r in rows}
    company = by_key[("company_data", "duns")]
    committed = o.committed_rows(spark, tables, o.COMPANY)
    assert company.total_rows == committed.count()
    assert company.filled_rows == committed.where("raw_data.duns IS NOT NULL").count()
    for r in rows:
        assert 0 <= r.filled_rows <= r.total_rows
        assert r.fill_rate is None or abs(r.fill_rate - r.filled_rows / r.total_rows) < 1e-12


def test_fill_rates_equal_counts_over_flattened_tables(spark, data_root):
    from ledgerlake.operators.flatten import flatten
    from ledgerlake.specs import FEEDS

    tables = os.path.join(data_root, "odd")
    got = {(r.table_name, r.column_name): (r.total_rows, r.filled_rows) for r in o.field_fill_rates(spark, tables).collect()}
    for feed in FEEDS:
        rows = o.committed_rows(spark, tables, feed)
        for table in feed.tables:
            flat = flatten(rows, table, keep=())
            total = flat.count()
            for c in table.columns:
                assert got[(table.name, c.alias)] == (total, flat.where(f"`{c.alias}` IS NOT NULL").count())
