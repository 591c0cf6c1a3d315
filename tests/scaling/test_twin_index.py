"""Tests that neither building nor searching the customer index shuffles all profiles."""

from functools import partial

from clientela.sources.tables import read_customers
from clientela.streaming.alerts import KnownCustomers, stream_twin_alerts
from tests.comparison import assert_matches_sql
from tests.costs import measure_rows_read, measure_shuffle_bytes


def test_duplicate_alerts_shuffle_less_than_full_export(
    tight, market_dir, export_bytes
):
    alerts_df, shuffle_bytes = measure_shuffle_bytes(
        tight, lambda: stream_twin_alerts(tight, market_dir)
    )
    assert alerts_df.count() == 100
    assert_matches_sql(alerts_df, market_dir, "stream_twin_alerts")
    assert shuffle_bytes < export_bytes


def test_index_build_scans_export_at_most_three_times(tight, market_dir, tmp_path):
    export_df = read_customers(tight, market_dir)
    _, n_read = measure_rows_read(
        tight, partial(KnownCustomers(tight, str(tmp_path)).build, export_df)
    )
    assert n_read <= 3 * export_df.count()
