"""Tests that audience selection shuffles ids and scores, but few full rows."""

from clientela.plans.models.audience import build_campaign_audience
from tests.costs import measure_shuffle_bytes


def test_audience_shuffles_less_than_full_export(tight, market_dir, export_bytes):
    audience_df, shuffle_bytes = measure_shuffle_bytes(
        tight, lambda: build_campaign_audience(tight, market_dir)
    )
    assert audience_df.count() == audience_df.select("id").distinct().count() == 20_020
    assert shuffle_bytes < export_bytes
