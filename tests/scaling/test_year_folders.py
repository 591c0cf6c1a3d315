"""Tests that rows are written to their year partition without sorting."""

from clientela.plans.curation.publishing import store_curated_by_year
from tests.costs import measure_peak_execution_memory


def test_partitioning_by_year_avoids_sort_and_preserves_session_config(
    tight, market_dir, tmp_path
):
    original_settings = tight.conf.getAll
    assert (
        measure_peak_execution_memory(
            tight, lambda: store_curated_by_year(tight, market_dir, str(tmp_path))
        )
        == 0
    )
    assert tight.read.parquet(str(tmp_path)).count() == 20_040
    assert tight.conf.getAll == original_settings
