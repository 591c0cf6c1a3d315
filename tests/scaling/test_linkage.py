"""Tests for the prefiltered joins that let record linkage shuffle only candidate matches."""

import pytest
from clientela.operators.joins import Lookup
from tests.builders import make_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_nested_loop_join(tight, how):
    keys = [*range(2000), None, None, 0]
    values = {key: 7 for key in [None, *range(0, 3000, 10)]}
    expected = {
        "inner": [(key, 7) for key in keys if key in values],
        "left": [(key, values.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in values],
        "left_anti": [(key,) for key in keys if key not in values],
    }
    lookup = Lookup.of(make_df(tight, "key bigint, value int", values.items()))
    assert not lookup.is_small
    assert_same_rows(
        lookup.join_few(make_df(tight, "key int", zip(keys)), ["key"], how).collect(),
        expected[how],
    )
