import pytest
from pyspark.sql.functions import assert_true, col

from clientela.llm.resumable import ResultCache


@pytest.fixture
def reopen(spark, tmp_path):
    (tmp_path / "input.txt").write_text("one")
    return lambda: ResultCache(spark, f"{tmp_path}/out[1]", [f"{tmp_path}/input.txt"])


def test_reuses_completed_table_and_recomputes_failed_table(spark, reopen):
    reopen().table("first", lambda: spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        reopen().table(
            "second",
            lambda: spark.range(9).filter(
                assert_true(col("id") < 8, "stopped").isNull()
            ),
        )
    cache = reopen()
    assert cache.table("first", pytest.fail).count() == 3
    assert cache.table("second", lambda: spark.range(5)).count() == 5


def test_rejects_cache_when_input_files_change(reopen, tmp_path):
    reopen()
    (tmp_path / "input.txt").write_text("another")
    with pytest.raises(ValueError, match="other input files"):
        reopen()


def test_does_not_overwrite_unmanaged_directory(reopen, tmp_path):
    cache = reopen()
    (tmp_path / "out[1]" / "notes").mkdir()
    with pytest.raises(FileExistsError):
        cache.table("notes", pytest.fail)
