"""Tests that repeated field names do not inflate the size of the curated collection."""

import gzip
import json

from clientela.plans.curation.publishing import export_curated_collection
from clientela.schema import CURATED_SCHEMA


def test_compressed_documents_are_small_and_keep_all_fields(
    spark, market_dir, tmp_path
):
    export_curated_collection(spark, market_dir, str(tmp_path))
    compressed_parts = [file.read_bytes() for file in tmp_path.glob("part-*")]
    assert sum(map(len, compressed_parts)) < 100 * 20_040
    fields = [
        list(json.loads(line))
        for part in compressed_parts
        for line in gzip.decompress(part).splitlines()
    ]
    assert fields == [CURATED_SCHEMA.names] * 20_040
