"""Test that tiling pairs every probe with every indexed entry without over-replicating high-weight entries."""

import pytest
from pyspark.sql.functions import col

from spokewise.llm.tiles import with_probe_tiles
from tests.tables import create_df

ENTRY_SCHEMA = "bucket long, fingerprint long, is_probe boolean, weight long"


@pytest.mark.parametrize("weight", [1, 40, 100_000])
def test_each_probe_is_paired_with_each_indexed_entry_once(spark, weight):
    entries = create_df(spark, ENTRY_SCHEMA, [(7, i, i < 4, weight) for i in range(10)])
    tiled_rows = with_probe_tiles(entries, 100, col("weight")).collect()
    probes, indexed = (
        [row for row in tiled_rows if row.is_probe == is_probe]
        for is_probe in (True, False)
    )
    pairs = sorted(
        (a.fingerprint, b.fingerprint)
        for a in probes
        for b in indexed
        if a.tile == b.tile
    )
    assert pairs == [(a, b) for a in range(4) for b in range(4, 10)]
    assert len(tiled_rows) <= 2 * len(pairs)
