"""Tests for rank correlation with bounded task sizes, using pandas as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from lendgauge.operators.paired_ranks import _SliceBounds

pytestmark = pytest.mark.background


def test_block_count_per_batch_stays_bounded_with_frequent_values_across_partitions():
    record_ids = np.arange(3000)
    values = [[record_id % 50 / 1] for record_id in record_ids]
    batch = pa.record_batch(
        {
            "record": record_ids,
            "numbers": values,
            "home": (record_ids // 100).astype(np.int32),
        }
    )
    (blocks,) = _SliceBounds([np.append(np.arange(50.0), np.inf)]).post([batch])
    assert len(blocks) == 30
    assert (
        sorted(np.frombuffer(b"".join(blocks["records"].to_pylist()), np.int64))
        == record_ids.tolist()
    )
