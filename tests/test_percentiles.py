"""Exact percentiles: both methods agree with numpy's linear interpolation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from colscope.operators.percentiles import exact_percentiles
from colscope.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("max_bracket", [50, 1_000_000])
@pytest.mark.parametrize("table", ["customer_orders", "sensor_readings"])
def test_exact_percentiles_match_numpy(spark, table, max_bracket):
    folder = data_dir("sf0.01")
    got = {r.column_name: r for r in
           exact_percentiles(read_table(spark, folder, table), table,
                             max_bracket=max_bracket).collect()}
    arrow = pq.read_table(f"{folder}/{table}.parquet")
    for name, r in got.items():
        col = arrow.column(name).combine_chunks()
        # Integers above 2**53 lose precision as doubles, as in the job.
        v = pc.cast(col, pa.float64(), safe=False).drop_null().to_numpy(zero_copy_only=False)
        v = v[~np.isnan(v)]
        want = np.percentile(v, [25, 50, 75, 95]) if len(v) else [None] * 4
        for a, b in zip([r.p25, r.p50, r.p75, r.p95], want):
            if b is None:
                assert a is None
            else:
                assert a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (name, a, b)
