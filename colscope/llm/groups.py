"""Work on groups of rows that need numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_groups(rows: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """``work`` on all rows of each ``key``; much cheaper than one call of a
    grouped function where groups are small and many."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[key].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            parts = [batch.iloc[a:b] for a, b in zip(starts, starts[1:])]
            rest = batch.iloc[starts[-1]:] if len(starts) else None
            if parts:
                yield pd.concat([work(p) for p in parts], ignore_index=True)
        if rest is not None and len(rest):
            yield work(rest)

    return rows.repartition(F.col(key)).sortWithinPartitions(key).mapInPandas(run, schema)
