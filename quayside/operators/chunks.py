"""Running NumPy code on executors in chunks of bounded size."""

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def map_chunks(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of ``chunk_size`` rows.

    The last chunk includes the remainder, so every chunk has fewer than ``2 * chunk_size`` rows.
    A chunk is smaller than ``chunk_size`` only if its whole partition is.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= 2 * chunk_size:
                pdf = pd.concat(buffer, ignore_index=True)
                n_to_flush = (n_buffered // chunk_size - 1) * chunk_size
                yield from (
                    func(pdf[start : start + chunk_size])
                    for start in range(0, n_to_flush, chunk_size)
                )
                buffer = [pdf[n_to_flush:]]
                n_buffered = n_buffered - n_to_flush
        if n_buffered:
            yield func(pd.concat(buffer, ignore_index=True))

    return df.mapInPandas(process_partition, schema)
