"""A fixed-size set of keys for filtering rows before a shuffle: it may let others through, but loses none."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 24


def mark_keys(keys: DataFrame) -> np.ndarray:
    """Marks of all numbers in ``keys``: 2 MB, however many there are. Test them with ``is_marked``."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros(MARKS // 8, dtype=np.uint8)
        for batch in batches:
            at = np.unique(batch.to_numpy(dtype=np.int64).ravel() % MARKS)
            np.bitwise_or.at(marks, at >> 3, (1 << (at & 7)).astype(np.uint8))
        at = np.flatnonzero(marks)
        yield pd.DataFrame({"at": at, "bits": marks[at]})

    found = keys.mapInPandas(mark, "at int, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    marks = np.zeros(MARKS // 8, dtype=np.uint8)
    marks[found["at"]] = found["bits"]
    return marks


def marked_rows(rows: DataFrame, key: Column, marks: np.ndarray) -> DataFrame:
    """The rows whose ``key`` (a number) may be one of the marked ones."""
    shipped = rows.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        return pd.Series(is_marked(shipped.value, keys.to_numpy()))

    return rows.filter(marked(key))


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each number may be one of the marked ones."""
    at = np.asarray(keys, dtype=np.int64) % MARKS
    return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
