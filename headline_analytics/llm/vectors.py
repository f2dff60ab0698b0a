"""Reading vectors for comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Vectors with a direction: not NULL or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def packed_vectors(vectors: DataFrame, longest: str | None = None) -> DataFrame:
    """id, part, unit (32-bit) and exact (64-bit components) from id, part and vector.

    `unit` is the vector at length one. With `longest`, a column with the greatest length in the
    vector's part, it is the vector over that length with one more component that fills it up to
    one: the vector with the largest inner product with a query is then the one in the nearest
    direction.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, exact = [], []
            for values, most in zip(batch["vector"], batch["longest"].to_pylist()):
                x = np.asarray(values.values, np.float64)
                if most is None:
                    unit = x / np.abs(x).max()
                    unit = unit / np.linalg.norm(unit)
                else:
                    unit = x / most
                    unit = np.append(unit, np.sqrt(max(0.0, 1 - unit @ unit)))
                units.append(unit.astype(np.float32).tobytes())
                exact.append(x.tobytes())
            yield batch.select(["id", "part"]).append_column("unit", pa.array(units, pa.binary())).append_column("exact", pa.array(exact, pa.binary()))

    rows = vectors.where(usable(F.col("vector"))).select("id", "part", F.col("vector").cast("array<double>"),
                                                           (F.lit(None) if longest is None else F.col(longest)).cast("double").alias("longest"))
    return rows.mapInArrow(packed, "id long, part string, unit binary, exact binary")
