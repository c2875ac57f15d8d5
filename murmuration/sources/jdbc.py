"""Reading a stored table in parallel ranges of a numeric key column.

A database table is read with Spark's JDBC source, one query per range; a
Parquet copy of it is read the same way, one filtered scan per range, with
each range's predicate pushed into the scan. The ranges are those Spark's
JDBC source uses: ``ranges`` strides between ``lower`` and ``upper``, the
first also taking values below ``lower`` and nulls, the last values above
``upper``, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, ranges: int) -> list[str]:
    """SQL predicates that split every value of ``column`` (nulls included) into ``ranges`` parts."""
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if upper < lower:
        raise ValueError("upper must not be below lower")
    if ranges == 1:
        return ["1 = 1"]
    stride = max((upper - lower) // ranges, 1)
    bounds = [lower + stride * i for i in range(1, ranges)]
    col = f"`{column}`"
    preds = [f"{col} < {bounds[0]} OR {col} IS NULL"]
    preds += [f"{col} >= {lo} AND {col} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{col} >= {bounds[-1]}")
    return preds


def read_jdbc_in_ranges(spark: SparkSession, url: str, query: str, column: str, lower: int, upper: int,
                        ranges: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database query read by ``ranges`` parallel connections (needs the JDBC driver)."""
    return spark.read.jdbc(
        url, f"({query}) AS t", column=column, lowerBound=lower, upperBound=upper,
        numPartitions=ranges, properties=properties or {},
    )


def read_in_ranges(spark: SparkSession, path: str, column: str, lower: int, upper: int, ranges: int) -> DataFrame:
    """A Parquet table read as one filtered scan per range, unioned."""
    table = spark.read.parquet(path)
    parts = [table.filter(F.expr(p)) for p in range_predicates(column, lower, upper, ranges)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
