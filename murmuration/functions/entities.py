"""Entity text cleaning, as a column function and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def clean_entity(entity: Column) -> Column:
    """Lower-case (Unicode rules) and drop one leading ``#``; empty and null pass through."""
    lowered = F.lower(entity)
    return F.when(lowered.startswith("#"), F.substring(lowered, 2, 1 << 30)).otherwise(lowered)


# A SQL-bodied function: it runs inside the JVM like any built-in, no Python worker.
CLEAN_ENTITIES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION cleanEntities(entity STRING) RETURNS STRING
RETURN CASE WHEN startswith(lower(entity), '#') THEN substring(lower(entity), 2)
            ELSE lower(entity) END
"""


def register_clean_entities(spark: SparkSession) -> None:
    """Make ``cleanEntities(entity)`` callable by name from SQL in this session."""
    spark.sql(CLEAN_ENTITIES_SQL)
