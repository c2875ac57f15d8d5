"""Spark-native analytics for streams and archives of short social-media posts.

The package turns a feed of enveloped JSON posts into word counts, sentiment
and named-entity tables, keeps those tables upserted idempotently, and builds
the reports that read them. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so batch jobs and Structured
Streaming jobs share the same code.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
