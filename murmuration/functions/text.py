"""Tokenizing and word counting of post text, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is an ASCII letter, digit or underscore; anything else separates words.
WORD_RUN = "[a-z0-9_]+"
_STARTS_WITH_SEPARATOR = "^[^a-z0-9_]"
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
_NON_WHITESPACE_RUN = "[^ \\t\\n\\x0B\\f\\r]+"


def tokenize(text: Column, keep_empty: bool = False) -> Column:
    """Lower-case the text and cut it into maximal runs of ASCII word characters.

    With ``keep_empty`` the result follows a Java ``split("\\W+")`` of the
    lower-cased text: a leading separator adds one empty token, trailing ones
    add none, an empty text gives ``[""]`` and a text of separators gives
    ``[]``. Null text gives null.
    """
    lowered = F.lower(text)
    tokens = F.regexp_extract_all(lowered, F.lit(WORD_RUN), 0)
    if not keep_empty:
        return tokens
    return (
        F.when(lowered.isNull(), F.lit(None))
        .when(lowered == "", F.array(F.lit("")))
        .when((F.size(tokens) > 0) & lowered.rlike(_STARTS_WITH_SEPARATOR), F.concat(F.array(F.lit("")), tokens))
        .otherwise(tokens)
    )


def whitespace_word_count(text: Column) -> Column:
    """Number of pieces of a Java ``split("\\s+")`` of the text.

    Trailing white space adds no piece, leading white space adds one empty
    piece, an empty text gives 1 and a text of white space only gives 0.
    """
    runs = F.size(F.regexp_extract_all(text, F.lit(_NON_WHITESPACE_RUN), 0))
    leading = F.when(text.rlike("^" + _WHITESPACE_CLASS), 1).otherwise(0)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text == "", F.lit(1))
        .when(runs == 0, F.lit(0))
        .otherwise(runs + leading)
        .cast("int")
    )
