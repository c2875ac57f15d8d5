"""Typed schemas of the feed records, the nested tweet model and the output tables.

Ids are ``LongType`` throughout: tweet and user ids exceed 2**53, so they must
never pass through a double. Fields the model leaves untyped (``geo``,
``place``, reply ids, ...) are ``VariantType`` so any JSON value survives.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
V = T.VariantType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of one record of the input topic, as landed or as read from the broker.
FEED_RECORD = _struct(
    ("key", S), ("value", S), ("topic", S), ("partition", I), ("offset", L), ("timestamp", T.TimestampType())
)

# A message of an output topic, as landed.
TOPIC_RECORD = _struct(("topic", S), ("key", S), ("value", S), ("partition", I), ("offset", L))

POSITION = ["topic", "partition", "offset"]

USER = _struct(
    ("id", L), ("id_str", S), ("name", S), ("screen_name", S), ("location", S), ("url", V),
    ("description", S), ("translator_type", S), ("protected", B), ("verified", B),
    ("followers_count", I), ("friends_count", I), ("listed_count", I), ("favourites_count", I),
    ("statuses_count", I), ("created_at", S), ("utc_offset", V), ("time_zone", V), ("geo_enabled", B),
    ("lang", V), ("contributors_enabled", B), ("is_translator", B), ("profile_background_color", S),
    ("profile_background_image_url", S), ("profile_background_image_url_https", S),
    ("profile_background_tile", B), ("profile_link_color", S), ("profile_sidebar_border_color", S),
    ("profile_sidebar_fill_color", S), ("profile_text_color", S), ("profile_use_background_image", B),
    ("profile_image_url", S), ("profile_image_url_https", S), ("profile_banner_url", S),
    ("default_profile", B), ("default_profile_image", B), ("following", V), ("follow_request_sent", V),
    ("notifications", V),
)

URL = _struct(("url", S), ("expanded_url", S), ("display_url", S), ("indices", T.ArrayType(I)))

USER_MENTION = _struct(("screen_name", S), ("name", S), ("id", L), ("id_str", S), ("indices", T.ArrayType(I)))

ENTITIES = _struct(
    ("hashtags", T.ArrayType(V)), ("urls", T.ArrayType(URL)),
    ("user_mentions", T.ArrayType(USER_MENTION)), ("symbols", T.ArrayType(V)),
)

_TWEET_HEAD = [
    ("created_at", S), ("id", L), ("id_str", S), ("text", S), ("source", S), ("truncated", B),
    ("in_reply_to_status_id", V), ("in_reply_to_status_id_str", V), ("in_reply_to_user_id", V),
    ("in_reply_to_user_id_str", V), ("in_reply_to_screen_name", V), ("user", USER), ("geo", V),
    ("coordinates", V), ("place", V), ("contributors", V),
]
_TWEET_TAIL = [
    ("is_quote_status", B), ("quote_count", I), ("reply_count", I), ("retweet_count", I),
    ("favorite_count", I), ("entities", ENTITIES), ("favorited", B), ("retweeted", B),
    ("possibly_sensitive", B), ("filter_level", S), ("lang", S),
]

# A repost carries the reposted tweet without its own repost and broker time.
RETWEETED_STATUS = _struct(*_TWEET_HEAD, *_TWEET_TAIL)

TWEET = _struct(*_TWEET_HEAD, ("retweeted_status", RETWEETED_STATUS), *_TWEET_TAIL, ("timestamp_ms", S))

CORRUPT_COLUMN = "_corrupt_record"

# Output tables.
WORD_COUNTS = _struct(("date", S), ("word", S), ("count", L))
SENTIMENT_COUNTS = _struct(("date", S), ("overallSentiment", S), ("count", L))
SCORES = ["Positive", "Negative", "Neutral", "Mixed"]
DETAIL_COLUMNS = SCORES + ["overallSentiment", "tweetText", "tweetID", "userFollowers", "userID", "date"]
ENTITY_COLUMNS = ["Entity", "Score", "Type"]
STORED_KEY = ["__connect_topic", "__connect_partition", "__connect_offset"]
