"""Each batch job equals its reference SQL, on regular and on odd tables."""

from __future__ import annotations

import pytest

from murmuration.plans import sentiment as SP
from murmuration.plans import stored as ST
from murmuration.plans import tweets as TP
from murmuration.plans import words as WP
from tests.oracle import assert_same_rows

CASES = {
    "quarantine": (TP.quarantine_bad_records, TP.QUARANTINE_SQL),
    "decode": (TP.decode_tweets, TP.DECODE_TWEETS_SQL),
    "dedupe": (TP.dedupe_redelivered_records, TP.DEDUPE_SQL),
    "tracked": (TP.source_tracked_terms, TP.TRACKED_TERMS_SQL),
    "followers": (TP.filter_min_followers, TP.MIN_FOLLOWERS_SQL),
    "sample": (lambda s, d: TP.sample_one_in_n(s, d, n=1000), TP.SAMPLE_SQL),
    "format_time": (TP.format_event_time, TP.FORMAT_TIME_SQL),
    "word_count_per_tweet": (TP.tweet_word_count, TP.WORD_COUNT_PER_TWEET_SQL),
    "explode": (WP.explode_words, WP.EXPLODE_WORDS_SQL),
    "daily": (WP.word_counts_daily, WP.WORD_COUNTS_DAILY_SQL),
    "hourly": (WP.word_counts_hourly, WP.WORD_COUNTS_HOURLY_SQL),
    "hashtags": (WP.hashtag_counts_daily, WP.HASHTAG_COUNTS_SQL),
    "stop_words": (WP.remove_stop_words, WP.REMOVE_STOP_WORDS_SQL),
    "totals": (WP.word_totals, WP.WORD_TOTALS_SQL),
    "top_words": (WP.top_words, WP.TOP_WORDS_SQL),
    "top_words_report": (WP.top_words_report, WP.TOP_WORDS_REPORT_SQL),
    "top_words_per_day": (WP.top_words_per_day, WP.TOP_WORDS_PER_DAY_SQL),
    "rising_words": (WP.rising_words_report, WP.RISING_WORDS_SQL),
    "term_trend": (WP.term_trend, WP.TERM_TREND_SQL),
    "score": (SP.score_sentiment, SP.SCORE_SENTIMENT_SQL),
    "detail": (SP.sentiment_detail, SP.SENTIMENT_DETAIL_SQL),
    "hourly_labels": (SP.sentiment_counts_hourly, SP.SENTIMENT_COUNTS_HOURLY_SQL),
    "project": (SP.project_sentiment, SP.PROJECT_SENTIMENT_SQL),
    "rolling": (SP.rolling_sentiment, SP.ROLLING_SENTIMENT_SQL),
    "derive_time": (ST.derive_time_columns, ST.DERIVE_TIME_COLUMNS_SQL),
    "clean": (ST.clean_entities, ST.CLEAN_ENTITIES_SQL),
    "sql_clean": (ST.sql_clean_entities, ST.CLEAN_ENTITIES_SQL),
    "entity_type": (ST.filter_entity_type, ST.FILTER_ENTITY_TYPE_SQL),
    "entity_counts": (ST.entity_sentiment_counts, ST.ENTITY_SENTIMENT_COUNTS_SQL),
    "entity_totals": (ST.entity_total_mentions, ST.ENTITY_TOTAL_MENTIONS_SQL),
    "top_entities": (ST.entity_person_report, ST.TOP_ENTITY_ROWS_SQL),
    "rolling_report": (ST.rolling_sentiment_report, ST.ROLLING_SENTIMENT_REPORT_SQL),
    "rolling_entity_rows": (ST.rolling_sentiment_by_entity_rows, ST.ROLLING_BY_ENTITY_ROWS_SQL),
    "follower_band": (ST.sentiment_by_follower_band, ST.FOLLOWER_BAND_SQL),
    "daily_share": (ST.daily_sentiment_share, ST.DAILY_SENTIMENT_SHARE_SQL),
    "stored_hourly": (ST.stored_label_counts_hourly, ST.STORED_LABEL_COUNTS_HOURLY_SQL),
    "reprocessed": (ST.reprocessed_tweets, ST.REPROCESSED_TWEETS_SQL),
    "entity_trend": (ST.entity_sentiment_trend, ST.ENTITY_SENTIMENT_TREND_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, case, folder, request):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[case]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
