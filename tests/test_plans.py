"""Plan shapes: built-in expressions only, pushed-down scans, no single-task windows."""

from __future__ import annotations

from murmuration.plans import sentiment as SP
from murmuration.plans import stored as ST
from murmuration.plans import words as WP
from murmuration.plans.wire import output_messages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_paths_run_without_python(spark, sf001):
    for df in (WP.word_counts_daily(spark, sf001), SP.score_sentiment(spark, sf001),
               SP.detect_entities(spark, sf001), SP.sentiment_with_entities(spark, sf001, n=1)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(WP.word_counts_daily(spark, sf001))
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in plan


def test_rolling_windows_are_partitioned(spark, sf001):
    for df in (ST.rolling_sentiment_report(spark, sf001), SP.rolling_sentiment(spark, sf001)):
        plan = plan_of(df)
        assert "SinglePartition" not in plan


def test_stored_filters_reach_the_scan(spark, sf001):
    plan = plan_of(ST.filter_entity_type(spark, sf001))
    assert "PushedFilters: [IsNotNull(Type), EqualTo(Type,PERSON)]" in plan


def test_sentiment_by_verified_counts_every_stored_row_once(spark, sf001):
    from murmuration.plans.stored import sentiment_by_verified
    from murmuration.sources.tables import read_table

    rows = sentiment_by_verified(spark, sf001).collect()
    assert sum(r["rows"] for r in rows) == read_table(spark, sf001, "detail_store").count()
    assert all(r["rows"] == r.positive + r.negative + r.neutral + r.mixed for r in rows)
    assert {True, False} <= {r.verified for r in rows}


def test_output_messages_share_one_decoding_of_the_feed(spark, sf0001):
    messages = output_messages(spark, sf0001, n=1)
    assert len(messages) == 4 and all(m.count() for m in messages.values())
    assert not [f for m in messages.values() for f in m.inputFiles() if "tweet_feed" in f]
