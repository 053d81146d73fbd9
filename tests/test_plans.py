"""Filters and column pruning reach the Parquet scan."""

import contextlib
import io
import os

from feedlens.operators import bus as bus_ops
from feedlens.operators import search


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_search_reads_only_topic_and_payload(spark, sf_small):
    bus = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet"))
    plan = plan_text(search.count_occurrences(bus, "the"))
    assert "PushedFilters: [In(topic, [message,post])]" in plan
    assert "ReadSchema: struct<topic:string,data:binary>" in plan


def test_delivery_report_never_reads_payloads(spark, sf_small):
    bus = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet"))
    plan = plan_text(bus_ops.late_delivery_report(bus))
    assert "ReadSchema: struct<topic:string,publish_time:timestamp,received_at:timestamp>" in plan
    assert "data:binary" not in plan


def test_post_activity_pushes_topic_filter(spark, sf_small):
    bus = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet"))
    plan = plan_text(bus_ops.author_post_activity(bus))
    assert "EqualTo(topic,post)" in plan
    assert "ordering_key" not in plan and "received_at" not in plan
