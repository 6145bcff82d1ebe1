"""Lists from trained models, users without vectors, tuning and promotion, on small tables."""

import os

import numpy as np
import pytest

from reelstream.__main__ import topic_of
from reelstream.plans.ingest import ratings_of
from reelstream.sources.topics import read_topic
from reelstream.streaming import score


def test_kafka_options_reach_the_topic():
    topic = topic_of("activity", "events", "kafka", ["kafka.bootstrap.servers=a:1,b:2", "kafka.sasl.jaas.config=x=y"])
    assert (topic.name, topic.fmt) == ("events", "kafka")
    assert topic.options == {"kafka.bootstrap.servers": "a:1,b:2", "kafka.sasl.jaas.config": "x=y"}


def test_published_predictions_have_unique_offsets(spark, sf0001, monkeypatch):
    published = []
    monkeypatch.setattr(score, "read_topic", lambda s, t: published.append(t) or read_topic(s, t))
    score.score_stream(spark, sf0001)
    records = read_topic(spark, published[0])
    assert records.where("offset IS NULL").count() == 0
    assert records.select("partition", "offset").distinct().count() == records.count() > 0
