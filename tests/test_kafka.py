"""Broker options; the Kafka connector itself is not exercised here."""

from sahifa.sources import kafka


def test_bounded_read_covers_the_whole_topic():
    opts = kafka.reader_options("broker:9092", "news.articles.raw")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "news.articles.raw",
                    "startingOffsets": "earliest", "endingOffsets": "latest"}


def test_stream_starts_at_earliest_and_bounds_batches():
    opts = kafka.stream_options("broker:9092", "news.articles.processed", 10_000)
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "10000"
    assert "endingOffsets" not in opts
