"""Feed polling and model calls with scripted clients; pacing with a fake clock."""

import json

from pyspark.sql import functions as F


class ScriptedTransport:
    """Made-up transport for the test: each url says how many attempts fail before success."""

    def __init__(self):
        self.tries = {}

    def __call__(self, request):
        url = request["url"]
        self.tries[url] = self.tries.get(url, 0) + 1
        failures = int(url.rsplit("/", 1)[1])
        if self.tries[url] <= failures:
            raise ConnectionError("scripted failure")
        return 200, json.dumps([{"title": url}])


def test_topic_log_appends_keep_offsets_unique(spark, sf0001):
    from sahifa.plans import steps
    log = steps.topic_write(spark, sf0001)
    assert log.count() == 2 * steps.topic_publish(spark, sf0001).count()
    assert log.select("partition", "offset").distinct().count() == log.count()
    assert log.where(F.col("key").isNotNull()).count() == 0


def test_warehouse_evolve_reads_null_for_older_rows(spark, sf0001):
    from sahifa.plans import steps
    table = steps.warehouse_evolve(spark, sf0001)
    older = table.where(F.col("batch_id") == 0)
    assert older.count() > 0 and older.where(F.col("topic").isNotNull()).count() == 0
    assert table.where((F.col("batch_id") == 1) & F.col("topic").isNull()).count() == 0
