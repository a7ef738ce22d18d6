"""The versioned table store: seed reads, appends, replaces and repeat-safe versions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlark.sources.store import TableStore


@pytest.fixture()
def store(spark, sf0001):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), seed=sf0001)


def test_reads_the_seed_until_written(spark, store, sf0001):
    assert store.versions("invoices") == []
    seed = spark.read.parquet(os.path.join(sf0001, "invoices.parquet"))
    assert store.read("invoices").count() == seed.count()
    assert store.current_path("invoices") is None


def test_append_adds_to_the_seed_without_copying_it(spark, store):
    rows = store.read("cron_job_logs").limit(2).withColumn("id", F.col("id") + 10**9)
    before = store.read("cron_job_logs").count()
    store.append("cron_job_logs", rows)
    store.append("cron_job_logs", rows.withColumn("id", F.col("id") + 1))
    assert store.versions("cron_job_logs") == [0]
    assert store.added("cron_job_logs").count() == 4
    assert store.read("cron_job_logs").count() == before + 4
    store.replace("cron_job_logs", rows)
    assert store.read("cron_job_logs").count() == 2


def test_replace_numbers_versions_and_skips_unfinished(spark, store):
    logs = store.read("cron_job_logs")
    # A folder left by a failed write: it has no _SUCCESS marker.
    logs.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(store.version_path("cron_job_logs", 1))
    assert store.versions("cron_job_logs") == []
    path = store.replace("cron_job_logs", logs.limit(3))
    assert path.endswith("v00000002") and store.versions("cron_job_logs") == [2]
    assert store.read("cron_job_logs").count() == 3
