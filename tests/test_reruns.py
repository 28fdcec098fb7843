"""Re-running an incremental job for the same period changes nothing."""

import os

import pytest

from tests import support
from tidemark.plans import basketball, business, devices, films, hosts


@pytest.mark.parametrize("job", [
    films.actors_cumulative_load, films.actors_scd_incremental, basketball.player_state_tracking,
    devices.user_devices_cumulated_load, hosts.hosts_cumulated_load, hosts.host_activity_reduced_load,
], ids=lambda f: f.__name__)
def test_rerun_is_idempotent(spark, store, data_dir, job):
    src = os.path.join(data_dir, "sf0.001")
    first = sorted(support.rows_of_spark(job(spark, src, store=store)), key=str)
    again = sorted(support.rows_of_spark(job(spark, src, store=store)), key=str)
    assert first == again


@pytest.mark.parametrize("job, table", [(hosts.hosts_cumulated_load, "hosts_cumulated"),
                                        (hosts.host_activity_reduced_load, "host_activity_reduced")])
def test_an_earlier_day_leaves_stored_days(spark, store, data_dir, job, table):
    src = os.path.join(data_dir, "sf0.001")
    job(spark, src, store=store)
    before = sorted(support.rows_of_spark(spark.read.parquet(store.path(table))), key=str)
    job(spark, src, as_of="2023-02-10", store=store)
    assert before == sorted(support.rows_of_spark(spark.read.parquet(store.path(table))), key=str)


def test_replaying_the_order_feed_changes_nothing(spark, store, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    first = sorted(support.rows_of_spark(business.order_versions_upsert(spark, src, store)), key=str)
    again = sorted(support.rows_of_spark(business.order_versions_upsert(spark, src, store)), key=str)
    assert first == again
