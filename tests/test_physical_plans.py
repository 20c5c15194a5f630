"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketmart.gold.star import LiveStar
from marketmart.measures.evaluation import evaluate
from marketmart.operators.joins import lookup_join
from marketmart.plans.rebuild import rebuild
from marketmart.silver.clean import Silver
from tests.support import LARGE_DATA_SETTINGS, get_executed_plan, settings

SKEW_JOIN_CONF = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, how
):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(30_000).groupBy(expr("id DIV 2 AS key")).count()
    max_row_hash = F.max(F.hash("*"))
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, "key", how)
            .groupBy("key")
            .agg(max_row_hash)
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", how).groupBy("key").agg(max_row_hash)
        )


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "2001",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with settings(
        spark,
        {
            **SKEW_JOIN_CONF,
            **many_partitions_conf,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        },
    ):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, spark.range(90_000).toDF("key"), "key").agg(
                F.max("text")
            )
        )


def test_lookup_join_warns_once_when_aqe_is_disabled(spark, caplog):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for df in (spark.range(1), session.range(1), session.range(2)):
        lookup_join(df, df, "id")
    assert [message.split()[-1] for message in caplog.messages] == [
        "spark.sql.adaptive.enabled=true"
    ]


def test_orders_are_partially_deduplicated_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(Silver.from_raw(spark, awkward_dir).read("orders"))
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange") == 1


def test_live_star_scans_each_required_column_once(spark, awkward_dir):
    measures = ["total_revenue", "total_orders", "average_item_price"]
    plan = get_executed_plan(
        evaluate(
            LiveStar.from_raw(spark, awkward_dir), measures, ["year"], subtotals=[()]
        )
    )
    assert sorted(
        re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
        for scan in get_file_scans(plan)
    ) == [
        ["customer_id"],
        ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
        ["order_id", "order_item_id", "product_id", "seller_id", "price"],
        ["product_id"],
        ["seller_id"],
    ]


def test_unbounded_tables_are_not_forced_to_broadcast(spark, awkward_dir):
    star = LiveStar.from_raw(spark, awkward_dir)
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_executed_plan(
            star.items(
                "customer_latitude", "product_category", "review_score", "payment_type"
            )
        )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_stored_star_prunes_partitions_and_unused_dimensions(
    spark, awkward_dir, tmp_path
):
    star = rebuild(
        spark, awkward_dir, str(tmp_path), source_format="parquet", quarantine=True
    ).star()
    filters = {
        "year": lambda year: year == 2017,
        "payment_type": lambda payment_type: payment_type == "voucher",
    }
    (scan,) = get_file_scans(
        get_executed_plan(
            evaluate(star, ["total_revenue", "total_customers"], filters=filters)
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2017", scan)
    assert "EqualTo(payment_type,voucher)" in scan

    date_filter = {"date": lambda day: day == "2017-10-15"}
    daily_total = evaluate(star, ["total_items_sold"], filters=date_filter)
    (scan,) = [
        scan
        for scan in get_file_scans(get_executed_plan(daily_total))
        if "fact_order_items" in scan
    ]
    assert re.search(r"PartitionFilters: \[[^\]]*= 2017[^\]]*= 10\)", scan)
    assert (
        "GreaterThanOrEqual(order_date_key,20171015), LessThanOrEqual(order_date_key,20171015)"
        in scan
    )
    assert (
        daily_total.first()[0]
        == star.items("date").filter("date = '2017-10-15'").count()
    )
    assert (
        evaluate(
            star,
            ["total_items_sold"],
            filters={"quarter": lambda quarter: quarter == 5},
        ).first()[0]
        is None
    )


def test_small_fact_partition_is_written_as_one_file_regardless_of_task_count(
    spark, awkward_dir, tmp_path
):
    many_tasks_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, many_tasks_conf):
        warehouse = rebuild(
            spark, awkward_dir, str(tmp_path), source_format="parquet", quarantine=True
        )
    partition_dirs = [
        file.rpartition("/")[0]
        for file in warehouse.gold().read("fact_order_items").inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_items_are_deduplicated_without_sorting(spark, awkward_dir):
    assert "Sort" not in get_executed_plan(
        Silver.from_raw(spark, awkward_dir).read("order_items")
    )
