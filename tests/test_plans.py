"""Tests for the physical plan properties that determine whether the jobs scale to large data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from quayside.operators.joins import lookup_join, lookup_join_many
from quayside.plans import audits, credit, fishing, owners
from quayside.plans.fleet import Fleet
from tests.builders import values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, plan_of):
    configure(NO_BROADCAST_CONF)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = (
        lookup_join(skewed_df, key_counts_df, "key").groupBy("key").max("load", "count")
    )
    assert len(joined_df.collect()) == 60_001
    assert "skew=true" in plan_of(joined_df)


def test_hot_key_in_lookup_table_is_distributed_across_partitions(spark, configure):
    configure(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    accounts_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 5)) AS orgnr", "id AS amount"
    )
    accounts_df = accounts_df.union(spark.range(2000).selectExpr("3L", "0L"))
    vessels_df = spark.sql(
        "VALUES (1, 0L), (2, 0L), (3, 3L), (4, 4L), (5, 5L), (6, NULL) AS vessels(vessel, orgnr)"
    )
    joined_df = lookup_join_many(vessels_df, accounts_df, "orgnr")
    assert values(joined_df) == values(
        vessels_df.join(accounts_df, "orgnr", "left"), *joined_df.columns
    )
    rows_with_partition_id = joined_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    partition_counts = Counter(
        row.task for row in rows_with_partition_id if row.orgnr == 0
    )
    assert max(partition_counts.values()) < partition_counts.total() / 5


def test_key_audit_reads_liens_and_ledger(spark, awkward_dir):
    plan = (
        audits.gold_key_audit(spark, awkward_dir)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert "full_json" in plan and "data_source" in plan


def test_panel_avoids_forced_broadcasts_and_python_udfs(
    spark, awkward_dir, configure, plan_of
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(Fleet(spark, awkward_dir).capacity_utilization)
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert all("file_date" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_lien_json_is_parsed_once(spark, awkward_dir, plan_of):
    fleet = Fleet(spark, awkward_dir)
    for df in (fleet.bank_segments, fleet.current_liens):
        assert plan_of(df).count("parseJson") == 1


def test_landings_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    (scan,) = re.findall(
        "FileScan.*fangstdata.*",
        plan_of(credit.exposure_by_species(spark, awkward_dir)),
    )
    assert "GreaterThanOrEqual(siste_fangstdato,2024-01-01)" in scan
    assert (
        "ReadSchema: struct<fartoy_id:string,fangstverdi:double,siste_fangstdato:date,art:string>"
        in scan
    )

    (scan,) = re.findall(
        "FileScan.*fangstdata.*", plan_of(owners.company_year_panel(spark, awkward_dir))
    )
    assert "LessThanOrEqual(file_year,2025)" in scan and "fartoynavn" not in scan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    for report in (fishing.top_vessels_per_species, credit.lending_prospects):
        assert re.search(
            "WindowGroupLimit.*Partial", plan_of(report(spark, awkward_dir))
        )
