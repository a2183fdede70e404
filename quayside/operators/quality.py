"""Data quality checks for source tables before a run and gold tables after it."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.functions.text import parse_four_digit_year
from quayside.operators.rows import flag_duplicates, union_by_name

# Types that can be upcast and profiled together with a wider type.
WIDER_TYPE = {"int": "bigint", "date": "timestamp_ntz"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank and exact distinct counts for every column of the given tables.

    Columns of the same type are aggregated together across tables, so each column is read once and
    there is one shuffle per type instead of one per column.
    """
    catalog_rows = []
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        columns_by_type = defaultdict(dict)
        for name, dtype in df.dtypes:
            columns_by_type[WIDER_TYPE.get(dtype, dtype)][str(len(catalog_rows))] = name
            catalog_rows.append(
                f"('{len(catalog_rows)}', '{table_name.lower()}', '{name.lower()}')"
            )
        for dtype, names in columns_by_type.items():
            cast_df = df.selectExpr(
                *(
                    f"cast(`{name}` AS {dtype}) AS `{column_no}`"
                    for column_no, name in names.items()
                )
            )
            unpivoted_by_type[dtype].append(
                cast_df.unpivot([], None, "column_no", "value")
            )

    def count_values(dtype: str) -> DataFrame:
        value_counts = (
            union_by_name(unpivoted_by_type[dtype])
            .groupBy("column_no", "value")
            .agg(*alias_columns(n="count(*)"))
        )
        blank_expr = "trim(value) = ''" if dtype == "string" else "false"
        return value_counts.selectExpr(
            "column_no", "n", "value IS NULL AS is_null", f"{blank_expr} AS is_blank"
        )

    spark = next(iter(tables.values())).sparkSession
    column_catalog = spark.sql(
        f"VALUES {', '.join(catalog_rows)} AS columns(column_no, table_name, column_name)"
    )
    column_stats = (
        union_by_name(map(count_values, unpivoted_by_type))
        .groupBy("column_no")
        .agg(
            *alias_columns(
                n_rows="sum(n)",
                n_null="sum(if(is_null, n, 0))",
                n_blank="sum(if(is_blank, n, 0))",
                n_distinct="count_if(NOT is_null)",
            )
        )
    )
    return (
        column_catalog.join(column_stats, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def observe_input_metrics(
    df: DataFrame, file_column: str, observation: Observation
) -> DataFrame:
    """Return ``df`` unchanged, recording ``n_rows``, ``first_file`` and ``last_file`` in ``observation`` when it is read.

    Spark counts a task's rows again if the task is retried. ``is_exact`` is then false, because the
    number of rows observed at offset 0 exceeds the number of partitions.
    """
    # The lower 33 bits of monotonically_increasing_id() hold the row offset within the partition.
    position_columns = alias_columns(
        part_no="spark_partition_id()",
        row_no=f"monotonically_increasing_id() % {2**33}",
    )
    metrics = alias_columns(
        n_rows="count(*)",
        first_file=f"string(min({file_column}))",
        last_file=f"string(max({file_column}))",
        is_exact="count_if(row_no = 0) = size(collect_set(part_no))",
    )
    return (
        df.select("*", *position_columns)
        .observe(observation, *metrics)
        .drop("part_no", "row_no")
    )


def validate_landings(landings: DataFrame) -> DataFrame:
    """Add a ``status`` to each landing line: its first failed check, ``repeat`` if it duplicates a valid line, or ``ok``."""
    status = (
        F.when(parse_four_digit_year("fangstar").isNull(), "bad_year")
        .when(F.expr("fartoy_id IS NULL OR trim(fartoy_id) = ''"), "no_vessel")
        .when(F.expr("siste_fangstdato IS NULL"), "no_date")
        .when(F.expr("rundvekt IS NULL OR rundvekt <= 0"), "bad_weight")
        .when(F.expr("fangstverdi < 0"), "negative_value")
        .when(F.col("is_repeat"), "repeat")
        .otherwise("ok")
    )
    return (
        flag_duplicates(landings, "is_repeat")
        .withColumn("status", status)
        .drop("is_repeat")
    )


def status_totals(validated_landings: DataFrame) -> DataFrame:
    """Aggregate ``validate_landings`` output into line count and total weight per year partition and status."""
    return validated_landings.groupBy("file_year", "status").agg(
        *alias_columns(n_lines="count(*)", total_kg="sum(rundvekt)")
    )


def find_duplicate_gold_keys(panel: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the keys that violate uniqueness in the two vessel-level gold tables."""
    keys = union_by_name(
        [
            panel.selectExpr(
                "'fleet_panel' AS output",
                "fartoy_id AS vessel",
                "orgnr",
                "year",
                "primary_gear",
            ),
            portfolio.selectExpr(
                "'portfolio_vessel' AS output", "string(vessel_id) AS vessel"
            ),
        ]
    )
    return (
        keys.groupBy(*keys.columns)
        .agg(*alias_columns(n_rows="count(*)"))
        .filter("n_rows > 1")
    )


def year_file_totals(landings: DataFrame) -> DataFrame:
    """Return input control totals (line count, weight and value) per file year and raw catch year."""
    return landings.groupBy("file_year", "fangstar").agg(
        *alias_columns(
            n_lines="count(*)", total_kg="sum(rundvekt)", total_nok="sum(fangstverdi)"
        )
    )
