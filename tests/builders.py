"""Builders for small source tables. All names, numbers and documents in the tests are synthetic."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.schemas import SOURCE_COLUMNS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(source: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the source's schema. Columns omitted from a row are null."""
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(SOURCE_COLUMNS[source])
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SOURCE_COLUMNS[source].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_source_df(
    spark: SparkSession, source: str, *rows: dict, **defaults
) -> DataFrame:
    """Build a DataFrame with the source's schema. ``defaults`` supplies values for columns a row omits."""
    return spark.createDataFrame(
        make_arrow_table(source, (defaults | row for row in rows)),
        to_ddl(SOURCE_COLUMNS[source]),
    )


def make_file_counting_landings(
    spark: SparkSession, output_dir: Path, years: list[int]
) -> DataFrame:
    """Build a single-partition landings DataFrame with 64 rows per year.

    ``besetning`` holds the number of part files under ``output_dir`` when the row was generated.
    """
    # The rows are too large to buffer all at once, so the last is generated after the first have been consumed.
    table = make_arrow_table(
        "fangstdata",
        ({"file_year": year, "fartoynavn": "x" * 250_000} for year in years),
    )
    column_index = table.schema.get_field_index("besetning")

    def generate_batches(_):
        for _ in range(64):
            n_files = pa.array(
                [len(list(output_dir.rglob("part-*")))] * len(years), pa.int32()
            )
            yield from table.set_column(column_index, "besetning", n_files).to_batches()

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, to_ddl(SOURCE_COLUMNS["fangstdata"])
    )


def write_parquet_file(path: Path, table: pa.Table) -> str:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def make_lien_document(
    amount: object, *creditors: tuple[str | None, str | None]
) -> str:
    """Build a JSON lien document with one debtor role and the given (orgnr, name) creditors."""
    roles = [
        {"rollegruppetype": "rollegruppe.plikt", "rolleinnehaver": {"navn": "Debtor"}}
    ]
    for orgnr, name in creditors:
        holder = {"navn": name, "organisasjonsnummer": orgnr}
        roles.append({"rollegruppetype": "rollegruppe.rett", "rolleinnehaver": holder})
    return json.dumps(
        {"krav": {"belop": [{"belop": amount}, {"belop": 1}]}, "roller": roles}
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
