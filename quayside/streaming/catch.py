"""Running catch totals over a stream of landing lines."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.aggregates import sum_where, total
from quayside.functions.columns import alias_columns
from quayside.functions.measures import to_thousands
from quayside.operators.catch import owners_by_call_sign
from quayside.operators.joins import lookup_join
from quayside.sources.batch_tables import KeyedTable
from quayside.staging import stage
from quayside.streaming.base import StreamJob

OWNER_MONTH_KEY = ["orgnr", "month_start"]
TOTAL_COLUMNS = {
    "orgnr": "string",
    "month_start": "date",
    "n_lines": "bigint",
    "kg": "double",
    "nok": "double",
}
SUM_COLUMNS = ["n_lines", "kg", "nok"]


class CatchTotals(StreamJob):
    """Maintains line count, tonnes and value per owner and month. ``register`` is snapshotted at job creation.

    As in ``catch_agg``, each line is counted once per vessel with a matching call sign. Unmatched
    lines are grouped under a null owner.
    """

    def __init__(self, spark: SparkSession, folder: str, register: DataFrame) -> None:
        super().__init__(spark, folder)
        self.holders = stage(
            owners_by_call_sign(register).select("callsign", "orgnr", "n_vessels")
        )
        self.totals = KeyedTable(
            spark, self.path("totals"), TOTAL_COLUMNS, OWNER_MONTH_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "radiokallesignal_seddel AS callsign",
            "trunc(siste_fangstdato, 'month') AS month_start",
            "rundvekt",
            "fangstverdi",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        call_sign_totals_df = batch_df.groupBy("callsign", "month_start").agg(
            *alias_columns(
                n_lines="count(*)",
                kg=total("rundvekt"),
                nok=sum_where("fangstverdi > 0", "fangstverdi"),
            )
        )
        increments_df = (
            lookup_join(call_sign_totals_df, self.holders, "callsign")
            .groupBy(*OWNER_MONTH_KEY)
            .agg(
                *alias_columns(
                    **{
                        f"added_{name}": f"sum({name} * coalesce(n_vessels, 1))"
                        for name in SUM_COLUMNS
                    }
                )
            )
        )
        existing_df = self.totals.read(
            before=batch_id, matching=batch_df.select("month_start").distinct()
        )
        updated_df = lookup_join(
            increments_df, existing_df, OWNER_MONTH_KEY, nulls_match=True
        ).selectExpr(
            *OWNER_MONTH_KEY,
            *(f"coalesce({name}, 0) + added_{name} AS {name}" for name in SUM_COLUMNS),
        )
        self.totals.merge(batch_id, updated_df)

    def result(self) -> DataFrame:
        amount_columns = alias_columns(
            tonnes=to_thousands("kg"), value_knok=to_thousands("nok")
        )
        return self.totals.read().select(*OWNER_MONTH_KEY, "n_lines", *amount_columns)
