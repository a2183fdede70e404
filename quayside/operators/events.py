"""Aggregations and delivery checks for the corporate event ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.operators.rows import first_per_key

# The ledger's ``data_source`` values for the tracked event sources.
VESSEL_EVENTS = "fiskeridir_vessel"
ROLE_CHANGES = "roller"
COMPANY_REGISTER = "enheter"
ANNOUNCEMENTS = "kunngjoring"
PROCUREMENT = "doffin"
TRACKED_SOURCES = [
    VESSEL_EVENTS,
    ROLE_CHANGES,
    COMPANY_REGISTER,
    ANNOUNCEMENTS,
    PROCUREMENT,
]

# Maps each source shown in the portfolio to the column that holds its latest event.
LATEST_COLUMNS = {
    VESSEL_EVENTS: "latest_vessel_event",
    ROLE_CHANGES: "latest_roller_event",
    COMPANY_REGISTER: "latest_enheter_event",
    ANNOUNCEMENTS: "latest_kunngj_event",
}

# Deduplication key: rows that match on these columns are deliveries of the same event.
EVENT_KEY = ["orgnr", "data_source", "summary", "valid_time"]
COMPANY_SOURCE_KEY = ["orgnr", "data_source"]


def filter_tracked_events(ledger: DataFrame) -> DataFrame:
    """Keep rows from tracked sources that have a non-null ``orgnr``."""
    return ledger.filter(
        F.isnotnull("orgnr") & F.col("data_source").isin(TRACKED_SOURCES)
    )


def get_latest_per_source(events: DataFrame) -> DataFrame:
    """Return the latest row per company and source, ranking undated events last.

    Ties are broken by the greatest summary, then by the latest file date, so the result does not
    depend on input row order.
    """
    order_by = [
        F.desc_nulls_last(name)
        for name in ("valid_time", "summary", "file_date")
        if name in events.columns
    ]
    return first_per_key(events, COMPANY_SOURCE_KEY, order_by)


def latest_events(ledger: DataFrame) -> DataFrame:
    """Return the summary and timestamp of each company's latest event per source in ``LATEST_COLUMNS``.

    Despite its name, ``kunngj_count_60d`` is a 0/1 flag for whether there was an announcement; use
    ``recent_event_counts`` for counts. A company with only procurement notices gets a row with null
    events. Using a single aggregation lets high-volume companies be reduced before the shuffle.
    """
    latest_exprs = {
        name: f"max(if(data_source = '{source}', struct(valid_time, summary), NULL))"
        for source, name in LATEST_COLUMNS.items()
    }
    flattened_columns = [
        column
        for name in latest_exprs
        for column in (f"{name}.summary AS {name}", f"{name}.valid_time AS {name}_ts")
    ]
    announcement_flag = (
        f"bigint({LATEST_COLUMNS[ANNOUNCEMENTS]} IS NOT NULL) AS kunngj_count_60d"
    )
    return (
        filter_tracked_events(ledger)
        .groupBy("orgnr")
        .agg(*alias_columns(**latest_exprs))
        .selectExpr("orgnr", *flattened_columns, announcement_flag)
    )


def recent_event_counts(ledger: DataFrame, days: int) -> DataFrame:
    """Count each company's distinct events that took effect in the ``days`` days ending on the latest file date."""
    age_days = F.datediff(
        ledger.agg(F.max("file_date")).scalar(), F.expr("date(valid_time)")
    )
    return (
        ledger.filter(F.isnotnull("orgnr") & age_days.between(0, days - 1))
        .select(EVENT_KEY)
        .distinct()
        .groupBy("orgnr")
        .agg(
            *alias_columns(
                n_events="count(*)",
                n_announcements=f"count_if(data_source = '{ANNOUNCEMENTS}')",
                n_role_changes=f"count_if(data_source = '{ROLE_CHANGES}')",
                n_procurement=f"count_if(data_source = '{PROCUREMENT}')",
            )
        )
    )


def event_arrival_delays(ledger: DataFrame) -> DataFrame:
    """Compute first-arrival delay and redelivery statistics for each source.

    Delays are whole days, so ``percentile`` keeps one counter per day, not one value per event.
    """
    events = ledger.groupBy(*EVENT_KEY).agg(
        *alias_columns(
            n_rows="count(*)",
            delay="datediff(min(file_date), date(valid_time))",
            last_file_date="max(file_date)",
        )
    )
    return events.groupBy("data_source").agg(
        *alias_columns(
            n_rows="sum(n_rows)",
            n_events="count(*)",
            n_undated="count_if(delay IS NULL)",
            n_future="count_if(delay < 0)",
            n_late="count_if(delay > 1)",
            delay_p50="percentile(delay, array(0.5D, 0.95D))[0]",
            delay_p95="percentile(delay, array(0.5D, 0.95D))[1]",
            max_delay="max(delay)",
            last_file_date="max(last_file_date)",
        )
    )


def daily_file_status(
    ledger: DataFrame, factor: float, lookback_weeks: int = 4
) -> DataFrame:
    """Return the row count and ``status`` of every day from the first file date to the last.

    The gold tables count files rather than days, so they hide delivery gaps. A day is ``missing``
    if it has no file, ``small`` or ``large`` if its row count differs from ``usual_rows`` by more than
    a factor of ``factor``, and otherwise ``ok``. The baseline is the median row count for the same
    weekday over the previous ``lookback_weeks`` weeks, so weekly seasonality is not flagged.
    """
    baseline_window = f"PARTITION BY weekday(file_date) ORDER BY file_date RANGE BETWEEN {7 * lookback_weeks} PRECEDING AND 1 PRECEDING"
    file_row_counts = ledger.groupBy("file_date").agg(*alias_columns(n_rows="count(*)"))
    daily_counts = (
        file_row_counts.selectExpr(
            "explode(sequence(min(file_date), max(file_date))) AS file_date"
        )
        .join(file_row_counts, "file_date", "left")
        .withColumn(
            "usual_rows", F.expr(f"percentile(n_rows, 0.5D) OVER ({baseline_window})")
        )
        .fillna({"n_rows": 0})
    )
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    status = (
        F.when(n_rows == 0, "missing")
        .when(n_rows * factor < baseline, "small")
        .when(n_rows > baseline * factor, "large")
    )
    return daily_counts.withColumn("status", status.otherwise("ok"))
