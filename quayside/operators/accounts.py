"""Annual accounts."""

from pyspark.sql import DataFrame

from quayside.functions.columns import alias_columns
from quayside.functions.measures import safe_divide, to_thousands
from quayside.functions.text import orgnr_from_number

# Statement type code for standalone company accounts, as opposed to consolidated group accounts.
COMPANY_STATEMENT = "R"

# Maps each output column (thousand NOK) to its source column (NOK).
AMOUNTS = {
    "revenue_knok": "totaleinntekter",
    "costs_knok": "sumdriftskostnader",
    "ebitda_knok": "driftsresultat",
    "net_income_knok": "arsresultat",
    "total_assets_knok": "sumeiendeler",
    "equity_knok": "sumek",
    "wage_cost_knok": "lonnskostnad",
}

# Ranking columns for deduplicating a company-year's statements, in priority order.
KEY_FIGURES = [
    "revenue_knok",
    "ebitda_knok",
    "net_income_knok",
    "total_assets_knok",
    "equity_knok",
]

# Statements are filed in whole NOK, so allow a rounding difference of 1 NOK.
BALANCE_TOLERANCE_KNOK = 0.0015


def finstat_clean(finstat: DataFrame, years: range) -> DataFrame:
    """Return standalone company accounts for ``years`` in thousand NOK, with join keys matching the other sources.

    Duplicate and restated rows are retained. ``ebitda_knok`` holds the operating result as filed.
    """
    return finstat.filter(
        f"regnskapstypekode = '{COMPANY_STATEMENT}' AND regnskapsar BETWEEN {years[0]} AND {years[-1]}"
    ).select(
        *alias_columns(orgnr=orgnr_from_number("offentlignr"), year="regnskapsar"),
        *alias_columns(
            **{name: to_thousands(source) for name, source in AMOUNTS.items()}
        ),
    )


def key_figures(accounts: DataFrame) -> DataFrame:
    """Deduplicate to one statement per company and year, keeping the one that ranks highest by ``KEY_FIGURES``."""
    return (
        accounts.filter("orgnr IS NOT NULL")
        .groupBy("orgnr", "year")
        .agg(*alias_columns(kept=f"max(struct({', '.join(KEY_FIGURES)}))"))
        .select("orgnr", "year", "kept.*")
    )


def financial_trends(accounts: DataFrame) -> DataFrame:
    """Return ``key_figures`` with margin, equity ratio, year-over-year revenue ratio and consecutive loss years."""
    window = "PARTITION BY orgnr ORDER BY year"
    # Gaps and islands: the year minus the running loss count is constant across consecutive loss years.
    financials = key_figures(accounts).selectExpr(
        "*",
        f"if(lag(year) OVER ({window}) = year - 1, lag(revenue_knok) OVER ({window}), NULL) AS prior_revenue",
        f"year - count_if(net_income_knok < 0) OVER ({window}) AS run",
    )
    return financials.select(
        "orgnr",
        "year",
        *KEY_FIGURES,
        *alias_columns(
            operating_margin=safe_divide("ebitda_knok", "revenue_knok"),
            equity_ratio=safe_divide("equity_knok", "total_assets_knok"),
            revenue_ratio=safe_divide("revenue_knok", "prior_revenue"),
            loss_years="int(count_if(net_income_knok < 0) OVER (PARTITION BY orgnr, run ORDER BY year))",
        ),
    )


def find_invalid_accounts(accounts: DataFrame) -> DataFrame:
    """Return company-years with multiple filings, an operating result that does not reconcile, or equity above assets."""
    return (
        accounts.filter("orgnr IS NOT NULL")
        .groupBy("orgnr", "year")
        .agg(
            *alias_columns(
                n_rows="count(*)",
                n_versions=f"count(DISTINCT struct({', '.join(AMOUNTS)}))",
                n_unbalanced=f"count_if(abs(revenue_knok - costs_knok - ebitda_knok) > {BALANCE_TOLERANCE_KNOK}D)",
                n_equity_above_assets="count_if(equity_knok > total_assets_knok)",
            )
        )
        .filter("n_rows > 1 OR n_unbalanced > 0 OR n_equity_above_assets > 0")
    )
