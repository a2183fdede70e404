"""Secured lending analytics: exposure, market share, credit risk and prospects.

``shares`` is always the output of ``liens.current_liens``, which allocates lien amounts without
double counting, and ``financials`` holds one year of ``accounts.key_figures``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import sum_where, total
from quayside.functions.columns import alias_columns
from quayside.functions.measures import safe_divide
from quayside.operators.catch import filter_with_owner
from quayside.operators.companies import owners_by_landing_id, vessel_counts
from quayside.operators.joins import lookup_join
from quayside.operators.landings import filter_by_catch_years
from quayside.operators.ranking import value_ranks
from quayside.operators.rows import get_parallelism, top_n_per_key
from quayside.staging import stage

CREDITORS_PER_BLOCK = 256
WARNING_SIGNALS = ["value_drop", "made_loss", "negative_equity", "announced"]


def borrower_debt(shares: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate secured debt (``total_nok``), the focal bank's portion (``focal_nok``) and ``extra_aggs`` per borrower."""
    return shares.groupBy("orgnr").agg(
        *alias_columns(
            **extra_aggs,
            total_nok=total("share_nok"),
            focal_nok=total("if(is_focal, share_nok, 0)"),
        )
    )


def focal_borrowers(segments: DataFrame, register: DataFrame) -> DataFrame:
    """Return the focal bank's borrowers that own a vessel, with ``dnb_belop`` and ``n_vessels``."""
    return (
        segments.filter("is_dnb = 1")
        .select("orgnr", "dnb_belop")
        .join(vessel_counts(register), "orgnr")
    )


def company_exposure(shares: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute lien and creditor counts, secured debt, focal bank share and debt-to-assets ratio per borrower."""
    debt = borrower_debt(
        shares,
        n_liens="count(DISTINCT dokumentnummer)",
        n_creditors="count(DISTINCT creditor_id)",
    )
    return debt.join(
        financials.select("orgnr", "total_assets_knok"), "orgnr", "left"
    ).select(
        *debt.columns,
        *alias_columns(
            focal_share=safe_divide("focal_nok", "total_nok"),
            secured_to_assets=safe_divide("total_nok", "total_assets_knok * 1000"),
        ),
    )


def creditor_market_share(shares: DataFrame, register: DataFrame) -> DataFrame:
    """Compute lien, borrower and vessel counts, exposure, market share and rank per creditor of vessel owners."""
    loans = lookup_join(shares, vessel_counts(register), "orgnr", "inner")
    # Liens and borrowers are many-to-many, so count each in its own grouping set.
    subtotals = loans.groupingSets(
        [["creditor_id", "dokumentnummer"], ["creditor_id", "orgnr"]],
        "creditor_id",
        "dokumentnummer",
        "orgnr",
    ).agg(*alias_columns(n_vessels="max(n_vessels)", nok="sum(share_nok)"))
    creditors = stage(
        subtotals.groupBy("creditor_id").agg(
            *alias_columns(
                n_liens="count(dokumentnummer)",
                n_borrowers="count(orgnr)",
                n_vessels="sum(if(orgnr IS NULL, 0, n_vessels))",
                exposure_nok=total("if(orgnr IS NULL, 0, nok)"),
            )
        )
    )
    market_total = creditors.agg(F.sum("exposure_nok")).scalar()
    ranks = value_ranks(creditors, [], "n_borrowers").selectExpr(
        "n_borrowers", "n_above + 1 AS borrower_rank"
    )
    return lookup_join(
        creditors.withColumn("market_share", safe_divide("exposure_nok", market_total)),
        ranks,
        "n_borrowers",
    )


def _count_block_pairs(
    creditor_edges: DataFrame, creditors_per_block: int
) -> DataFrame:
    """Hash the creditors of each borrower or lien into blocks, and count occurrences of each distinct block pair.

    Each block is also paired with itself, which is the only pair for most borrowers and liens.
    An empty block is null and produces no creditor pairs downstream.
    """
    item_keys = ["kind", "item"]
    counts = creditor_edges.groupBy(*item_keys).count().filter("count > 1")
    blocks = (
        lookup_join(
            creditor_edges,
            counts.selectExpr(
                *item_keys, f"int(ceil(count / {creditors_per_block})) AS n_blocks"
            ),
            item_keys,
            "inner",
        )
        .groupBy(
            *item_keys,
            "n_blocks",
            *alias_columns(block="pmod(hash(creditor_id), n_blocks)"),
        )
        .agg(*alias_columns(creditors="sort_array(collect_list(creditor_id))"))
    )
    return (
        blocks.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS partner")
        .groupBy(
            *item_keys,
            *alias_columns(
                low="least(block, partner)", high="greatest(block, partner)"
            ),
        )
        .agg(
            *alias_columns(
                these="max(if(block <= partner, creditors, NULL))",
                those="max(if(block >= partner, creditors, NULL))",
            )
        )
        .groupBy("these", "those")
        .agg(
            *alias_columns(
                borrowers="count_if(kind = 'orgnr')",
                liens="count_if(kind = 'dokumentnummer')",
            )
        )
    )


def shared_borrower_pairs(
    shares: DataFrame, creditors_per_block: int = CREDITORS_PER_BLOCK
) -> DataFrame:
    """Compute shared borrowers, joint liens and Jaccard similarity for creditor pairs with a common borrower.

    Every pair must be generated for the output, but pairs are expanded per distinct pair of creditor
    blocks rather than per borrower or lien. This spreads a skewed borrower with thousands of creditors
    over many tasks, while a million borrowers with the same two lenders generate only one pair.
    """
    loans = shares.filter("creditor_id IS NOT NULL")
    creditor_edges = stage(
        loans.unpivot(
            "creditor_id", ["orgnr", "dokumentnummer"], "kind", "item"
        ).distinct()
    )
    pairs = (
        _count_block_pairs(creditor_edges, creditors_per_block)
        .repartition(get_parallelism(creditor_edges), "those", "these")
        .selectExpr(
            "borrowers",
            "liens",
            "those",
            "these != those AS apart",
            "explode(these) AS this",
        )
        .selectExpr("borrowers", "liens", "apart", "this", "explode(those) AS that")
        .filter("apart OR this < that")
        .groupBy(
            *alias_columns(
                creditor_a="least(this, that)", creditor_b="greatest(this, that)"
            )
        )
        .agg(*alias_columns(n_shared="sum(borrowers)", n_joint_liens="sum(liens)"))
    )
    borrower_counts = (
        creditor_edges.filter("kind = 'orgnr'").groupBy("creditor_id").count()
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            borrower_counts.toDF(f"creditor_{side}", f"n_{side}"),
            f"creditor_{side}",
        )
    return pairs.withColumn(
        "overlap", F.expr("n_shared / (n_a + n_b - n_shared)")
    ).drop("n_a", "n_b")


def segment_summary(catch: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate vessels, owners and catch by year, length group and ``bank_segment``, with each segment's value share."""
    segment_totals = (
        lookup_join(
            filter_with_owner(catch), segments.select("orgnr", "bank_segment"), "orgnr"
        )
        .groupBy("year", "length_group", "bank_segment")
        .agg(
            *alias_columns(
                n_vessels="count(DISTINCT fartoy_id)",
                n_owners="count(DISTINCT orgnr)",
                catch_tonnes=total("catch_tonnes"),
                catch_value_knok=total("catch_value_knok"),
            )
        )
    )
    total_value = "sum(catch_value_knok) OVER (PARTITION BY year, length_group)"
    return segment_totals.withColumn(
        "value_share", safe_divide("catch_value_knok", total_value)
    )


def exposure_by_municipality(shares: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate secured debt by home municipality, allocating each borrower's debt equally across its vessels."""
    municipality_counts = (
        filter_with_owner(register)
        .groupBy("orgnr", "municipality_code")
        .agg(*alias_columns(n_here="count(*)"))
    )
    borrowers = borrower_debt(shares).join(vessel_counts(register), "orgnr")
    return (
        lookup_join(municipality_counts, borrowers, "orgnr", "inner")
        .groupBy("municipality_code")
        .agg(
            *alias_columns(
                n_vessels="sum(n_here)",
                n_borrowers="count(*)",
                total_nok="sum(total_nok * n_here / n_vessels)",
                focal_nok="sum(focal_nok * n_here / n_vessels)",
            )
        )
    )


def owner_earnings(
    landings: DataFrame, register: DataFrame, year: int, **group_exprs: str
) -> DataFrame:
    """Sum positive catch values in ``year`` as ``nok``, grouped by vessel owner and ``group_exprs``."""
    return (
        filter_by_catch_years(landings, year, year)
        .filter("fangstverdi > 0")
        .groupBy("fartoy_id", *alias_columns(**group_exprs))
        .agg(*alias_columns(nok="sum(fangstverdi)"))
        .join(owners_by_landing_id(register), "fartoy_id")
        .groupBy("orgnr", *group_exprs)
        .agg(*alias_columns(nok="sum(nok)"))
    )


def exposure_by_species(shares: DataFrame, earnings: DataFrame) -> DataFrame:
    """Aggregate secured debt by ``species``, allocating each borrower's debt in proportion to its ``owner_earnings``."""
    return (
        earnings.withColumn(
            "weight", F.expr("nok / sum(nok) OVER (PARTITION BY orgnr)")
        )
        .join(borrower_debt(shares), "orgnr")
        .groupBy("species")
        .agg(
            *alias_columns(
                n_borrowers="count(*)",
                total_nok="sum(total_nok * weight)",
                focal_nok="sum(focal_nok * weight)",
            )
        )
    )


def price_stress(
    shares: DataFrame,
    earnings: DataFrame,
    financials: DataFrame,
    price_drops_pct: Sequence[int],
) -> DataFrame:
    """Count the profitable borrowers that would make a loss, and sum their secured debt, per species and price drop.

    ``earnings`` is ``owner_earnings`` grouped by ``species``. Catch and costs are held constant, so
    all lost revenue is deducted from net income. The result is therefore an upper bound for one year.
    """
    profits = financials.filter("net_income_knok >= 0").selectExpr(
        "orgnr", "net_income_knok * 1000 AS profit_nok"
    )
    scenarios = (
        earnings.filter("species IS NOT NULL")
        .join(borrower_debt(shares).join(profits, "orgnr"), "orgnr")
        .withColumn("price_drop_pct", F.explode(F.lit(list(price_drops_pct))))
        .withColumn("tipped", F.expr("nok * price_drop_pct / 100 > profit_nok"))
    )
    return scenarios.groupBy("species", "price_drop_pct").agg(
        *alias_columns(
            n_borrowers="count(*)",
            lost_income_nok="sum(nok * price_drop_pct / 100)",
            n_tipped="count_if(tipped)",
            tipped_total_nok=sum_where("tipped", "total_nok"),
            tipped_focal_nok=sum_where("tipped", "focal_nok"),
        )
    )


def borrower_seasonality(borrowers: DataFrame, earnings: DataFrame) -> DataFrame:
    """Compute each borrower's income seasonality, for use in planning repayment schedules.

    ``earnings`` is ``owner_earnings`` grouped by ``month``. ``longest_dry_months`` is the longest run of
    consecutive months without income, wrapping around from December to January.
    """
    owner_window = "OVER (PARTITION BY orgnr ORDER BY month)"
    next_month = (
        f"coalesce(lead(month) {owner_window}, first(month) {owner_window} + 12)"
    )
    seasonality = (
        earnings.withColumn("dry_months", F.expr(f"{next_month} - month - 1"))
        .groupBy("orgnr")
        .agg(
            *alias_columns(
                income_nok="sum(nok)",
                active_months="count(*)",
                peak_month="min_by(month, struct(-nok, month))",
                peak_share="max(nok) / sum(nok)",
                longest_dry_months="max(dry_months)",
            )
        )
    )
    return borrowers.join(seasonality, "orgnr")


def credit_watchlist(
    borrowers: DataFrame,
    catch: DataFrame,
    financials: DataFrame,
    events: DataFrame,
    year: int,
) -> DataFrame:
    """Return the ``focal_borrowers`` with at least one warning signal in ``year``.

    The signals are a year-over-year drop in catch value of more than 50%, a net loss, negative equity,
    and a recent official announcement. Missing data does not trigger a signal.
    """
    catch_values = (
        filter_with_owner(catch)
        .filter(f"year IN ({year - 1}, {year})")
        .groupBy("orgnr")
        .agg(
            *alias_columns(
                value_now=f"sum(if(year = {year}, catch_value_knok, 0))",
                value_before=f"sum(if(year = {year}, 0, catch_value_knok))",
            )
        )
    )
    signals = (
        borrowers.join(catch_values, "orgnr", "left")
        .join(financials, "orgnr", "left")
        .join(events, "orgnr", "left")
        .selectExpr(
            "orgnr",
            "dnb_belop",
            "(value_before > 0 AND value_now < value_before / 2) IS TRUE AS value_drop",
            "(net_income_knok < 0) IS TRUE AS made_loss",
            "(equity_knok < 0) IS TRUE AS negative_equity",
            "(kunngj_count_60d = 1) IS TRUE AS announced",
        )
    )
    n_signals = F.expr(" + ".join(f"int({name})" for name in WARNING_SIGNALS))
    return signals.withColumn("n_signals", n_signals).filter("n_signals > 0")


def lending_prospects(
    catch: DataFrame, financials: DataFrame, segments: DataFrame, year: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` profitable owners by catch value per length group, excluding focal bank borrowers."""
    earnings = (
        filter_with_owner(catch)
        .filter(f"year = {year}")
        .groupBy("length_group", "orgnr")
        .agg(*alias_columns(catch_value_knok="sum(catch_value_knok)"))
        .filter("catch_value_knok > 0")
    )
    prospects = (
        earnings.join(financials.filter("net_income_knok > 0"), "orgnr")
        .join(segments, "orgnr", "left")
        .filter("is_dnb IS DISTINCT FROM 1")
    )
    ranked = top_n_per_key(
        prospects,
        ["length_group"],
        [F.desc("catch_value_knok"), "orgnr"],
        top_n,
        "prospect_rank",
    )
    detail_columns = [
        "catch_value_knok",
        "net_income_knok",
        "other_belop",
        "other_bank_names",
    ]
    return ranked.select("length_group", "prospect_rank", "orgnr", *detail_columns)
