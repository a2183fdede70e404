"""Jobs for lien, lender and credit risk analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULTS, Settings
from quayside.operators import creditors, lending, liens, networks, register
from quayside.plans.fleet import Fleet
from quayside.sources.inputs import Locations, Sources
from quayside.sources.sinks import resolve_output_path, publish


def lien_roles(
    spark: SparkSession, locations: Locations, output_dir: str | None = None
) -> DataFrame:
    """Publish the lien documents as a typed table with one row per role."""
    roles = liens.lien_roles(Fleet(spark, locations).parsed_liens)
    return publish(roles, resolve_output_path(spark, output_dir, "lien_roles"))


def current_liens(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current version of each lien, allocated across its debtors and creditors to avoid double counting."""
    return Fleet(spark, locations, settings).current_liens.drop("n_debtors")


def lender_switches(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return creditors added to or removed from a lien between snapshots, indicating business won and lost."""
    return liens.lender_switches(Fleet(spark, locations).parsed_liens)


def creditor_resolution(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each creditor name variant to a single lender, filling in identifiers and names missing from its roles."""
    return creditors.resolve_creditors(
        Fleet(spark, locations, settings).parsed_liens, settings.focal_bank
    )


def lending_book_rollforward(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each lender's month-end secured lending, with a roll-forward from opening to closing balance."""
    return creditors.book_rollforward(Sources(spark, locations).whole("losore"))


def company_exposure(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's secured debt, the focal bank's share of it, and the ratio of secured debt to assets."""
    fleet = Fleet(spark, locations, settings)
    return lending.company_exposure(fleet.current_liens, fleet.report_year_figures)


def creditor_market_share(spark: SparkSession, locations: Locations) -> DataFrame:
    """Report each lender's borrowers, vessels and market share of secured lending to vessel owners."""
    fleet = Fleet(spark, locations)
    return lending.creditor_market_share(fleet.current_liens, fleet.register)


def shared_borrower_pairs(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return pairs of lenders that share borrowers, with the overlap between their customer bases."""
    return lending.shared_borrower_pairs(Fleet(spark, locations).current_liens)


def bank_segment_summary(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the focal bank's share of the fleet with that of other lenders, by year and length group."""
    fleet = Fleet(spark, locations, settings)
    segments = liens.with_segment_label(fleet.bank_segments, settings.focal_bank)
    return lending.segment_summary(fleet.catch_volumes(), segments)


def exposure_by_municipality(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate secured lending across the home municipalities of the borrowers' vessels."""
    fleet = Fleet(spark, locations, settings)
    return lending.exposure_by_municipality(fleet.current_liens, fleet.register)


def exposure_by_species(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate secured lending across species, weighted by the borrowers' catch value in the report year."""
    fleet = Fleet(spark, locations, settings)
    return lending.exposure_by_species(
        fleet.current_liens, fleet.report_year_earnings(species="art")
    )


def species_price_stress(
    spark: SparkSession,
    locations: Locations,
    drops_pct: Sequence[int] = (10, 25, 50),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stress-test price drops per species, reporting borrowers that would become loss-making and their secured debt."""
    fleet = Fleet(spark, locations, settings)
    earnings = fleet.report_year_earnings(species="art")
    return lending.price_stress(
        fleet.current_liens, earnings, fleet.report_year_figures, drops_pct
    )


def borrower_seasonality(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the peak month and longest period without income for each of the focal bank's fishing borrowers."""
    fleet = Fleet(spark, locations, settings)
    borrowers = lending.focal_borrowers(fleet.bank_segments, fleet.register)
    return lending.borrower_seasonality(
        borrowers, fleet.report_year_earnings(month="month(siste_fangstdato)")
    )


def portfolio_daily_changes(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vessels that entered or left the portfolio, or changed owner or lending, since the previous snapshot."""
    fleet = Fleet(spark, locations, settings)
    return register.portfolio_changes(
        fleet.sources.whole("fartoy"), fleet.parsed_liens, settings.focal_bank
    )


def credit_watchlist(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the focal bank's vessel-owning borrowers with risk indicators in catch, accounts or announcements."""
    fleet = Fleet(spark, locations, settings)
    year = settings.report_year
    borrowers = lending.focal_borrowers(fleet.bank_segments, fleet.register)
    catch = fleet.catch_volumes(year - 1, year)
    return lending.credit_watchlist(
        borrowers, catch, fleet.report_year_figures, fleet.latest_events, year
    )


def lending_prospects(
    spark: SparkSession,
    locations: Locations,
    count: int = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``count`` highest-earning profitable owners per length group that do not yet borrow from the focal bank."""
    fleet = Fleet(spark, locations, settings)
    year = settings.report_year
    catch = fleet.catch_volumes(year)
    return lending.lending_prospects(
        catch, fleet.report_year_figures, fleet.bank_segments, year, count
    )


def connected_borrowers(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the connected components of companies linked by joint liens, with each component's secured debt."""
    return networks.connected_borrowers(Fleet(spark, locations, settings).current_liens)


def distress_distance(
    spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of hops in the joint-lien graph from each borrower to a company with negative equity."""
    fleet = Fleet(spark, locations, settings)
    return networks.distress_distance(fleet.current_liens, fleet.report_year_figures)
