"""Tests for audit and report business rules, using hand-calculated expected values."""

from datetime import date

import pytest

from quayside.config import DNB
from quayside.operators import accounts, companies, lending, liens, linkage, register
from tests.builders import make_source_df, make_lien_document, values

DAYS = [date(year, 1, 1) for year in range(2020, 2026)]


def test_liens_are_deduplicated_to_latest_parseable_version(spark):
    first_version = make_lien_document(900, ("7", "A"))
    second_version = make_lien_document(
        600, ("7", "A"), ("7", "A again"), (None, "B"), (None, "dnb")
    )
    snapshots = [
        {"orgnr": "1", "full_json": first_version, "snapshot_date": DAYS[0]},
        {"orgnr": "2", "full_json": second_version, "snapshot_date": DAYS[1]},
        # Deliberately truncated to produce malformed JSON.
        {"orgnr": "3", "full_json": first_version[:20], "snapshot_date": DAYS[2]},
    ]
    shares_df = liens.current_liens(
        make_source_df(spark, "losore", *snapshots, dokumentnummer="D"), DNB
    )
    assert values(shares_df, "orgnr", "creditor_id", "is_focal", "share_nok") == [
        (orgnr, *creditor, 100.0)
        for orgnr in "123"
        for creditor in ((None, True), ("7", False))
    ]


def test_returning_creditor_is_marked_as_won(spark):
    creditors_by_day = zip(DAYS, ["ab", "a", "", "b"])
    rows = [
        {"snapshot_date": day, "full_json": make_lien_document(1, *zip(ids, ids))}
        for day, ids in creditors_by_day
    ]
    switches_df = liens.lender_switches(
        liens.parse_liens(make_source_df(spark, "losore", *rows, dokumentnummer="D"))
    )
    assert values(switches_df.drop("dokumentnummer")) == [
        (DAYS[1], "b", DAYS[0], "lost"),
        (DAYS[3], "a", DAYS[1], "lost"),
        (DAYS[3], "b", DAYS[1], "won"),
    ]


def test_absence_from_snapshot_ends_ownership_period(spark):
    owners = {DAYS[0]: "A", DAYS[1]: "A", DAYS[3]: "A", DAYS[4]: None, DAYS[5]: None}
    rows = [
        {"vessel_id": 1, "snapshot_date": day, "orgnr": owner}
        for day, owner in owners.items()
    ]
    snapshots_df = make_source_df(
        spark, "fartoy", *rows, {"vessel_id": 2, "snapshot_date": DAYS[2]}
    )
    periods_df = register.owner_history(snapshots_df).filter("vessel_id = 1")
    assert values(periods_df, "valid_from", "valid_to", "orgnr", "n_snapshots") == [
        (DAYS[0], DAYS[2], "A", 2),
        (DAYS[3], DAYS[4], "A", 1),
        (DAYS[4], None, None, 2),
    ]
    changes_df = register.register_changes(snapshots_df).filter("vessel_id = 1")
    assert values(changes_df, "snapshot_date", "change_type", "changed_columns") == [
        (DAYS[2], "removed", None),
        (DAYS[3], "added", None),
        (DAYS[4], "changed", "orgnr"),
    ]


def test_landing_recovery_uses_first_rule_with_unique_vessel_match(spark):
    call_signs = [
        (1, "LA1", 1),
        (2, "LB2", 1),
        (3, "lb-2", 1),
        (3, "LB2", 0),
        (9, "GONE", 0),
    ]
    rows = [
        {
            "vessel_id": vessel_id,
            "radio_call_sign": call_sign,
            "snapshot_date": DAYS[day_index],
        }
        for vessel_id, call_sign, day_index in call_signs
    ]
    snapshots_df = make_source_df(spark, "fartoy", *rows)
    landing_keys = [
        ("2", "l a 1"),
        (None, "la 1"),
        (None, "lb 2"),
        (None, "GONE"),
        (None, "LA1"),
    ]
    landings_df = make_source_df(
        spark,
        "fangstdata",
        *(
            {"fartoy_id": vessel_id, "radiokallesignal_seddel": call_sign}
            for vessel_id, call_sign in landing_keys
        )
    )
    recovered_df = linkage.recover_unmatched_landings(
        landings_df, snapshots_df.filter("year(snapshot_date) = 2021"), snapshots_df
    )
    assert values(recovered_df, "callsign", "method", "vessel_id") == [
        ("GONE", "none", None),
        ("l a 1", "vessel_id", 2),
        ("la 1", "clean_sign", 1),
        ("lb 2", "former_sign", 3),
    ]


def test_missing_year_resets_consecutive_loss_count(spark):
    net_income_by_year = {2020: -1.0, 2021: -1.0, 2023: -1.0, 2024: 5.0}
    rows = [
        {"regnskapsar": year, "arsresultat": net_income}
        for year, net_income in net_income_by_year.items()
    ]
    finstat_df = make_source_df(
        spark,
        "finstat",
        *rows,
        offentlignr=1.0,
        regnskapstypekode="R",
        totaleinntekter=10.0
    )
    trends_df = accounts.financial_trends(
        accounts.finstat_clean(finstat_df, range(2020, 2025))
    )
    expected = [(2020, 1, None), (2021, 2, 1.0), (2023, 1, None), (2024, 0, 1.0)]
    assert values(trends_df, "year", "loss_years", "revenue_ratio") == expected


def test_owner_concentration_handles_tie_at_top_10_cutoff(spark):
    catch_df = spark.range(12).selectExpr(
        "2024 AS year",
        "'L' AS length_group",
        "string(id) AS orgnr",
        "if(id = 0, 9D, 1D) AS catch_value_knok",
    )
    (row,) = values(
        companies.owner_concentration(catch_df),
        "n_owners",
        "total_knok",
        "top10_share",
        "hhi",
        "gini",
    )
    assert row == pytest.approx((12, 20, 18 / 20, 92 / 400, 2 * 11 * 8 / (2 * 12 * 20)))


def test_price_stress_flags_only_borrowers_that_become_unprofitable(spark):
    shares_df = spark.sql(
        "VALUES ('1', true, 70D), ('1', false, 30D), ('2', true, 5D) AS t(orgnr, is_focal, share_nok)"
    )
    earnings_df = spark.sql(
        "VALUES ('1', 'Sei', 10000D), ('2', 'Sei', 10000D) AS t(orgnr, species, nok)"
    )
    financials_df = spark.sql(
        "VALUES ('1', 1D), ('2', -1D) AS t(orgnr, net_income_knok)"
    )
    assert values(
        lending.price_stress(shares_df, earnings_df, financials_df, [10, 11])
    ) == [
        ("Sei", 10, 1, 1000.0, 0, 0.0, 0.0),
        ("Sei", 11, 1, 1100.0, 1, 100.0, 70.0),
    ]


def test_longest_earnings_gap_wraps_around_year_end(spark):
    earnings_df = spark.sql(
        "VALUES ('1', 5, 30D), ('1', 8, 10D), ('2', 3, 1D) AS t(orgnr, month, nok)"
    )
    seasonality_df = lending.borrower_seasonality(
        earnings_df.select("orgnr").distinct(), earnings_df
    )
    columns = ["orgnr", "peak_month", "peak_share", "longest_dry_months"]
    assert values(seasonality_df, *columns) == [("1", 5, 0.75, 8), ("2", 3, 1.0, 11)]
