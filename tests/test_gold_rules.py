"""Tests of the gold tables' business rules against hand-calculated results."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from quayside.config import DEFAULTS, DNB, FocalBank
from quayside.functions.measures import round_half_away_from_zero
from quayside.operators import accounts, ais, catch, events, gold, liens, peers
from tests.builders import make_source_df, make_lien_document, values

LISTED, UNLISTED = DNB.ids[0], "700000001"
LANDING_LINE_DEFAULTS = {
    "fartoy_id": "1",
    "fangstar": "2024",
    "radiokallesignal_seddel": "LA1",
    "file_year": 2024,
}
VESSEL_DEFAULTS = {"vessel_id": 1, "orgnr": "000000001", "radio_call_sign": "LA1"}


def build_bank_segments(spark, *documents, bank=DNB):
    rows = [
        {"orgnr": f"{n:09d}", "dokumentnummer": "D", "full_json": text}
        for n, text in enumerate(documents, 1)
    ]
    return liens.bank_segments(
        liens.parse_liens(make_source_df(spark, "losore", *rows)), bank
    )


def build_catch_agg(spark, lines, vessels):
    landings = make_source_df(spark, "fangstdata", *lines, **LANDING_LINE_DEFAULTS)
    register = make_source_df(spark, "fartoy", *vessels, **VESSEL_DEFAULTS)
    return catch.catch_agg(landings, register, DEFAULTS.catch_years)


def build_owner_facts(spark, vessels):
    activity = make_source_df(
        spark,
        "ais_stats",
        {"orgnr": "000000001", "ais_days": 4},
        {"orgnr": "000000002", "ais_days": 0},
    )
    return gold.owner_facts(
        make_source_df(spark, "fartoy", *vessels, **VESSEL_DEFAULTS),
        activity,
        build_bank_segments(spark),
        DNB,
    )


def test_creditors_are_classified_as_focal_other_or_neither(spark):
    cases = {
        ((LISTED, None),): (1, 0, 100, 0, 1, None, "DNB only"),
        ((None, "Dnb Leasing"),): (1, 0, 100, 0, 1, None, "DNB only"),
        ((UNLISTED, "A"),): (0, 1, 0, 100, 1, "A", "Other bank"),
        ((UNLISTED, "B"), (UNLISTED, "A")): (0, 1, 0, 200, 1, "A; B", "Other bank"),
        ((LISTED, "X"), (UNLISTED, "A")): (1, 1, 100, 100, 1, "A", "DNB + other"),
        ((None, "A"),): (0, 0, 0, 0, 1, None, "No bank lien"),
        ((UNLISTED, None),): (0, 0, 0, 0, 1, None, "No bank lien"),
    }
    segments = build_bank_segments(
        spark,
        *(make_lien_document(100, *creditors) for creditors in cases),
        make_lien_document(100),
    )
    assert [row[1:] for row in values(liens.with_segment_label(segments, DNB))] == list(
        cases.values()
    )


def test_amounts_are_rounded_and_malformed_documents_yield_no_roles(spark):
    well_formed = [
        make_lien_document(amount, (LISTED, None))
        for amount in (12.5, "-12.5", 2.5e7, "tolv", None, 1e30)
    ]
    # Deliberately malformed: one document is truncated and the other has trailing text.
    malformed = [well_formed[0][:-1], well_formed[0] + " x"]
    rows = values(
        build_bank_segments(spark, *well_formed, *malformed), "orgnr", "dnb_belop"
    )
    assert [amount for _, amount in rows] == [13, -13, 25_000_000, None, None, None]


def test_lien_document_must_be_single_json_object(spark):
    document = make_lien_document(100, (LISTED, None))
    # Deliberately malformed: each suffix could close or extend a JSON wrapper around the document.
    malformed = [
        document + suffix
        for suffix in (',"x":1', "}] junk", '},{"a":1', ",1", ',"x"]', "]")
    ]
    malformed += [f"[{document}]", "null", ""]
    well_formed = [
        f" {document}\n",
        document[:-1] + ', "merknad": "a", "merknad": "b"}',
    ]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    liens_df = make_source_df(
        spark,
        "losore",
        *({"full_json": text} for text in malformed + well_formed),
        orgnr="1",
        dokumentnummer="D",
    )
    reasons = dict(values(liens.validate_liens(liens_df, DNB), "full_json", "reason"))
    assert reasons == dict.fromkeys(malformed, "bad_json") | dict.fromkeys(well_formed)
    assert values(
        build_bank_segments(spark, *malformed, *well_formed), "dnb_belop"
    ) == [(100,), (100,)]


def test_profile_landings_counts_lines_and_ranks_species(spark):
    lines = [
        {"art": "Sei"},
        {"art": "Torsk"},
        {"art": "Torsk", "fangstar": "24"},
        {"fangstar": None},
        {},
        {},
    ]
    assert catch.profile_landings(
        make_source_df(spark, "fangstdata", *lines, **LANDING_LINE_DEFAULTS)
    ).first() == (["Torsk", "Sei"], 6, 2)
    assert catch.profile_landings(make_source_df(spark, "fangstdata")).first() == (
        [],
        0,
        0,
    )


def test_focal_bank_is_configurable(spark):
    bank = FocalBank(ids=(UNLISTED,), name_pattern="ø.y", label="Øy")
    creditors = [(UNLISTED, "A"), ("1", "Ø.Y Bank"), ("1", "Øxy Bank"), (LISTED, "DNB")]
    segments = build_bank_segments(
        spark, *(make_lien_document(1, creditor) for creditor in creditors), bank=bank
    )
    labels = values(liens.with_segment_label(segments, bank), "orgnr", "bank_segment")
    assert [label for _, label in labels] == [
        "Øy only",
        "Øy only",
        "Other bank",
        "Other bank",
    ]


def test_keeps_only_company_statements_for_configured_years(spark):
    statement_defaults = {
        "offentlignr": 12345678.0,
        "regnskapsar": 2024,
        "regnskapstypekode": "R",
        "totaleinntekter": 1500.0,
    }
    valid_rows = [{}, {"offentlignr": 1234567891.0}, {"offentlignr": 2.5}]
    finstat = make_source_df(
        spark,
        "finstat",
        *valid_rows,
        {"regnskapstypekode": "K"},
        {"regnskapsar": 2025},
        **statement_defaults,
    )
    cleaned = accounts.finstat_clean(finstat, DEFAULTS.accounts_years)
    assert values(cleaned, "orgnr", "revenue_knok") == [
        ("000000002", 1.5),
        ("012345678", 1.5),
        ("123456789", 1.5),
    ]


def test_latest_event_breaks_ties_by_summary_and_flags_announcements(spark):
    latest_ts = datetime(2026, 1, 5, 12)
    ledger = make_source_df(
        spark,
        "ledger",
        {"summary": "a", "valid_time": latest_ts},
        {"summary": "b", "valid_time": latest_ts},
        {"summary": "c"},
        {"summary": "d", "valid_time": datetime(2026, 1, 1)},
        {"orgnr": "2", "data_source": "doffin", "summary": "e"},
        {"orgnr": "3"},
        orgnr="1",
        data_source="kunngjoring",
    )
    columns = [
        "orgnr",
        "latest_kunngj_event",
        "latest_kunngj_event_ts",
        "kunngj_count_60d",
    ]
    latest_events = events.latest_events(ledger)
    assert values(latest_events, *columns) == [
        ("1", "b", latest_ts, 1),
        ("2", None, None, 0),
        ("3", None, None, 1),
    ]


def test_catch_is_summed_then_rounded(spark):
    trip = {"siste_fangstdato": date(2024, 5, 1), "art": "Torsk"}
    lines = [
        trip
        | {"redskap_hovedgruppe": "Garn", "rundvekt": 1200.0, "fangstverdi": 2500.0},
        trip | {"redskap_hovedgruppe": "Trål", "rundvekt": 50.0, "fangstverdi": -900.0},
        {"fartoy_id": "2"},
    ]
    columns = [
        "catch_tonnes",
        "catch_value_knok",
        "gear_types",
        "primary_gear",
        "landing_days",
        "n_species",
    ]
    assert values(build_catch_agg(spark, lines, [{}]), "fartoy_id", *columns) == [
        ("1", 1.3, 3.0, "Garn/Trål", "Trål", 1, 1),
        ("2", None, 0.0, None, None, 0, 0),
    ]


def test_shared_call_sign_attributes_catch_to_every_owner(spark):
    vessels = [
        {"name": "A"},
        {"vessel_id": 2},
        {"vessel_id": 3, "orgnr": "000000002", "name": "B"},
    ]
    result = build_catch_agg(spark, [{"rundvekt": 1000.0, "fartoynavn": "Z"}], vessels)
    assert values(result, "orgnr", "catch_tonnes", "vessel_name") == [
        ("000000001", 2.0, "Z"),
        ("000000002", 1.0, "B"),
    ]


def test_distinct_counts_stay_exact_beyond_bitmask_capacity(spark):
    start_date = date(2023, 12, 1)
    lines = [
        {
            "siste_fangstdato": start_date + timedelta(n % 500),
            "art": f"S{n % 150}",
            "redskap_hovedgruppe": f"G{n % 7}",
        }
        for n in range(1500)
    ]
    assert values(build_catch_agg(spark, lines, [{}]), "landing_days", "n_species") == [
        (500, 150)
    ]


def test_quartiles_are_interpolated_over_vessels_with_positive_catch(spark):
    lines = [
        {"fartoy_id": str(kg), "rundvekt": float(kg)}
        for kg in (49, 10_000, 20_000, 30_000, 40_000)
    ]
    benchmarks = peers.ref_groups(build_catch_agg(spark, lines, [{}]), 2024)
    assert values(benchmarks) == [(None, None, 4, 17.5, 25.0, 32.5, 0.0, 0.0)]


def test_second_mmsi_duplicates_row_and_doubles_its_weight_in_averages(spark):
    lines = [
        {"rundvekt": 10_000.0},
        {"fartoy_id": "2", "radiokallesignal_seddel": "LA2", "rundvekt": 40_000.0},
    ]
    vessels = [{}, {"vessel_id": 2, "radio_call_sign": "LA2", "orgnr": "000000002"}]
    pairs = ais.callsign_mmsi_pairs(
        make_source_df(
            spark, "nsr", {"mmsino": 1}, {"mmsino": 1}, {"mmsino": 2}, callsign="LA1"
        )
    )
    panel = gold.fleet_panel(
        catch=build_catch_agg(spark, lines, vessels),
        accounts=accounts.finstat_clean(
            make_source_df(spark, "finstat"), DEFAULTS.accounts_years
        ),
        positions=ais.positions_by_call_sign(pairs, make_source_df(spark, "ais_live")),
        owners=build_owner_facts(spark, vessels),
    )
    assert values(panel, "fartoy_id", "bank_segment") == [
        ("1", None),
        ("1", None),
        ("2", None),
    ]
    capacity = gold.capacity_utilization(panel)
    assert values(capacity, "n_vessels", "avg_catch_tonnes", "cpue_tonnes_per_das") == [
        (2, 20.0, 2.5)
    ]


def test_portfolio_metrics(spark):
    peer_group = {"lengdegruppe": "L", "redskap_hovedgruppe": "Garn"}
    lines = [
        peer_group | {"rundvekt": 30_000.0, "fangstverdi": 600_000.0},
        peer_group | {"rundvekt": 20_000.0, "fangstar": "2023"},
        peer_group | {"fartoy_id": "9", "rundvekt": 15_000.0},
        peer_group
        | {
            "fartoy_id": "2",
            "radiokallesignal_seddel": "LA2",
            "rundvekt": 5_000.0,
            "fangstar": "2023",
        },
    ]
    vessels = [{"build_year": 2000}, {"vessel_id": 2, "radio_call_sign": "LA2"}]
    vessels.append({"vessel_id": 3, "radio_call_sign": None, "orgnr": None})
    catch_df = build_catch_agg(spark, lines, vessels)
    portfolio = gold.portfolio_vessel(
        register=make_source_df(spark, "fartoy", *vessels, **VESSEL_DEFAULTS),
        catch=catch_df,
        accounts=accounts.finstat_clean(
            make_source_df(spark, "finstat"), DEFAULTS.accounts_years
        ),
        positions=ais.positions_by_call_sign(
            ais.callsign_mmsi_pairs(make_source_df(spark, "nsr")),
            make_source_df(spark, "ais_live"),
        ),
        owners=build_owner_facts(spark, vessels),
        benchmarks=peers.ref_groups(catch_df, 2024),
        events=events.latest_events(make_source_df(spark, "ledger")),
    )
    metric_columns = [
        "prior_catch",
        "yoy_catch_pct",
        "cpue",
        "nok_per_tonne",
        "ref_catch_p50",
        "vs_ref_catch_ratio",
    ]
    assert values(portfolio, "vessel_id", "vessel_age", *metric_columns) == [
        (1, 26, 20.0, 50.0, 7.5, 20_000.0, 23.0, 1.33),
        (2, *[None] * 7),
    ]
    assert len(portfolio.columns) == 64


def test_rounding_uses_binary_value_with_ties_away_from_zero(spark):
    cases = [
        round_half_away_from_zero("1.005D", 2),
        round_half_away_from_zero("0.285D", 2),
        round_half_away_from_zero("-2.5D"),
        round_half_away_from_zero("0.25D", 1),
    ]
    assert tuple(spark.range(1).select(cases).first()) == (1.0, 0.28, -3.0, 0.3)


@pytest.mark.parametrize(
    "change",
    [
        {"catch_years": range(0)},
        {"accounts_years": range(2020, 2026, 2)},
        {"ledger_files": 0},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        replace(DEFAULTS, **change)
