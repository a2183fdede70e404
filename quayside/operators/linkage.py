"""Record linkage across sources: join coverage, reconciliation and recovery of unmatched records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import total
from quayside.functions.columns import alias_columns
from quayside.functions.measures import to_thousands
from quayside.functions.text import clean_call_sign, trimmed_upper
from quayside.operators.catch import lines_in_years
from quayside.operators.edit_distance import edit_distance_join
from quayside.operators.joins import lookup_join
from quayside.operators.rows import first_per_key, repartition_small_scan, union_by_name
from quayside.staging import stage


def callsign_conflicts(register: DataFrame, transmitter_pairs: DataFrame) -> DataFrame:
    """Find registered call signs that map to multiple vessels or multiple transmitters."""
    vessel_counts = (
        register.filter("radio_call_sign IS NOT NULL")
        .groupBy(*alias_columns(callsign="radio_call_sign"))
        .agg(*alias_columns(n_vessels="count(*)", n_owners="count(DISTINCT orgnr)"))
    )
    transmitter_counts = transmitter_pairs.groupBy("callsign").agg(
        *alias_columns(n_pairs="count(*)")
    )
    return (
        vessel_counts.join(transmitter_counts, "callsign", "left")
        .fillna({"n_pairs": 0})
        .filter("n_vessels > 1 OR n_pairs > 1")
    )


def link_coverage(links: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count each link's source rows with a null join key, or with zero, one or multiple matches in the target.

    A link is a pair of single-column DataFrames: the source keys and the target keys. Both sides are
    counted per key rather than joined, so a hot key on both sides yields one row instead of fanning out.
    """
    spark = next(iter(links.values()))[0].sparkSession
    union_inputs = [
        spark.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(list(links))).alias("link")
        )
    ]
    for link, (source, target) in links.items():
        for keys, side in ((source, "sought"), (target, "found")):
            union_inputs.append(
                keys.selectExpr(
                    f"'{link}' AS link",
                    f"string({keys.columns[0]}) AS key",
                    f"1 AS {side}",
                )
            )
    per_key = (
        union_by_name(union_inputs)
        .groupBy("link", "key")
        .agg(*alias_columns(n="count(sought)", matches="count(found)"))
    )
    return per_key.groupBy("link").agg(
        *alias_columns(
            n_rows="sum(n)",
            n_null_key="sum(if(key IS NULL, n, 0))",
            n_unmatched="sum(if(key IS NOT NULL AND matches = 0, n, 0))",
            n_single="sum(if(key IS NOT NULL AND matches = 1, n, 0))",
            n_multiple="sum(if(key IS NOT NULL AND matches > 1, n, 0))",
        )
    )


def catch_reconciliation(
    landings: DataFrame, register: DataFrame, years: range
) -> DataFrame:
    """Reconcile landed weight against the register per catch year: unmatched, ownerless, owned and overcounted tonnes."""
    per_callsign = (
        lines_in_years(landings, years)
        .groupBy("year", "callsign")
        .agg(*alias_columns(n="count(*)", kg="sum(rundvekt)"))
    )
    owned_vessel_counts = register.groupBy(
        *alias_columns(callsign="radio_call_sign")
    ).agg(*alias_columns(n_owned="count(orgnr)"))
    return (
        lookup_join(per_callsign, owned_vessel_counts, "callsign")
        .groupBy("year")
        .agg(
            *alias_columns(
                n_lines="sum(n)",
                landed_tonnes=to_thousands(total("kg")),
                unmatched_tonnes=to_thousands(total("if(n_owned IS NULL, kg, 0)")),
                ownerless_tonnes=to_thousands(total("if(n_owned = 0, kg, 0)")),
                owned_tonnes=to_thousands(total("if(n_owned > 0, kg, 0)")),
                overcounted_tonnes=to_thousands(
                    total("if(n_owned > 1, kg * (n_owned - 1), 0)")
                ),
            )
        )
    )


def recover_unmatched_landings(
    landings: DataFrame, register: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find the most likely vessel for each (vessel ID, call sign) pair whose call sign is not in the register.

    Fallback rules are tried in order until one matches exactly one registered vessel: the vessel ID on the
    landing note, the call sign normalised for case and punctuation, then that call sign in an earlier snapshot.
    """
    line_counts = landings.groupBy(
        "fartoy_id", *alias_columns(callsign="radiokallesignal_seddel")
    ).agg(*alias_columns(n_lines="count(*)"))
    unmatched = lookup_join(
        line_counts,
        register.selectExpr("radio_call_sign AS callsign").distinct(),
        "callsign",
        "anti",
    )

    normalised_callsign = clean_call_sign("radio_call_sign").alias("clean")
    first_seen = snapshots.groupBy("vessel_id", normalised_callsign).agg(
        *alias_columns(since="min(snapshot_date)")
    )
    historical_callsigns = first_seen.join(register, "vessel_id").filter(
        "since < snapshot_date"
    )

    def build_unique_lookup(callsigns: DataFrame, output_column: str) -> DataFrame:
        unique_match = "if(count(*) = 1, max(struct(vessel_id, orgnr)), NULL)"
        return callsigns.groupBy("clean").agg(
            *alias_columns(**{output_column: unique_match})
        )

    id_lookup = register.selectExpr(
        "string(vessel_id) AS fartoy_id", "struct(vessel_id, orgnr) AS by_id"
    )
    callsign_lookup = build_unique_lookup(
        register.select("vessel_id", "orgnr", normalised_callsign), "by_sign"
    ).join(build_unique_lookup(historical_callsigns, "by_former_sign"), "clean", "full")
    with_id_match = lookup_join(unmatched, id_lookup, "fartoy_id").withColumn(
        "clean", clean_call_sign("callsign")
    )
    return lookup_join(with_id_match, callsign_lookup, "clean").selectExpr(
        "fartoy_id",
        "callsign",
        "n_lines",
        """CASE WHEN by_id IS NOT NULL THEN 'vessel_id'
                WHEN by_sign IS NOT NULL THEN 'clean_sign'
                WHEN by_former_sign IS NOT NULL THEN 'former_sign'
                ELSE 'none' END AS method""",
        "coalesce(by_id, by_sign, by_former_sign).vessel_id AS vessel_id",
        "coalesce(by_id, by_sign, by_former_sign).orgnr AS orgnr",
    )


def match_vessel_names(
    landings: DataFrame, register: DataFrame, max_distance: int
) -> DataFrame:
    """Fuzzy-match names on landings without a vessel ID to the closest registered name within ``max_distance`` edits."""
    landing_names = stage(
        landings.filter("fartoy_id IS NULL AND trim(fartoynavn) != ''")
        .groupBy(trimmed_upper("fartoynavn").alias("note_name"))
        .agg(*alias_columns(n_lines="count(*)"))
    )
    vessel_lookup = stage(
        register.filter("trim(name) != ''")
        .groupBy(trimmed_upper("name").alias("register_name"))
        .agg(
            *alias_columns(
                n_vessels="count(*)", vessel_id="if(count(*) = 1, max(vessel_id), NULL)"
            )
        )
    )
    register_names = vessel_lookup.select("register_name")
    join_condition = F.expr("note_name = register_name")
    exact_matches = landing_names.join(register_names, join_condition).selectExpr(
        "note_name", "register_name", "0 AS distance"
    )
    unmatched = stage(
        landing_names.join(register_names, join_condition, "anti").select("note_name")
    )
    fuzzy_matches = edit_distance_join(
        repartition_small_scan(unmatched),
        repartition_small_scan(register_names),
        max_distance,
    )
    best_matches = exact_matches.union(
        first_per_key(fuzzy_matches, ["note_name"], ["distance", "register_name"])
    )
    return landing_names.join(
        lookup_join(best_matches, vessel_lookup, "register_name"), "note_name", "left"
    ).fillna({"n_vessels": 0})
