"""Aggregation of landing lines into yearly catch per vessel and owner.

Landings are by far the largest source, so they are pre-aggregated to one row per vessel, year and
call sign before being joined to the register. This also keeps high-volume vessels from skewing the
shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.aggregates import (
    BITS_PER_WORD,
    WORDS_PER_YEAR,
    bitset_aggregates,
    concat_distinct,
    sum_where,
)
from quayside.functions.columns import alias_columns
from quayside.functions.measures import round_half_away_from_zero, to_thousands
from quayside.functions.text import parse_four_digit_year
from quayside.operators.joins import lookup_join

VESSEL_YEAR = ["fartoy_id", "year", "callsign"]
CATCH_KEY = ["fartoy_id", "orgnr", "year", "callsign"]

DAY_WORDS = [f"days_{word}" for word in range(WORDS_PER_YEAR)]


def lines_in_years(landings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to lines whose reported catch year is in ``years``, and add ``year`` and ``callsign`` columns."""
    reported_year = F.trim("fangstar")
    return landings.filter(
        reported_year.isin([f"{year:04d}" for year in years])
    ).select(
        "*",
        *alias_columns(
            year=reported_year.try_cast("int"), callsign="radiokallesignal_seddel"
        ),
    )


def common_species(landings: DataFrame) -> DataFrame:
    """Return one row with a ``species`` array of the top ``BITS_PER_WORD`` species, most frequent first."""
    species_counts = (
        landings.filter("art IS NOT NULL")
        .groupBy("art")
        .count()
        .orderBy(F.desc("count"), "art")
    )
    return species_counts.limit(BITS_PER_WORD).agg(
        *alias_columns(
            species="sort_array(collect_list(struct(count, art)), false).art"
        )
    )


def profile_landings(landings: DataFrame) -> DataFrame:
    """Return one row with the ``common_species`` array and the ``lines`` and ``without_year`` counts, in one scan."""
    n_without_year = sum_where(parse_four_digit_year("fangstar").isNull(), "count")
    species_rollup = landings.groupBy("art", "fangstar").count().rollup("art")
    counts = species_rollup.agg(
        *alias_columns(
            is_total="grouping(art) = 1", n="sum(count)", lost=n_without_year
        )
    )
    sorted_counts = counts.filter("is_total OR art IS NOT NULL").orderBy(
        F.desc("is_total"), F.desc("n"), "art"
    )
    return sorted_counts.limit(1 + BITS_PER_WORD).selectExpr(
        "array_compact(sort_array(collect_list(struct(n, art)), false).art) AS species",
        "coalesce(max(n), 0) AS lines",
        "coalesce(max(lost), 0) AS without_year",
    )


def partially_aggregate_landings(
    lines: DataFrame, bitset_species: Column | None = None, **extra_aggs: str
) -> DataFrame:
    """Reduce lines to partial aggregates that can be merged while keeping distinct counts exact.

    Every aggregate is a fixed-width number, which keeps this pass in Spark's code-generated hash
    aggregation; sets or string maxima would force a sort of all lines. String columns are therefore
    grouping keys. Days of the catch year and species in the ``bitset_species`` array are stored in bitsets.
    Any other day or species becomes a grouping key too, so the array affects only performance.
    Partial aggregates can be merged only if built with the same array. ``extra_aggs`` adds named aggregates.
    """
    species_no = (
        F.lit(0)
        if bitset_species is None
        else F.array_position(bitset_species, F.col("art"))
    )
    encoded = lines.select(
        "*",
        *alias_columns(
            day="datediff(siste_fangstdato, make_date(year, 1, 1))",
            species_no=species_no,
        ),
    )
    return encoded.groupBy(
        *VESSEL_YEAR,
        "file_year",
        *alias_columns(
            note_name="fartoynavn",
            length_group="lengdegruppe",
            gear="redskap_hovedgruppe",
            other_day=f"if(day < 0 OR day >= {BITS_PER_WORD * WORDS_PER_YEAR}, day, NULL)",
            other_species="if(species_no = 0, art, NULL)",
        ),
    ).agg(
        *alias_columns(
            kg="sum(rundvekt)",
            nok=sum_where("fangstverdi > 0", "fangstverdi"),
            max_crew="max(besetning)",
            gt="max(bruttotonnasje_annen)",
            species_bits=bitset_aggregates("int(species_no) - 1", 1)[0],
            **dict(zip(DAY_WORDS, bitset_aggregates("day", WORDS_PER_YEAR))),
            **extra_aggs,
        )
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge the output of ``partially_aggregate_landings`` into one unrounded row per vessel, year and call sign."""
    day_count_expr = " + ".join(f"bit_count(bit_or({name}))" for name in DAY_WORDS)
    return partials.groupBy(*VESSEL_YEAR).agg(
        *alias_columns(
            note_name="max(note_name)",
            length_group="max(length_group)",
            gear_types=concat_distinct("gear", "/"),
            primary_gear="max(gear)",
            kg="sum(kg)",
            nok="sum(nok)",
            landing_days=f"bigint({day_count_expr} + size(collect_set(other_day)))",
            n_species="bigint(bit_count(bit_or(species_bits)) + size(collect_set(other_species)))",
            max_crew="max(max_crew)",
            gt="max(gt)",
            last_file_year="max(file_year)",
        )
    )


def vessel_years(
    landings: DataFrame, years: Sequence[int], bitset_species: Column | None = None
) -> DataFrame:
    """Aggregate to one unrounded row per vessel, catch year and call sign, using only the landings."""
    species = (
        common_species(landings).scalar() if bitset_species is None else bitset_species
    )
    return merge_partial_aggregates(
        partially_aggregate_landings(lines_in_years(landings, years), species)
    )


def owners_by_call_sign(register: DataFrame) -> DataFrame:
    """Return one row per call sign and owner, with the vessel count and registered vessel name."""
    return (
        register.filter("radio_call_sign IS NOT NULL")
        .groupBy(*alias_columns(callsign="radio_call_sign"), "orgnr")
        .agg(
            *alias_columns(
                n_vessels="count(*)",
                register_name="max(name)",
                all_named="count(name) = count(*)",
            )
        )
    )


def preferred_name(note_name_col: str) -> Column:
    """Return the registered name, falling back to the landing note's. Requires a join with ``owners_by_call_sign``."""
    return F.expr(f"greatest(register_name, if(all_named, NULL, {note_name_col}))")


def attribute_catch_to_owners(
    totals: DataFrame, register: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Join the rows of ``vessel_years`` to their registered owners on call sign, and round the totals.

    The catch is counted once per vessel with that call sign: two owners each get the full amount, and
    an owner with two such vessels gets it twice. Unmatched rows are kept with a null owner.
    """
    return lookup_join(totals, owners_by_call_sign(register), "callsign").select(
        *CATCH_KEY,
        preferred_name("note_name").alias("vessel_name"),
        "length_group",
        "gear_types",
        "primary_gear",
        round_half_away_from_zero(to_thousands("kg * coalesce(n_vessels, 1)"), 1).alias(
            "catch_tonnes"
        ),
        round_half_away_from_zero(to_thousands("nok * coalesce(n_vessels, 1)")).alias(
            "catch_value_knok"
        ),
        "landing_days",
        "n_species",
        "max_crew",
        "gt",
        *passthrough_cols,
    )


def catch_agg(
    landings: DataFrame, register: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Aggregate catch by vessel, owner, year and call sign, attributing all years to the call sign's current owner.

    Only positive values contribute to ``catch_value_knok``. ``primary_gear`` is the gear whose name
    sorts last; see ``landings.vessel_catch_mix`` for the most used gear.
    """
    return attribute_catch_to_owners(vessel_years(landings, years), register)


def catch_volumes(
    landings: DataFrame, register: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return ``catch_agg`` without ``vessel_name`` and ``n_species``, so their source columns can be pruned."""
    null_string = F.lit(None).cast("string")
    lines = lines_in_years(landings, years).withColumns(
        {"art": null_string, "fartoynavn": null_string}
    )
    return attribute_catch_to_owners(
        merge_partial_aggregates(partially_aggregate_landings(lines)), register
    ).drop("vessel_name", "n_species")


def filter_with_owner(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null company number (``orgnr``). Empty strings are kept."""
    return df.filter("orgnr IS NOT NULL")
