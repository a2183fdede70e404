"""Graph analysis of vessels linked by shared identifiers and companies linked by joint liens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import alias_columns
from quayside.functions.text import trimmed_upper
from quayside.operators.graph import connected_components, nearest_sources
from quayside.operators.joins import lookup_join
from quayside.operators.lending import borrower_debt
from quayside.staging import stage


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a connected ``component`` ID to rows with a unique ``node``. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def identity_clusters(snapshots: DataFrame, static_reports: DataFrame) -> DataFrame:
    """Cluster vessels (``v:``), transmitters (``m:``) and call signs (``c:``) by connected component."""
    vessels = snapshots.selectExpr(
        "'v:' AS kind", "vessel_id AS id", "radio_call_sign AS sign"
    )
    transmitters = static_reports.selectExpr(
        "'m:' AS kind", "mmsino AS id", "callsign AS sign"
    )
    callsign_node = F.concat(F.lit("c:"), trimmed_upper("sign"))
    # An unpaired ID or call sign becomes a self-loop so that it stays in the graph.
    links = (
        vessels.union(transmitters)
        .distinct()
        .select(*alias_columns(holder="concat(kind, id)", sign=callsign_node))
    )
    edges = links.selectExpr(
        "coalesce(holder, sign) AS a", "coalesce(sign, holder) AS b"
    ).filter("a IS NOT NULL")
    nodes = connected_components(stage(edges))
    clusters = nodes.groupBy("component").agg(
        *alias_columns(
            cluster_id="min(node)",
            n_nodes="count(*)",
            n_vessels="count_if(startswith(node, 'v:'))",
        )
    )
    return lookup_join(nodes, clusters, "component").drop("component")


def _joint_lien_edges(shares: DataFrame) -> DataFrame:
    """Build bipartite edges from debtors (``c:``) to joint liens (``d:``), so n debtors need n edges rather than n^2."""
    return shares.filter("n_debtors > 1").selectExpr(
        "'c:' || orgnr AS a", "'d:' || dokumentnummer AS b"
    )


def connected_borrowers(shares: DataFrame) -> DataFrame:
    """Assign each borrower to a group connected by joint liens, and add the group's secured debt."""
    shares = stage(shares)
    borrowers = borrower_debt(shares).withColumn("node", F.expr("'c:' || orgnr"))
    members = _with_component(borrowers, _joint_lien_edges(shares))
    group_totals = members.groupBy("component").agg(
        *alias_columns(
            group_id="min(orgnr)",
            n_companies="count(*)",
            group_total_nok="sum(total_nok)",
            group_focal_nok="sum(focal_nok)",
        )
    )
    return lookup_join(
        members.select("orgnr", "component"), group_totals, "component"
    ).drop("component")


def distress_distance(shares: DataFrame, financials: DataFrame) -> DataFrame:
    """Find each borrower's nearest negative-equity borrower through joint liens, and the number of hops to it.

    Borrowers with no such path are omitted.
    """
    shares = stage(shares.select("dokumentnummer", "orgnr", "n_debtors"))
    negative_equity = financials.filter("equity_knok < 0").select("orgnr")
    distressed = stage(negative_equity.join(shares.select("orgnr").distinct(), "orgnr"))
    reachable_nodes = nearest_sources(
        _joint_lien_edges(shares), distressed.selectExpr("'c:' || orgnr AS node")
    )
    exposed_borrowers = reachable_nodes.filter(
        "startswith(node, 'c:') AND distance > 0"
    ).selectExpr(
        "substr(node, 3) AS orgnr",
        "int(distance div 2) AS n_steps",
        "substr(source, 3) AS nearest_distressed",
    )
    return exposed_borrowers.union(distressed.selectExpr("orgnr", "0", "orgnr"))
