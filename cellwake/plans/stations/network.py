"""Build and analyse the station graph formed by subscriber handovers.

Edges are weighted by distinct subscriber count, so that no single hot key can dominate the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from cellwake.operators.graphs import (
    symmetrize_edges,
    detect_communities,
    pagerank,
    propagate_labels,
)
from cellwake.operators.skew import lookup_join
from cellwake.plans.mobility.events import filter_located_events
from cellwake.plans.mobility.journeys import detect_handovers
from cellwake.plans.stations.lookup import get_station_categories
from cellwake.workspace import materialize


def build_station_edges(signals: DataFrame, directed: bool) -> DataFrame:
    """Return materialized ``src``, ``dst``, ``weight`` edges, in both directions if undirected."""
    endpoints = col("from_station"), col("to_station")
    src, dst = endpoints if directed else (least(*endpoints), greatest(*endpoints))
    grouped = detect_handovers(signals).rows.groupBy(src.alias("src"), dst.alias("dst"))
    edges = grouped.agg(count_distinct("mdn").alias("weight"))
    return materialize(edges if directed else symmetrize_edges(edges))


def compute_station_centrality(signals: DataFrame) -> DataFrame:
    """Compute each station's in-degree, out-degree and PageRank in the directed graph."""
    nodes = _get_station_nodes(signals)
    edges = build_station_edges(signals, directed=True)
    scores = pagerank(nodes, edges)
    for endpoint, degree_col in (("dst", "in_links"), ("src", "out_links")):
        degrees = edges.groupBy(col(endpoint).alias("node")).agg(
            count("*").alias(degree_col)
        )
        scores = scores.join(degrees, "node", "left").fillna({degree_col: 0})
    return scores.select(
        col("node").alias("base_station"), "in_links", "out_links", "score"
    )


def propagate_categories(signals: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill in missing station categories by weighted label propagation, keeping known ones.

    ``round_no`` is the number of hops from a station with a known category, so it indicates how
    reliable the result is.
    """
    nodes = _get_station_nodes(signals)
    seed_labels = get_station_categories(stations).dropna().toDF("node", "label")
    propagated = propagate_labels(
        nodes.join(seed_labels, "node"), build_station_edges(signals, directed=False)
    )
    return nodes.join(propagated, "node", "left").toDF(
        "base_station", "bs_cat_seq", "round_no"
    )


def detect_zones(signals: DataFrame) -> DataFrame:
    """Group stations into zones by community detection. A zone's ID is its lowest station ID."""
    edges = build_station_edges(signals, directed=False)
    strengths = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    members = materialize(strengths.join(detect_communities(edges), "node"))
    zone_ids = members.groupBy("community").agg(F.min("node").alias("zone_id"))
    station_zones = lookup_join(members, zone_ids, ["community"], "inner")
    return station_zones.select(
        col("node").alias("base_station"), "strength", "zone_id"
    )


def _get_station_nodes(signals: DataFrame) -> DataFrame:
    return materialize(
        filter_located_events(signals).select("base_station").distinct().toDF("node")
    )
