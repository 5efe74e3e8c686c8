"""Analyse the length and topology of the drivable network and aggregate the objects along it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.functions.dates import ceil_to_year, parse_date
from kerbline.functions.lists import distinct_values
from kerbline.functions.roads import DRIVABLE_PHASE, is_drivable
from kerbline.functions.sql import literal, literals
from kerbline.operators.chains import chain_segments
from kerbline.operators.frames import summarise
from kerbline.operators.graphs import connected_components, distances_to_sources
from kerbline.operators.segments import (
    ROAD_CATEGORY,
    IN_SERVICE,
    ROAD_NUMBER,
    deduplicate_segments,
    get_in_service_segments,
)
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import IS_OPEN, get_current_rows
from kerbline.sinks.outputs import JobOutput
from kerbline.sources.tables import read_table, read_tables

_LENGTH = "coalesce(lengde, 0) AS length_m"
_ENDPOINT_COLUMNS = ("startnode AS src", "sluttnode AS dst")
_FIRST_VERTEX_PATTERN = r"\(\s*(-?\d{1,9})\S*\s+(-?\d{1,9})"
# Locality keys follow a Z-order curve over 2**8 metre grid cells, spanning 2**24 metres per axis.
_CURVE_BITS = range(8, 24)


def yearly_network_length(
    spark: SparkSession, data_dir: str, *, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Return drivable network totals and new segment counts by road category, each 1 January.

    Segments with the same active years are pre-aggregated, so only the totals are exploded by year.
    """
    segments = deduplicate_segments(
        read_table(spark, data_dir, "road_segments").filter(is_drivable()),
        ROAD_CATEGORY,
        _LENGTH,
        f"{ceil_to_year(parse_date('startdato'))} AS since",
        f"{ceil_to_year(parse_date('sluttdato'))} AS gone",
    )
    cohorts = summarise(
        segments, ["vegkategori", "since", "gone"], n="count(*)", m="sum(length_m)"
    )
    is_active = "since <= year AND coalesce(year < gone, true)"
    return summarise(
        cohorts.selectExpr(
            "*", f"explode(sequence({int(first_year)}, {int(last_year)})) AS year"
        ),
        ["year", "vegkategori"],
        n_segments=f"sum(IF({is_active}, n, 0))",
        length_m=f"sum(IF({is_active}, m, 0))",
        n_new=f"sum(IF({is_active} AND since = year, n, 0))",
    )


def road_length_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current drivable network by category, county and municipality (level 3)."""
    group_keys = ["vegkategori", "fylke", "kommune"]
    segments = read_table(spark, data_dir, "road_segments")
    network = get_in_service_segments(
        segments, ROAD_CATEGORY, "fylke", "kommune", "veglenkesekvensid", _LENGTH
    )
    totals = network.rollup(*group_keys).agg(
        expr("int(3 - bit_count(grouping_id())) AS level"),
        expr("count(*) AS n_segments"),
        expr("count(DISTINCT veglenkesekvensid) AS n_sequences"),
        expr("sum(length_m) AS length_m"),
    )
    return totals.select("level", *group_keys, "n_segments", "n_sequences", "length_m")


def object_density_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of open objects per kilometre for each type and numbered road."""
    objects, segments = read_tables(spark, data_dir, "road_objects", "road_segments")
    road_keys = ["vegkategori", "nummer"]
    network = get_in_service_segments(segments, ROAD_CATEGORY, ROAD_NUMBER, _LENGTH)
    lengths = summarise(network, road_keys, road_km="sum(length_m) / 1000")
    current = get_current_rows(
        objects, IS_OPEN, roads="lokasjon.vegsystemreferanser.vegsystem"
    )
    object_roads = current.selectExpr("type_id", "inline(array_distinct(roads))")
    counts = summarise(
        object_roads.filter(f"fase = '{DRIVABLE_PHASE}'"),
        [*road_keys, "type_id"],
        n_objects="count(*)",
    )
    return counts.join(lengths, road_keys).selectExpr(
        "*", "try_divide(n_objects, road_km) AS per_km"
    )


def contract_area_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, length and area of open objects by type and maintenance contract area.

    An object is counted in full in each of its areas; objects with none are grouped under null.
    """
    objects = get_current_rows(
        read_table(spark, data_dir, "road_objects"),
        IS_OPEN,
        areas=distinct_values("lokasjon.`kontraktsområder`.navn"),
        length_m="coalesce(geometri.lengde, lokasjon.lengde, 0)",
        area_m2="coalesce(geometri.areal, 0)",
    )
    return summarise(
        objects.selectExpr("*", "explode_outer(areas) AS contract_area"),
        ["contract_area", "type_id"],
        n_objects="count(*)",
        n_shared="count_if(size(areas) > 1)",
        length_m="sum(length_m)",
        area_m2="sum(area_m2)",
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drivable segment's connected component: lowest segment id, size and length."""
    segments = read_table(spark, data_dir, "road_segments")
    edges = segments.filter(IN_SERVICE).selectExpr(
        *_ENDPOINT_COLUMNS, "veglenkesekvensid AS place"
    )
    components = connected_components(edges)
    network = get_in_service_segments(
        segments, "coalesce(startnode, sluttnode) AS node", _LENGTH
    )
    segment_components = skew_safe_join(
        network, components, ["node"], "left"
    ).selectExpr(
        "segment_id",
        "length_m",
        "node IS NULL AS alone",
        "coalesce(component, node, segment_id) AS piece",
    )
    component_keys = ["alone", "piece"]
    totals = summarise(
        segment_components,
        component_keys,
        component_id="min(segment_id)",
        component_segments="count(*)",
        component_length_m="sum(length_m)",
    )
    return skew_safe_join(segment_components, totals, component_keys).drop(
        *component_keys, "length_m"
    )


def distance_to_main_road(
    spark: SparkSession, data_dir: str, *, categories: tuple[str, ...] = ("E", "R")
) -> DataFrame:
    """Return the driving distance from each node to the nearest road in the given categories."""
    is_routable = f"{IN_SERVICE} AND startnode IS NOT NULL AND sluttnode IS NOT NULL AND lengde >= 0"
    segments = read_table(spark, data_dir, "road_segments").filter(is_routable)
    x, y = (
        f"regexp_extract(geometri.wkt, {literal(_FIRST_VERTEX_PATTERN)}, {axis})"
        for axis in (1, 2)
    )
    with_coords = segments.selectExpr(
        "*", f"try_cast({x} AS long) AS x", f"try_cast({y} AS long) AS y"
    )
    z_order_bits = (
        f"((x & {1 << b}) << {b}) | ((y & {1 << b}) << {b + 1})" for b in _CURVE_BITS
    )
    edges = with_coords.selectExpr(
        *_ENDPOINT_COLUMNS,
        f"struct({' | '.join(z_order_bits)} AS square, veglenkesekvensid) AS place",
        "lengde AS cost",
        f"{ROAD_CATEGORY} IN ({literals(categories)}) AS is_source",
    )
    return distances_to_sources(edges).toDF("node_id", "distance_m")


def routable_network_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the drivable segments, in travel order, into junction-to-junction links.

    Writes `links` for a routing engine and `link_segments` for mapping routes back to segments.
    Returns `link_segments`.
    """
    segments = read_table(spark, data_dir, "road_segments")
    output = JobOutput(out_dir, "routable_network_export", [segments])
    network = get_in_service_segments(segments, "startnode", "sluttnode", _LENGTH)
    connected = network.filter("startnode IS NOT NULL AND sluttnode IS NOT NULL")
    link_segments = output.table("link_segments", chain_segments(connected))
    link_keys = ["link_id", "from_node", "to_node", "link_length_m"]
    output.table("links", summarise(link_segments, link_keys, n_segments="count(*)"))
    return link_segments
