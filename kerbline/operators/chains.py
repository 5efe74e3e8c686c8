"""Merge segments into links: chains of segments that run from one junction to the next."""

from pyspark.sql import DataFrame

from kerbline.operators.frames import summarise
from kerbline.operators.graphs import connected_components
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage


def chain_segments(segments: DataFrame) -> DataFrame:
    """Assign each segment (distinct segment_id, startnode, sluttnode, length_m) a link and position.

    A node is a junction unless exactly two segment ends meet there; a ring with no junctions starts
    at its lowest node. A link's id is its lowest segment id. It is traversed from its lower
    junction, with ties broken by the lower end segment. Positions are computed by pointer jumping,
    so the number of passes is logarithmic in the longest link, and no link is ever collected into
    a single task.
    """
    endpoints = "array(struct(startnode node, false reversed), struct(sluttnode node, true reversed))"
    # An arc is a directed segment that starts at `node`.
    arcs = stage(segments).rows.selectExpr("*", f"inline({endpoints})")
    arcs = arcs.selectExpr(
        "segment_id", "node", "length_m", "struct(segment_id, reversed) AS arc"
    )
    node_degrees = summarise(arcs, ["node"], n="count(*)", a="min(arc)", b="max(arc)")
    interior_nodes = stage(
        node_degrees.filter("n = 2 AND a.segment_id != b.segment_id")
    ).rows
    edges = interior_nodes.selectExpr(
        "a.segment_id AS src", "b.segment_id AS dst", "a.segment_id AS place"
    )
    components = connected_components(edges).toDF("segment_id", "component")

    other_arc = "IF(arc = a, b, a)"
    incoming_arc = f"struct({other_arc}.segment_id AS segment_id, NOT {other_arc}.reversed AS reversed)"
    labelled_arcs = arcs.join(interior_nodes, "node", "left").join(
        components, "segment_id", "left"
    )
    component_expr = "nvl(component, segment_id) piece"
    predecessor_expr = f"IF(a IS NULL, NULL, {incoming_arc}) before"
    labelled_arcs = stage(
        labelled_arcs.selectExpr(*arcs.columns, component_expr, predecessor_expr)
    ).rows
    links = summarise(
        labelled_arcs,
        ["piece"],
        link_id="min(segment_id)",
        link_length_m="sum(IF(arc.reversed, 0, length_m))",
        ring_start="IF(count(before) = count(*), min(node), NULL)",
    )
    ranked = _rank_by_pointer_jumping(
        skew_safe_join(labelled_arcs, links, ["piece"]).selectExpr(
            "arc",
            "link_id",
            "link_length_m",
            "IF(node = ring_start, NULL, before) AS before",
            "1 AS step_no",
            "struct(node, arc) AS origin",
        )
    )
    link_starts = summarise(
        ranked, ["link_id"], start="min(origin)", to_node="max(origin.node)"
    )
    return (
        skew_safe_join(ranked, link_starts, ["link_id"])
        .filter("origin = start")
        .selectExpr(
            "arc.segment_id",
            "link_id",
            "step_no",
            "arc.reversed",
            "start.node AS from_node",
            "to_node",
            "link_length_m",
        )
    )


def _rank_by_pointer_jumping(arcs: DataFrame) -> DataFrame:
    """Follow the `before` pointers to each arc's `origin`, doubling the jump distance each pass."""
    state = stage(arcs, unfinished="count(before)")
    while state.measures["unfinished"]:
        predecessors = state.rows.selectExpr(
            "arc AS before", "struct(before, step_no, origin) AS far"
        )
        advanced = state.rows.join(predecessors, "before", "left").selectExpr(
            "* EXCEPT (before, step_no, origin, far)",
            "far.before AS before",
            "step_no + nvl(far.step_no, 0) AS step_no",
            "nvl(far.origin, origin) AS origin",
        )
        previous = state
        state = stage(advanced, unfinished="count(before)")
        previous.folder.discard()
    return state.rows
