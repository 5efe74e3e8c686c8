"""Integrity checks and graph traversals for parent-child relations between current objects."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.lists import all_related_ids
from kerbline.operations import LIFECYCLE_OPERATIONS
from kerbline.operators.changesets import join_set_entries
from kerbline.operators.frames import summarise
from kerbline.operators.graphs import breadth_first_search
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import get_current_rows
from kerbline.scratch import stage
from kerbline.sources.tables import read_table, read_tables

_PARENTS = all_related_ids("relasjoner.foreldre")
_CHILDREN = all_related_ids("relasjoner.barn")


def relation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-references, dangling references and relations declared by only one side."""
    objects = read_table(spark, data_dir, "road_objects")
    references = get_current_rows(
        objects, parents=_PARENTS, children=_CHILDREN
    ).selectExpr(
        "object_id",
        "size(children) AS n",
        "posexplode(concat(children, parents)) AS (i, other)",
    )
    declared_edges = references.selectExpr(
        "i < n AS by_parent",
        "IF(i < n, object_id, other) AS parent_id",
        "IF(i < n, other, object_id) AS child_id",
    )
    edges = summarise(
        declared_edges,
        ["parent_id", "child_id"],
        by_parent="bool_or(by_parent)",
        n_sides="count(*)",
    )
    invalid_edges = edges.filter("n_sides = 1 OR parent_id = child_id").selectExpr(
        "*", "IF(by_parent, child_id, parent_id) AS id"
    )
    stored_ids = objects.selectExpr("id", "true AS is_stored").distinct()
    return skew_safe_join(invalid_edges, stored_ids, ["id"], "left").selectExpr(
        "parent_id",
        "child_id",
        """CASE WHEN parent_id = child_id THEN 'self'
                WHEN is_stored IS NULL THEN IF(by_parent, 'missing_child', 'missing_parent')
                ELSE IF(by_parent, 'parent_only', 'child_only') END AS fault""",
    )


def object_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each object's root (top-level facility), the nearest ancestor without parents.

    Ties are broken by lowest id. The root columns are null if the object's ancestors only lead
    into a cycle.
    """
    objects = read_table(spark, data_dir, "road_objects")
    current_rows = get_current_rows(objects, parents=f"array_remove({_PARENTS}, id)")
    parent_refs = current_rows.selectExpr(
        "object_id AS node", "type_id", "explode_outer(parents) AS id"
    )
    stored_ids = objects.selectExpr("id", "id AS parent").distinct()
    parents = stage(
        skew_safe_join(parent_refs, stored_ids, ["id"], "left").drop("id")
    ).rows
    nodes = summarise(parents, ["node", "type_id"], n_parents="count(parent)")
    roots = nodes.filter("n_parents = 0").selectExpr(
        "node", "node AS root_id", "type_id AS root_type_id"
    )
    edges = parents.filter("parent IS NOT NULL").selectExpr(
        "parent AS src", "node AS dst"
    )
    return nodes.join(breadth_first_search(edges, roots), "node", "left").selectExpr(
        "node AS object_id", "root_id", "root_type_id", "depth"
    )


def cascade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects reachable via child relations from each change set's cascading entries."""
    objects = read_table(spark, data_dir, "road_objects")
    change_sets, entries = read_tables(spark, data_dir, "change_sets", "change_entries")
    cascading_entries = join_set_entries(
        change_sets, entries.filter("kaskade"), LIFECYCLE_OPERATIONS
    )
    seeds = cascading_entries.selectExpr("changeset_id", "object_id AS node").distinct()
    edges = get_current_rows(objects, children=_CHILDREN).selectExpr(
        "object_id AS src", "explode(children) AS dst"
    )
    # Unknown ids have no children, so they can safely be filtered out after the traversal.
    reachable = breadth_first_search(edges, seeds, ["changeset_id"]).withColumnRenamed(
        "node", "object_id"
    )
    return skew_safe_join(reachable, get_current_rows(objects), ["object_id"]).select(
        "changeset_id", "object_id", "type_id", "depth"
    )
