"""Lineage of the sources, models and reports declared in the manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tallyhall.catalog.listings import get_latest_entries, filter_by_listing
from tallyhall.operators.graphs import find_nearest_seed, topological_levels
from tallyhall.operators.joins import lookup_join
from tallyhall.quality.results import result_sort_key, evaluated_results
from tallyhall.sources.inputs import read_input


def get_declared_nodes(objects: DataFrame) -> DataFrame:
    """Return the distinct object names in the manifest as `node`."""
    return (
        filter_by_listing(objects, "manifest")
        .selectExpr("object_name as node")
        .distinct()
    )


def build_dependency_edges(objects: DataFrame) -> DataFrame:
    """Build an edge from each declared `source` to every `target` that depends on it.

    Models mostly read from their own database, so the target's database is used as the edge's `neighbourhood`.
    """
    edges = (
        filter_by_listing(objects, "manifest")
        .selectExpr("explode(depends_on) as input", "object_name as target")
        .selectExpr(
            "lower(input) as source",
            "target",
            "substring_index(target, '.', 1) as neighbourhood",
        )
    )
    declared_nodes = get_declared_nodes(objects).withColumnRenamed("node", "source")
    return lookup_join(edges, declared_nodes, ["source"], "left_semi").distinct()


def compute_build_waves(objects: DataFrame) -> DataFrame:
    """Compute each declared object's build `wave`. Objects in or downstream of a cycle are flagged `is_blocked` instead."""
    waves = topological_levels(
        get_declared_nodes(objects), build_dependency_edges(objects)
    )
    return waves.selectExpr(
        "node as object_name", "n_inputs", "wave", "wave is null as is_blocked"
    )


def find_downstream_of_failures(
    objects: DataFrame, test_results: DataFrame
) -> DataFrame:
    """Return objects with a failing test and everything downstream, with the nearest failing object as `cause`."""
    failing_nodes = (
        evaluated_results(test_results)
        .groupBy(lower("table_name").alias("node"), "test_name")
        .agg(F.max(result_sort_key("is_failing")).alias("last"))
        .filter("last.is_failing")
        .select("node")
        .distinct()
    )
    impacted_nodes = find_nearest_seed(
        build_dependency_edges(objects),
        failing_nodes.join(get_declared_nodes(objects), "node", "left_semi"),
    )
    return impacted_nodes.selectExpr("node as object_name", "distance", "seed as cause")


def find_objects_unused_by_reports(objects: DataFrame) -> DataFrame:
    """Return declared objects that no report depends on, directly or transitively, with their storage size."""
    manifest = filter_by_listing(objects, "manifest")
    reports = manifest.filter("kind = 'report'").selectExpr("object_name as node")
    reversed_edges = build_dependency_edges(objects).selectExpr(
        "target as source", "source as target", "neighbourhood"
    )
    used_objects = find_nearest_seed(reversed_edges, reports).selectExpr(
        "node as object_name"
    )
    catalog_stats = get_latest_entries(
        filter_by_listing(objects, "catalog"),
        ["object_name"],
        "size_bytes",
        "last_read_at",
    )
    return (
        get_latest_entries(manifest, ["object_name"], "kind", "data_product")
        .join(used_objects, "object_name", "left_anti")
        .join(catalog_stats, "object_name", "left")
    )


def model_build_order(spark: SparkSession, source: str) -> DataFrame:
    """Sort the declared objects topologically into build waves, and flag those blocked by a dependency cycle."""
    return compute_build_waves(read_input(spark, source, "db_objects"))


def failed_test_impact(spark: SparkSession, source: str) -> DataFrame:
    """Find every model and report downstream of a failing data test."""
    return find_downstream_of_failures(
        read_input(spark, source, "db_objects"),
        read_input(spark, source, "test_results"),
    )


def dead_models(spark: SparkSession, source: str) -> DataFrame:
    """List the declared sources and models that no report depends on. Nothing is dropped."""
    return find_objects_unused_by_reports(read_input(spark, source, "db_objects"))
