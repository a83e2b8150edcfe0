"""Dimensions built from the parent-child structures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tallyhall.operators.joins import lookup_join
from tallyhall.operators.keyed import last_per_key
from tallyhall.operators.trees import paths_from_root
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import store
from tallyhall.structures.extracts import STATE_COLUMNS, get_latest_extract

N_LEVELS = 6


def flatten_hierarchy(extract: DataFrame, n_levels: int = N_LEVELS) -> DataFrame:
    """Return each member of one extract with its root, depth, ID path and the codes of its top `n_levels` levels.

    These are null for a member whose `status` is 'orphan' or 'cycle' rather than 'rooted'.
    """
    nodes = extract.selectExpr(
        "member_id as id", "parent_id as parent", "code as label", "value_set"
    ).distinct()
    return paths_from_root(nodes, n_levels).selectExpr(
        "id as member_id",
        "value_set",
        "label as code",
        "status",
        "root as root_id",
        "depth",
        "path",
        *(f"get(levels, {level}) as level_{level}" for level in range(n_levels)),
    )


def yearly_members(extracts: DataFrame) -> DataFrame:
    """Return the latest record per member and year, with flags for its position in that extract's hierarchy."""
    dated = extracts.withColumnRenamed("extract_date", "as_of").withColumn(
        "yr", year("as_of")
    )
    is_latest = col("yr") == F.max("yr").over(Window.partitionBy("member_id"))
    versions = last_per_key(dated, ["member_id", "yr"], ["as_of"]).withColumn(
        "is_latest", is_latest
    )

    parents = dated.filter("parent_id != member_id").selectExpr(
        "as_of", "parent_id as member_id", "true as has_child"
    )
    members = dated.selectExpr(
        "as_of", "member_id as parent_id", "true as parent_exists"
    )
    versions = versions.join(parents.distinct(), ["as_of", "member_id"], "left")
    return lookup_join(versions, members.distinct(), ["as_of", "parent_id"]).selectExpr(
        "member_id",
        "yr",
        "as_of",
        *STATE_COLUMNS,
        "if(has_child, 1, 0) as is_sum_level",
        "if(has_child or parent_exists and parent_id != member_id, 1, 0) as has_hierarchy",
        "int(is_latest) as is_latest_valid",
    )


def hierarchy_flatten(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    n_levels: int = N_LEVELS,
) -> DataFrame:
    """Write the latest structures as level columns, flagging members unreachable due to a missing parent or a cycle."""
    extract = get_latest_extract(read_input(spark, source, "structure_extracts"))
    return store(flatten_hierarchy(extract, n_levels), target, "marts/flat_structures")
