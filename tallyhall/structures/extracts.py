"""Structure extracts. All rows that share an `extract_date` form one full extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

STATE_COLUMNS = ("value_set", "code", "description", "parent_id", "is_active")


def extract_dates_subquery(extracts: DataFrame) -> Column:
    """Return the sorted array of extract dates as a scalar subquery. It has at most one entry per day."""
    return extracts.select(sort_array(collect_set("extract_date"))).scalar()


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows with the latest `extract_date`."""
    return extracts.filter(
        col("extract_date") == extracts.select(F.max("extract_date")).scalar()
    )
