"""Filter and deduplicate the segments of the drivable road network."""

from pyspark.sql import DataFrame

from kerbline.functions.dates import is_open_ended
from kerbline.functions.roads import is_drivable
from kerbline.functions.sql import Sql

ROAD_CATEGORY = "vegsystemreferanse.vegsystem.vegkategori"
ROAD_NUMBER = "vegsystemreferanse.vegsystem.nummer"
IN_SERVICE = f"({is_drivable()} AND {is_open_ended('sluttdato')})"


def deduplicate_segments(segments_df: DataFrame, *columns: Sql) -> DataFrame:
    """Return segment_id and `columns` once per segment. Rows with the same id are duplicates."""
    return segments_df.selectExpr("segment_id", *columns).distinct()


def get_in_service_segments(segments_df: DataFrame, *columns: Sql) -> DataFrame:
    """Apply `deduplicate_segments` to the segments that are drivable and have no end date."""
    return deduplicate_segments(segments_df.filter(IN_SERVICE), *columns)
