"""Read document collections exported as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import content_hash_id
from martwright.sources.lines import read_lines


def read_documents(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Return one row per non-blank line, with its id, raw JSON as ``doc``, ``file_name`` and ``line_no``.

    The id comes from ``_id``, either a plain value or ``{"$oid": ...}``. If it is missing, the id is a hash of the
    line's content and position, so duplicate lines get distinct ids that are stable across reloads.
    """
    doc = F.col("line")
    document_id = F.coalesce(
        F.get_json_object(doc, "$._id.$oid"),
        F.get_json_object(doc, "$._id"),
        content_hash_id(doc, "file_name", "line_no"),
    )
    lines = read_lines(spark, path).where(doc.rlike(r"\S"))
    return lines.select(
        document_id.alias(id_column), doc.alias("doc"), "file_name", "line_no"
    )
