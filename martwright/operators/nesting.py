"""Conversion between flat tables and nested documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    order: str,
    element: Column,
    output_col: str,
) -> DataFrame:
    """Add the array ``output_col`` to each parent, with one ``element`` per child in ascending ``order``.

    A childless parent gets an empty array, null elements are kept, and orphaned children are dropped. The array
    must fit in a single row, so store unbounded children in a sub-collection instead (see ``document_path``).
    """
    entries = F.sort_array(F.collect_list(F.struct(order, element.alias("element"))))
    child_arrays = (
        children.dropna(subset=list(on))
        .groupBy(*on)
        .agg(entries["element"].alias(output_col))
    )
    return parents.join(child_arrays, list(on), "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def document_path(
    collection: str, parent_id: str, sub_collection: str, child_id: str
) -> Column:
    """Build the path ``<collection>/<parent id>/<sub-collection>/<child id>`` for a document stored as its own row."""
    return F.concat_ws(
        "/", F.lit(collection), parent_id, F.lit(sub_collection), child_id
    )
