"""Reconstruct a hierarchy from indented lines.

When an outline is scanned from the top, the *open* lines (possible ancestors of the next line) form a chain of
increasing indents. The chain left open by a run of lines can be computed independently of earlier lines, and two
such chains can be merged. An outline of any length is therefore processed as a parallel prefix scan: first in
blocks of bounded size, then recursively in blocks of those blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 8


def add_ancestor_chain(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``line_no`` and the ancestor ``chain`` for lines with ``line_no``, ``indent`` and ``label``.

    ``chain`` holds those three fields for each ancestor, starting at the root and ending with the line itself.
    ``keys`` identifies an outline, and ``line_no`` must be unique within it.
    """
    min_line_no, max_line_no = lines.select(F.min("line_no"), F.max("line_no")).first()
    runs = lines.select(
        *keys,
        F.col("line_no").alias("position"),
        F.array(F.struct("line_no", "indent", "label")).alias("opens"),
    )
    return _add_open_ancestors(
        runs, list(keys), min_line_no or 0, max_line_no or 0
    ).select(
        *keys,
        F.col("position").alias("line_no"),
        _merge_chains(F.col("open_before"), F.col("opens")).alias("chain"),
    )


def _merge_chains(earlier: Column, later: Column) -> Column:
    return F.concat(
        F.filter(earlier, lambda line: line.indent < later[0].indent), later
    )


def _add_open_ancestors(
    runs: DataFrame, keys: list[str], min_position: int, max_position: int
) -> DataFrame:
    """Add ``open_before``, the chain open before each run. Positions lie in [``min_position``, ``max_position``]."""
    is_single_block = max_position - min_position < 2**BLOCK_BITS
    block_id = F.lit(0) if is_single_block else F.shiftright("position", BLOCK_BITS)
    empty_chain = F.array().cast(runs.schema["opens"].dataType.simpleString())
    # states[i] is the chain that is open before run i, relative to the start of its block.
    states = F.aggregate(
        "runs",
        F.array(empty_chain),
        lambda acc, run: F.concat(
            acc, F.array(_merge_chains(F.element_at(acc, -1), run.opens))
        ),
    )
    blocks = (
        runs.withColumn("block", block_id)
        .groupBy(*keys, "block")
        .agg(F.sort_array(F.collect_list(F.struct("position", "opens"))).alias("runs"))
        .withColumn("states", states)
    )
    if is_single_block:
        blocks = blocks.withColumn("open_before", empty_chain)
    else:
        end_states = blocks.select(
            *keys,
            F.col("block").alias("position"),
            F.element_at("states", -1).alias("opens"),
        )
        start_states = _add_open_ancestors(
            end_states, keys, min_position >> BLOCK_BITS, max_position >> BLOCK_BITS
        )
        blocks = blocks.join(
            start_states.withColumnRenamed("position", "block").drop("opens"),
            [*keys, "block"],
        )

    prefix_chain = F.col("open_before")
    local_chain = F.col("states")
    open_before = F.when(
        F.size(local_chain) > 0, _merge_chains(prefix_chain, local_chain)
    ).otherwise(prefix_chain)
    return (
        blocks.select(*keys, "open_before", F.inline(F.arrays_zip("runs", "states")))
        .where(F.col("runs").isNotNull())
        .select(*keys, "runs.position", "runs.opens", open_before.alias("open_before"))
    )
