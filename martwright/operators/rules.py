"""Classify rows using a table of ordered rules, in a single pass regardless of the number of rules.

A rule table has ``rule_no``, ``action``, ``new_value`` and any condition columns. Each row is joined to its
few candidate rules, which are then evaluated against the row in order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.changes import null_as_false
from martwright.operators.joins import lookup
from martwright.operators.shaping import with_column_once


def attach_rules(
    df: DataFrame, rules_df: DataFrame, scope: str, column: str, condition: str
) -> DataFrame:
    """Add a ``rules`` array of the rules in each row's ``scope`` whose ``condition`` is null or equals ``column``."""
    rule_fields = [
        name for name in rules_df.columns if name not in ("rule_no", scope, condition)
    ]
    rule_list = F.collect_list(F.struct("rule_no", *rule_fields))
    specific_rules_df = rules_df.groupBy(scope, F.col(condition).alias(column)).agg(
        rule_list.alias("_specific")
    )
    general_rules_df = (
        rules_df.where(F.isnull(condition))
        .groupBy(scope)
        .agg(rule_list.alias("_general"))
    )
    joined_df = lookup(
        lookup(df, specific_rules_df, [scope, column], "left"),
        general_rules_df,
        scope,
        "left",
    )
    sorted_rules = F.sort_array(
        F.concat(F.coalesce("_specific", F.array()), F.coalesce("_general", F.array()))
    )
    return with_column_once(joined_df, "rules", sorted_rules).drop(
        "_specific", "_general"
    )


def apply_rules(
    df: DataFrame,
    target_cols: Sequence[str],
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply the attached ``rules`` in order, so that later matches override earlier ones.

    ``predicate(rule, state)`` receives the values assigned by earlier rules. An action that names a target column
    sets it to ``new_value``, ``delete`` skips the row's remaining rules, and other actions are left to the caller.
    Adds the ``target_cols``, ``deleted``, and ``applied`` (the numbers of the rules that took effect).
    """

    def apply_rule(state: Column, rule: Column) -> Column:
        updated_state = F.struct(
            *[
                F.when(rule.action == t, rule.new_value).otherwise(state[t]).alias(t)
                for t in target_cols
            ],
            (rule.action == "delete").alias("deleted"),
            F.concat(state.applied, F.array(rule.rule_no)).alias("applied"),
        )
        should_apply = (
            ~state.deleted
            & rule.action.isin(*target_cols, "delete")
            & null_as_false(predicate(rule, state))
        )
        return F.when(should_apply, updated_state).otherwise(state)

    initial_state = F.struct(
        *[F.lit(None).cast("string").alias(target) for target in target_cols],
        F.lit(False).alias("deleted"),
        F.array().cast("array<bigint>").alias("applied"),
    )
    evaluated_df = with_column_once(
        df, "_assigned", F.aggregate("rules", initial_state, apply_rule)
    )
    return evaluated_df.select(*df.columns, "_assigned.*")
