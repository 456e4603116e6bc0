"""Bitmask-based rule evaluation with a per-row cost nearly independent of the number of rules.

A rule is a list of criteria. Rather than joining rules to rows or building one expression per rule,
each row is reduced to a small integer *outcome* per tested column: the index of the strictest
criterion it matches. A constant lookup table maps each outcome to a bitmask of compatible rules,
and the bitwise AND of these masks gives the rules that the row matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions import bitsets
from cohortmill.functions.constants import constant_array
from cohortmill.operators.filters import Criteria, Criterion

RULES_MET = "rules_met"
RULE_NO = "rule_no"


def mark_rules(df: DataFrame, rules: Sequence[Criteria]) -> DataFrame:
    """Add ``rules_met``, a bitset of the indices of the ``rules`` that each row fully matches."""
    outcomes = {}
    words = [F.lit(word) for word in bitsets.constant_words([True] * len(rules))]
    for criteria in _group_criteria_by_column(rules):
        outcome_column = f"_outcome_{len(outcomes)}"
        outcomes[outcome_column] = _strictest_met(df, criteria)
        masks_by_outcome = map(
            bitsets.constant_words, _rule_masks_by_outcome(rules, criteria)
        )
        words = [
            word.bitwiseAND(F.get(constant_array(word_masks, "bigint"), outcome_column))
            for word, word_masks in zip(words, zip(*masks_by_outcome))
        ]
    return (
        df.withColumns(outcomes)
        .withColumn(RULES_MET, bitsets.from_words(words))
        .drop(*outcomes)
    )


def count_units_by_rules(
    marked_df: DataFrame, unit_column: str, n_rules: int
) -> DataFrame:
    """Union ``rules_met`` over each non-null unit's rows, then count the units per bitset."""
    return (
        marked_df.where(F.col(unit_column).isNotNull())
        .groupBy(unit_column)
        .agg(bitsets.union(F.col(RULES_MET), n_rules).alias(RULES_MET))
        .groupBy(RULES_MET)
        .count()
    )


def explode_rules(marked_df: DataFrame, n_rules: int) -> DataFrame:
    """Explode each row into one row per matched rule, with the rule's index in ``rule_no``."""
    return bitsets.explode_members(marked_df, RULES_MET, n_rules, RULE_NO)


def _group_criteria_by_column(rules: Sequence[Criteria]) -> list[list[Criterion]]:
    """Group distinct criteria by type and column, sorted from least to most strict."""
    grouped_criteria = defaultdict(set)
    for criterion in chain.from_iterable(rules):
        grouped_criteria[type(criterion), criterion.column].add(criterion)
    return [sorted(criteria) for criteria in grouped_criteria.values()]


def _strictest_met(df: DataFrame, criteria: list[Criterion]) -> Column:
    """Return the one-based index of the last criterion a row matches, or 0 if none match."""
    outcome = F.when(criteria[-1].condition(df), len(criteria))
    for index in reversed(range(1, len(criteria))):
        outcome = outcome.when(criteria[index - 1].condition(df), index)
    return outcome.otherwise(0)


def _rule_masks_by_outcome(
    rules: Sequence[Criteria], criteria: list[Criterion]
) -> Iterator[list[bool]]:
    """Yield a mask per outcome, marking the rules whose requirements in ``criteria`` it meets."""
    required_by_rule = [set(rule).intersection(criteria) for rule in rules]
    yield [not required for required in required_by_rule]
    for matched in criteria:
        yield [all(map(matched.implies, required)) for required in required_by_rule]
