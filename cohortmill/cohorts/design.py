"""Effect of the criteria on cohort size: attrition, threshold sweeps and spelling exclusions."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import MAIN_STUDY
from cohortmill.functions.logic import all_of, is_true
from cohortmill.functions.text import normalize_text
from cohortmill.operators.bounded import create_local_table
from cohortmill.operators.filters import (
    GreaterThan,
    Criteria,
    Equals,
    filter_rows,
    matches_criteria,
)
from cohortmill.operators.membership import (
    RULE_NO,
    RULES_MET,
    explode_rules,
    mark_rules,
    count_units_by_rules,
)
from cohortmill.sources.workspace import materialize

# Maps each swept threshold's name to its filter column and candidate values.
THRESHOLDS = {
    "age_above": ("age", range(20, 71, 5)),
    "education_above": ("education_level", range(0, 9)),
    "score_above": ("raw_score", range(100, 501, 50)),
}
FIXED_CRITERIA = tuple(
    criterion for criterion in MAIN_STUDY if isinstance(criterion, Equals)
)

# Lowercase aliases that participants enter instead of the canonical code.
LONG_FORMS = {"f": ("female",), "m": ("male",), "US": ("usa",)}


def attrition(results: DataFrame, criteria: Criteria = MAIN_STUDY) -> DataFrame:
    """Report result and participant attrition as the criteria are applied in order.

    ``dropped_null`` counts rows that reach a step and fail it due to a null. ``sole_failures``
    counts rows excluded by that criterion alone. All steps are computed in a single pass.
    """
    predicates = [is_true(criterion.condition(results)) for criterion in criteria]
    participant_aggs, steps = [], []
    for i, criterion in enumerate(criteria):
        passed_previous = all_of(predicates[:i])
        conditions = {
            "rows_in": passed_previous,
            "rows_out": passed_previous & predicates[i],
            "dropped_null": passed_previous & F.col(criterion.column).isNull(),
            "sole_failures": passed_previous
            & ~predicates[i]
            & all_of(predicates[i + 1 :]),
        }
        participant_aggs += [
            F.count_if(condition).alias(f"{name}_{i}")
            for name, condition in conditions.items()
        ]
        totals = {
            name: F.coalesce(F.sum(f"{name}_{i}"), F.lit(0)).alias(name)
            for name in conditions
        }
        is_retained = F.col("user_id").isNotNull() & (F.col(f"rows_out_{i}") > 0)
        steps.append(
            F.struct(
                F.lit(i + 1).alias("step_no"),
                F.lit(criterion.column).alias("criterion"),
                totals["rows_in"],
                totals["rows_out"],
                totals["dropped_null"],
                F.count_if(is_retained).alias("participants_out"),
                totals["sole_failures"],
            )
        )
    summary_df = (
        results.groupBy("user_id")
        .agg(*participant_aggs)
        .agg(F.array(*steps).alias("steps"))
    )
    return summary_df.select(F.inline("steps"))


def threshold_sweep(
    results: DataFrame,
    thresholds: Mapping[str, tuple[str, Sequence[int]]] = THRESHOLDS,
    fixed_criteria: Criteria = FIXED_CRITERIA,
) -> DataFrame:
    """Compute exact cohort row and participant counts for every combination of thresholds.

    Each combination is a rule. Results and participants are counted by the set of rules they
    match, and only those counts are exploded, which avoids duplicating rows per combination.
    """
    columns, threshold_values = zip(*thresholds.values())
    grid = list(product(*threshold_values))
    rules = [list(map(GreaterThan, columns, bounds)) for bounds in grid]
    prefilters = map(GreaterThan, columns, map(min, threshold_values))
    flagged_df = mark_rules(filter_rows(results, [*fixed_criteria, *prefilters]), rules)

    def sum_counts_by_rule(counts_df: DataFrame, name: str) -> DataFrame:
        return (
            explode_rules(counts_df, len(rules))
            .groupBy(RULE_NO)
            .agg(F.sum("count").alias(name))
        )

    grid_rows = [(rule_no, *bounds) for rule_no, bounds in enumerate(grid)]
    schema = ", ".join(f"{name} int" for name in (RULE_NO, *thresholds))
    return (
        create_local_table(results.sparkSession, grid_rows, schema)
        .join(
            sum_counts_by_rule(flagged_df.groupBy(RULES_MET).count(), "n_rows"),
            RULE_NO,
            "left",
        )
        .join(
            sum_counts_by_rule(
                count_units_by_rules(flagged_df, "user_id", len(rules)), "people"
            ),
            RULE_NO,
            "left",
        )
        .select(*thresholds, "n_rows", F.col("people").alias("n_participants"))
        .fillna(0)
    )


def count_spelling_exclusions(
    results: DataFrame,
    criteria: Criteria = MAIN_STUDY,
    aliases: Mapping[str, Sequence[str]] = LONG_FORMS,
) -> DataFrame:
    """Count results excluded from the cohort only by spelling, grouped by their raw values.

    The criteria use exact string matching, so ``F``, ``female`` or a padded ``US`` fail them.
    ``n_lost_participants`` counts affected participants with no other result in the cohort.
    """
    equality_criteria = [
        criterion for criterion in criteria if isinstance(criterion, Equals)
    ]
    columns = [criterion.column for criterion in equality_criteria]
    is_normalized_match = all_of(
        normalize_text(F.col(criterion.column)).isin(
            criterion.value.lower(), *aliases.get(criterion.value, ())
        )
        for criterion in equality_criteria
    )
    candidates = filter_rows(
        results, [c for c in criteria if c not in equality_criteria]
    ).where(is_normalized_match)
    variant_counts = materialize(candidates.groupBy("user_id", *columns).count())

    is_exact_match = matches_criteria(variant_counts, equality_criteria)
    members = variant_counts.where(is_exact_match).select(
        "user_id", F.lit(True).alias("is_member")
    )
    return (
        variant_counts.where(~is_exact_match)
        .join(members, "user_id", "left")
        .groupBy(*columns)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("user_id").alias("n_participants"),
            (F.count("user_id") - F.count("is_member")).alias("n_lost_participants"),
        )
    )
