"""Change detection. Vendors send full roster snapshots, so changes are derived by diffing consecutive runs.

Inputs are first reduced to one row per entity and run. This bounds each entity's window partition by the
number of runs, regardless of the number of underlying records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.functions.text import normalize_employer_id, is_blank
from rosterforge.operators.copies import content_digest
from rosterforge.operators.rules import ACCEPTED
from rosterforge.scale.joins import lookup_join
from rosterforge.schemas import FILE, MEMBER, ROW, RUN, UNIFIED, VENDOR

ABSENT = "ABSENT"


def run_calendar(bronze: DataFrame, per_vendor: bool = True) -> DataFrame:
    """Number the non-empty runs and add their previous and next run IDs, per vendor or across the whole table."""
    group_keys = [VENDOR] if per_vendor else []
    runs = bronze.groupBy(*group_keys).agg(
        F.sort_array(F.collect_set(RUN)).alias("runs")
    )
    numbered = runs.select("*", F.posexplode("runs").alias("run_no", RUN))
    return numbered.select(
        *group_keys,
        RUN,
        "run_no",
        F.get("runs", F.col("run_no") - 1).alias("previous_run_id"),
        F.get("runs", F.col("run_no") + 1).alias("next_run_id"),
    )


def compare_consecutive_runs(
    snapshots: DataFrame, calendar: DataFrame, entity_key: Sequence[str], state: Column
) -> DataFrame:
    """Pair an entity's `state` in each run (`after`) with its state in the previous run (`before`).

    `snapshots` has one row per entity and run. The result has one row for each run in which the entity is
    present or was just removed; the missing side is null. `is_new` flags its first-ever appearance.
    """
    window = Window.partitionBy(*entity_key).orderBy("run_no")
    in_previous_run = F.lag("run_no").over(window) == F.col("run_no") - 1
    transitions = _join_run_calendar(
        snapshots.select(*entity_key, RUN, state.alias("after")), calendar
    ).withColumns(
        {
            "before": F.when(in_previous_run, F.lag("after").over(window)),
            "is_new": F.lag("run_no").over(window).isNull(),
            "leaves": ~F.lead(RUN).over(window).eqNullSafe(F.col("next_run_id")),
        }
    )
    # If the entity is missing from the next run, emit an extra tombstone row for that run.
    is_tombstone = F.explode(
        F.when(F.col("leaves"), F.lit([False, True])).otherwise(F.lit([False]))
    )

    def override_if_tombstone(tombstone_value: Column | None, column: str) -> Column:
        return (
            F.when(F.col("gone"), tombstone_value)
            .otherwise(F.col(column))
            .alias(column)
        )

    return transitions.withColumn("gone", is_tombstone).select(
        *entity_key,
        override_if_tombstone(F.col("next_run_id"), RUN),
        override_if_tombstone(F.col(RUN), "previous_run_id"),
        override_if_tombstone(F.col("after"), "before"),
        override_if_tombstone(None, "after"),
        override_if_tombstone(F.lit(False), "is_new"),
    )


def member_changes(unified: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the members added, ended or changed between consecutive runs of `bronze`."""
    columns = sorted(set(UNIFIED.names) - {MEMBER, RUN, "source_lineage"})
    pairs = compare_consecutive_runs(
        unified, run_calendar(bronze, per_vendor=False), [MEMBER], F.struct(*columns)
    )
    before, after = F.col("before"), F.col("after")
    changed_columns = F.concat_ws(
        ",", *(F.when(~before[name].eqNullSafe(after[name]), name) for name in columns)
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "ended")
        .otherwise("changed")
    )
    return pairs.filter(
        F.isnotnull("previous_run_id") & ~before.eqNullSafe(after)
    ).select(
        RUN,
        "previous_run_id",
        MEMBER,
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def coverage_spans(accepted: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the maximal spans of a vendor's consecutive runs in which a member had the same plan and tier."""
    coverage_key = (MEMBER, VENDOR, "plan_type", "plan_id", "plan_tier")
    coverages = _join_run_calendar(
        accepted.select(*coverage_key, RUN), run_calendar(bronze)
    )
    # Gaps and islands: run number minus row number is constant across consecutive runs, so it identifies the span.
    span_id = F.col("run_no") - F.row_number().over(
        Window.partitionBy(*coverage_key).orderBy("run_no")
    )
    with_span_id = coverages.withColumn("stretch", span_id)
    spans = with_span_id.groupBy(*coverage_key, "stretch").agg(
        F.min(RUN).alias("first_run_id"),
        F.max(RUN).alias("last_run_id"),
        F.count("*").alias("run_count"),
        F.max_by("next_run_id", "run_no").alias("closed_by_run_id"),
    )
    return spans.select(
        MEMBER,
        VENDOR,
        "plan_type",
        "first_run_id",
        "last_run_id",
        "plan_id",
        "plan_tier",
        "run_count",
        "closed_by_run_id",
    )


def coverage_lapses(accepted: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find gaps where a member lost a plan type and later regained it, which usually indicates a faulty feed.

    A plan lapses when it is missing from its vendor's next run. Runs without that vendor do not count as lapses.
    """
    coverages = _join_run_calendar(
        accepted.select(MEMBER, "plan_type", VENDOR, RUN), run_calendar(bronze)
    )
    window = Window.partitionBy(MEMBER, "plan_type").orderBy(RUN)
    transitions = coverages.select(
        MEMBER,
        "plan_type",
        F.col("next_run_id").alias("lapsed_in_run_id"),
        F.lead(RUN).over(window).alias("resumed_in_run_id"),
        F.col(VENDOR).alias("vendor_before"),
        F.lead(VENDOR).over(window).alias("vendor_after"),
    )
    return transitions.filter(F.col("lapsed_in_run_id") < F.col("resumed_in_run_id"))


def record_delta(bronze: DataFrame) -> DataFrame:
    """Count the distinct content hashes that are new, returning, unchanged or removed, per vendor and run."""
    content_hashes = bronze.select(
        content_digest().alias("content"), VENDOR, RUN
    ).distinct()
    pairs = compare_consecutive_runs(
        content_hashes, run_calendar(bronze), ["content", VENDOR], F.lit(True)
    )
    in_previous_run = F.isnotnull("before")
    in_current_run = F.isnotnull("after")
    return pairs.groupBy(VENDOR, RUN, "previous_run_id").agg(
        F.count_if("is_new").alias("first_seen"),
        F.count_if(~in_previous_run & ~F.col("is_new")).alias("returned"),
        F.count_if(in_previous_run & in_current_run).alias("unchanged"),
        F.count_if(~in_current_run).alias("removed"),
    )


def rejection_transitions(evaluated: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count people by previous and current eligibility outcome across each vendor's consecutive runs."""
    person_key = ("person_id_raw", VENDOR)
    effective_outcome = F.min_by(
        "outcome", F.struct(F.col("outcome") != ACCEPTED, FILE, ROW)
    ).alias("outcome")
    person_outcomes = (
        evaluated.filter(~is_blank("person_id_raw"))
        .groupBy(*person_key, RUN)
        .agg(effective_outcome)
    )
    pairs = compare_consecutive_runs(
        person_outcomes, run_calendar(bronze), person_key, F.col("outcome")
    )
    before, after = (F.coalesce(side, F.lit(ABSENT)) for side in ("before", "after"))
    return (
        pairs.filter(F.isnotnull("previous_run_id"))
        .groupBy(VENDOR, RUN, before.alias("previous_outcome"), after.alias("outcome"))
        .agg(F.count("*").alias("persons"))
    )


def roster_drop_alerts(
    bronze: DataFrame, min_lost: int = 3, max_lost_percent: int = 20
) -> DataFrame:
    """Return employers that lost at least `min_lost` people and over `max_lost_percent` since the previous run."""
    person_key = ("person_id_raw", VENDOR, "employer")
    valid = bronze.filter(~is_blank("group_id_raw") & ~is_blank("person_id_raw"))
    rosters = (
        valid.withColumn("employer", normalize_employer_id("group_id_raw"))
        .select(*person_key, RUN)
        .distinct()
    )
    pairs = compare_consecutive_runs(
        rosters, run_calendar(bronze), person_key, F.lit(True)
    )
    counts = pairs.groupBy(VENDOR, "employer", RUN).agg(
        F.count("before").alias("previous_persons"),
        F.count("after").alias("persons"),
        F.count_if(F.isnull("after")).alias("lost_persons"),
    )
    lost_count = F.col("lost_persons")
    return counts.filter(
        (lost_count >= min_lost)
        & (lost_count * 100 > F.col("previous_persons") * max_lost_percent)
    )


def _join_run_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    return lookup_join(
        df, calendar, [name for name in (VENDOR, RUN) if name in calendar.columns]
    )
