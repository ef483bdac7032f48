"""Apply eligibility rules to every record. Runs are evaluated independently; the first matching outcome applies:

1. `DUPLICATE_RECORD`: an earlier record has the same content.
2. `MISSING_REQUIRED`, `INVALID_DOB`, `UNKNOWN_RELATIONSHIP`: a required field is blank or invalid.
3. `INACTIVE`: the status is inactive; an unknown status passes.
4. `UNDER_18`: younger than the minimum age on the as-of date.
5. `PLAN_CONFLICT`: an earlier record that passed rules 1 to 4 gives the member a plan of this type.
6. `NO_MEDICAL`: the member has no remaining medical plan.
7. `ACCEPTED`.

The rules only compare records that are duplicates or belong to the same member. In both cases they share a name
and run, so a single shuffle on that key is enough. Skewed names with too many records for one task, such as
placeholders, are first evaluated in salted groups, and only records not yet rejected are compared in that shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.config import DEFAULT_POLICY, EligibilityPolicy, FeedConfig
from rosterforge.operators import rules
from rosterforge.operators.copies import content_digest, deduplicate_by_lineage
from rosterforge.operators.identity import run_name_hash, resolve_members
from rosterforge.operators.rules import ACCEPTED, NO_MEDICAL, PEER_GROUP
from rosterforge.operators.silver import normalize_relationships
from rosterforge.scale.groups import salt, split_hot_groups
from rosterforge.schemas import LINEAGE_KEY, MEMBER, RUN


def judge_records(
    bronze: DataFrame, config: FeedConfig, policy: EligibilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per record, with its normalized values, resolved member and eligibility `outcome`.

    A member's accepted records are co-located, so a window over `rules.MEMBER_RUN_KEY` needs no shuffle.
    """
    df = bronze.withColumns(
        {"content": content_digest(), "outcome": F.lit(None).cast("string")}
    )
    non_skewed, skewed = split_hot_groups(df, run_name_hash())
    records = non_skewed.withColumn(PEER_GROUP, run_name_hash())
    if skewed is not None:
        records = records.union(
            _evaluate_skewed_groups(skewed, config, policy).select(records.columns)
        )
    evaluated = rules.require_medical(_evaluate_peer_groups(records, config, policy))
    return evaluated.withColumn("outcome", F.coalesce("outcome", F.lit(ACCEPTED))).drop(
        "content"
    )


def reevaluate_merged_members(evaluated: DataFrame) -> DataFrame:
    """Reapply the member-level plan rules after evaluated records are reassigned to merged members.

    Existing plan conflict rejections are final. A salted pass runs first to avoid skew from large merges.
    """
    is_final = ~F.col("outcome").isin(ACCEPTED, NO_MEDICAL)
    records = evaluated.withColumn("outcome", F.when(is_final, F.col("outcome")))
    for group_key in (salt(records, *LINEAGE_KEY), F.xxhash64(MEMBER, RUN)):
        records = rules.resolve_plan_conflicts(
            _reassign_peer_groups(records, group_key).repartition(PEER_GROUP)
        )
    return rules.require_medical(records).withColumn(
        "outcome", F.coalesce("outcome", F.lit(ACCEPTED))
    )


def accepted_records(
    bronze: DataFrame, config: FeedConfig, policy: EligibilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the accepted rows from `judge_records`: at most one per run, member and plan type."""
    return filter_by_outcome(judge_records(bronze, config, policy), ACCEPTED)


def filter_by_outcome(evaluated: DataFrame, *outcomes: str) -> DataFrame:
    """Return the evaluated records that have one of the given outcomes."""
    return evaluated.filter(F.col("outcome").isin(*outcomes))


def _evaluate_peer_groups(
    records: DataFrame, config: FeedConfig, policy: EligibilityPolicy
) -> DataFrame:
    """Apply rules 1 to 5 after a single shuffle by peer group."""
    records = rules.reject_duplicates(records.repartition(PEER_GROUP))
    records = normalize_relationships(resolve_members(records, config), config)
    records = rules.check_required_fields(records)
    records = rules.filter_active(records, policy)
    records = rules.filter_adults(records, policy)
    return rules.resolve_plan_conflicts(records)


def _evaluate_skewed_groups(
    df: DataFrame, config: FeedConfig, policy: EligibilityPolicy
) -> DataFrame:
    """Resolve most records with skewed names in salted groups. A rejection within a salted group is final.

    After each step, rejected records are redistributed evenly so that all remaining groups are small.
    """
    records = rules.reject_duplicates(
        deduplicate_by_lineage(df).withColumn(PEER_GROUP, salt(df, *LINEAGE_KEY))
    )
    # One record per content hash remains in each salted group. Regroup by content to finish deduplicating
    # and to resolve conflicts within a subset of each member's plans.
    records = _evaluate_peer_groups(
        _reassign_peer_groups(records, salt(df, "content")), config, policy
    )
    return _reassign_peer_groups(records, F.xxhash64(MEMBER, RUN))


def _reassign_peer_groups(records: DataFrame, group_key: Column) -> DataFrame:
    return records.withColumn(
        PEER_GROUP,
        F.when(F.isnull("outcome"), group_key).otherwise(F.xxhash64(*LINEAGE_KEY)),
    )
