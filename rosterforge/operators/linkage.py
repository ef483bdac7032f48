"""Record linkage: cluster members into persons by shared ids, and into households by shared families."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.text import is_blank
from rosterforge.operators.copies import distinct_records
from rosterforge.operators.identity import (
    IDENTITY_INPUTS,
    family_id,
    resolve_and_filter_members,
)
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.components import connected_components
from rosterforge.scale.groups import first_per_group, with_group_size
from rosterforge.scale.joins import lookup_join, skewed_join
from rosterforge.schemas import (
    ADDRESS_COLUMNS,
    IDENTITY_COLUMNS,
    LINEAGE_KEY,
    MEMBER,
    POSITION_COLUMNS,
    RECORD_KEY,
    RUN,
    VENDOR,
)

# Ids, families and members with more links than this are treated as placeholder values and are not linked.
MAX_LINK_DEGREE = 20


def id_crosswalk(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Map each vendor's person ids to members, with counts of members per id and ids per member."""
    link_key = (VENDOR, "person_id_raw", MEMBER)
    records = distinct_records(
        bronze.filter(~is_blank("person_id_raw")), *IDENTITY_INPUTS, "person_id_raw"
    )
    resolved = resolve_and_filter_members(records, config)
    links = resolved.groupBy(*reversed(link_key)).agg(
        F.count("*").alias("records"),
        F.min(RUN).alias("first_run_id"),
        F.max(RUN).alias("last_run_id"),
    )
    links = materialize(
        links.select(*link_key, "records", "first_run_id", "last_run_id")
    )
    return with_group_size(
        links, members_for_id=[VENDOR, "person_id_raw"], ids_for_member=[VENDOR, MEMBER]
    )


def link_members(
    bronze: DataFrame, config: FeedConfig, max_degree: int = MAX_LINK_DEGREE
) -> DataFrame:
    """Cluster members into persons across all runs, linking transitively on vendor ids and SSN hashes."""
    return _link_by_shared_keys(_member_identifiers(bronze, config), max_degree).toDF(
        MEMBER, "person_id", "person_members"
    )


def confirmed_merges(
    reviews: DataFrame,
    bronze: DataFrame,
    config: FeedConfig,
    max_degree: int = MAX_LINK_DEGREE,
) -> DataFrame:
    """Cluster members transitively by steward-confirmed matches. `merged_id` is the cluster's minimum member id.

    The latest verdict for each member pair takes precedence. Verdicts on placeholder members are ignored.
    """
    identifiers = (
        _member_identifiers(bronze, config).filter(F.isnotnull("tie")).distinct()
    )
    placeholders = (
        identifiers.groupBy(F.col("node").alias(MEMBER))
        .count()
        .filter(F.col("count") > max_degree)
    )
    records = resolve_and_filter_members(
        distinct_records(bronze, *IDENTITY_INPUTS), config
    ).select(*LINEAGE_KEY, MEMBER)
    verdicts = reviews.filter(F.isnotnull("same_person"))
    pair_positions = (
        F.struct(
            *(
                F.col(name.replace("source", side)).alias(name)
                for name in POSITION_COLUMNS
            )
        )
        for side in ("left", "right")
    )
    reviewed = skewed_join(
        verdicts.select("*", F.inline(F.array(*pair_positions))),
        records,
        RECORD_KEY,
        "inner",
    )
    verdict = F.struct("queued_at", "review_id", "same_person").alias("verdict")
    valid_members = lookup_join(reviewed, placeholders, [MEMBER], "left_anti")
    pairs = (
        valid_members.groupBy(verdict)
        .agg(F.min(MEMBER).alias("a"), F.max(MEMBER).alias("b"))
        .filter("a != b")
    )
    latest_verdicts = pairs.groupBy("a", "b").agg(
        F.max("verdict")["same_person"].alias("same_person")
    )
    components = connected_components(
        materialize(latest_verdicts.filter("same_person").select("a", "b"))
    )
    return components.select(
        F.col("node").alias(MEMBER), F.col("root").alias("merged_id")
    )


def link_households(
    bronze: DataFrame, config: FeedConfig, max_degree: int = MAX_LINK_DEGREE
) -> DataFrame:
    """Cluster members into households within each run, linking transitively on family ids."""
    member_key = F.concat_ws(":", MEMBER, RUN)
    family_key = F.when(family_id().isNotNull(), F.array(family_id(), RUN))
    links = resolve_and_filter_members(bronze, config).select(
        member_key.alias("node"), family_key.alias("tie")
    )
    node_parts = F.split("node", ":", 2)
    root_parts = F.split("root", ":", 2)
    return _link_by_shared_keys(links, max_degree).select(
        node_parts[1].alias(RUN),
        node_parts[0].alias(MEMBER),
        root_parts[0].alias("household_id"),
        F.col("nodes").alias("household_members"),
    )


def golden_records(
    bronze: DataFrame, persons: DataFrame, config: FeedConfig
) -> DataFrame:
    """Build one record per person from `link_members`, with the most frequent identity and latest address."""
    records = resolve_and_filter_members(
        distinct_records(bronze, *IDENTITY_INPUTS, *ADDRESS_COLUMNS), config
    )
    records = records.select(MEMBER, *IDENTITY_COLUMNS, *LINEAGE_KEY, *ADDRESS_COLUMNS)
    records = materialize(
        skewed_join(records, persons.select(MEMBER, "person_id"), [MEMBER], "inner")
    )

    vendor_counts = records.groupBy(
        "person_id", MEMBER, *IDENTITY_COLUMNS, VENDOR
    ).count()
    member_counts = vendor_counts.withColumn(
        "member_records", F.sum("count").over(Window.partitionBy(MEMBER))
    )
    identity = F.struct(F.col(MEMBER).alias("best_member_id"), *IDENTITY_COLUMNS)
    best_identities = member_counts.groupBy("person_id").agg(
        F.min_by(identity, F.struct(-F.col("member_records"), MEMBER)).alias(
            "identity"
        ),
        F.sum("count").alias("records"),
        F.size(F.collect_set(VENDOR)).cast("long").alias("vendor_count"),
    )
    address_records = records.filter(~is_blank("address_line1"))
    latest_addresses = first_per_group(
        address_records, ["person_id"], [F.desc(RUN), *POSITION_COLUMNS]
    )
    golden = best_identities.join(
        latest_addresses.select("person_id", *ADDRESS_COLUMNS), "person_id", "left"
    )
    return golden.select(
        "person_id", "identity.*", *ADDRESS_COLUMNS, "records", "vendor_count"
    )


def _member_identifiers(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Pair each member (`node`) with each of its vendor ids and SSN hashes (`tie`, null if blank)."""
    members = resolve_and_filter_members(
        bronze.select(*IDENTITY_INPUTS, "person_id_raw", "ssn_hash_raw").distinct(),
        config,
    )
    identifiers = F.array(
        F.when(~is_blank("person_id_raw"), F.array(VENDOR, "person_id_raw")),
        F.when(~is_blank("ssn_hash_raw"), F.array("ssn_hash_raw")),
    )
    return members.select(
        F.col(MEMBER).alias("node"), F.explode(identifiers).alias("tie")
    )


def _link_by_shared_keys(links: DataFrame, max_degree: int) -> DataFrame:
    """Connect nodes that share a `tie` key. Return each `node` with its component's `root` and size (`nodes`)."""
    links = materialize(links.distinct())
    non_null_links = valid_links = links.filter(F.isnotnull("tie"))
    for side in ("node", "tie"):
        placeholders = (
            non_null_links.groupBy(side).count().filter(F.col("count") > max_degree)
        )
        valid_links = lookup_join(valid_links, placeholders, [side], "left_anti")
    # Removing placeholders bounds each list by `max_degree`. A star graph connects it with the fewest edges.
    nodes_by_key = valid_links.groupBy("tie").agg(F.collect_list("node").alias("nodes"))
    edges = nodes_by_key.select(
        F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")
    )
    components = connected_components(
        materialize(edges.filter(F.col("a") != F.col("b")))
    )
    all_nodes = links.select("node").distinct().join(components, "node", "left")
    return all_nodes.withColumn("root", F.coalesce("root", "node")).fillna({"nodes": 1})
