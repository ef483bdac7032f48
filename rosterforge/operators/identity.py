"""Member identity resolution.

Vendors have no common id, so members are keyed by normalized name and date of birth. People with the same
name and date of birth therefore resolve to one member, while a misspelling splits one person into two
members. `linkage` and `similarity` address the latter case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.config import FeedConfig
from rosterforge.functions.text import comparable_name, is_blank
from rosterforge.operators.silver import normalize_dates
from rosterforge.schemas import IDENTITY_COLUMNS, MEMBER, RUN, VENDOR

IDENTITY_INPUTS = (VENDOR, "first_name_raw", "last_name_raw", "dob_raw")


def identity_text(member: Column | None = None) -> Column:
    """Build `first|last|yyyy-MM-dd` from the row's identity columns, or from the `member` struct if given."""
    first, last, dob = (
        F.col(name) if member is None else member[name] for name in IDENTITY_COLUMNS
    )
    return F.concat(first, F.lit("|"), last, F.lit("|"), dob.cast("string"))


def family_id() -> Column:
    """Return the subscriber id prefixed with its vendor, or null if the id is blank."""
    return F.when(
        ~is_blank("subscriber_id_raw"),
        F.concat(VENDOR, F.lit(":"), "subscriber_id_raw"),
    )


def run_name_hash() -> Column:
    """Hash the run id and names. Within a run, a member's records share a hash, as do duplicate records."""
    return F.xxhash64(
        RUN, comparable_name("first_name_raw"), comparable_name("last_name_raw")
    )


def resolve_members(df: DataFrame, config: FeedConfig) -> DataFrame:
    """Add the identity columns and member id. The id is null without both names and a valid date of birth."""
    name_columns = {
        "identity_first": "first_name_raw",
        "identity_last": "last_name_raw",
    }
    with_names = df.withColumns(
        {name: comparable_name(raw) for name, raw in name_columns.items()}
    )
    with_dates = normalize_dates(with_names, config)
    has_identity = (
        ~is_blank("first_name_raw")
        & ~is_blank("last_name_raw")
        & F.isnotnull("dob_norm")
    )
    with_identity = with_dates.withColumns(
        {name: F.when(has_identity, F.col(name)) for name in name_columns}
    )
    return with_identity.withColumn(MEMBER, F.sha2(identity_text(), 256))


def resolve_and_filter_members(df: DataFrame, config: FeedConfig) -> DataFrame:
    """Apply `resolve_members` and drop rows with a null member id."""
    # Spark would push a filter down to the scan, duplicating the normalization. Explode evaluates it once.
    non_null_member = F.explode(F.when(F.isnotnull(MEMBER), F.array(MEMBER)))
    return resolve_members(df, config).withColumn(MEMBER, non_null_member)


def distinct_members(bronze: DataFrame, config: FeedConfig) -> DataFrame:
    """Return each member's identity columns, normalizing each distinct raw identity only once."""
    raw_identities = bronze.select(*IDENTITY_INPUTS).distinct()
    return (
        resolve_and_filter_members(raw_identities, config)
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
