"""Default arguments that the built-in queries pass to the underlying jobs."""

from dataclasses import replace

from pyspark.sql import SparkSession

from rosterforge.config import FeedSpec, Run
from rosterforge.scale.checkpoints import new_scratch_path
from rosterforge.sinks.warehouse import Warehouse

# The run used to load the pending delivery.
DELIVERY_RUN = Run.named("20250102T060000Z_0a1b2c3d")

CSV_VENDOR = "medical_provider_a"
DELIMITED_VENDOR = "medical_provider_b"
JSON_VENDOR = "medical_provider_c"
WORKBOOK_VENDOR = "dental_provider"

# The source fields declared by each vendor.
DECLARED_FIELDS = {
    CSV_VENDOR: """subscriber_id dependent_seq member_id first_nm last_nm dob addr_line1 city state zip_cd
        relationship_cd medical_plan_code plan_tier eligibility_status internal_batch_id
        internal_row_checksum""".split(),
    DELIMITED_VENDOR: """family_group ssn_hash vendor_member_key given_name surname birth_dt street town
        province postal relation med_plan tier active_flag audit_source_system audit_load_ts""".split(),
    JSON_VENDOR: """emp_id person_type dep_num member_identifier name.first name.last dob_raw address.street
        address.city address.state address.zip plan.plan_id plan.tier eligibility internal_notes""".split(),
    WORKBOOK_VENDOR: """GroupID SubscriberID PersonID FirstName LastName DOB Addr1 City State Zip Relation
        DentalPlan Tier Active UnusedInternal1 UnusedInternal2""".split(),
}

# A new vendor that is sending files but is not in the stored configuration yet.
UNMAPPED_NEW_FEED = FeedSpec(
    "medical_provider_d", "medical", "Medical Provider D", "txt", delimiter=";"
)
NEW_FEED = replace(
    UNMAPPED_NEW_FEED,
    dob_format="%d.%m.%Y",
    columns={
        "subscriber_id_raw": "contract_no",
        "person_id_raw": "insured_no",
        "first_name_raw": "forename",
        "last_name_raw": "family_name",
        "dob_raw": "born",
        "relationship_raw": "role",
        "address_line1": "line1",
        "city": "locality",
        "state": "district",
        "zip": "postcode",
        "plan_id": "product",
        "plan_tier": "band",
        "is_active_raw": "standing",
    },
)
NEW_FEED_CODES = {"ins": "employee", "prt": "spouse", "chd": "dependent"}

# Fields and relationship codes that vendors introduced after the stored configuration was written.
RENAMED_FIELDS = {
    "zip": ("postal_code", "address.postal_code"),
    "group_id_raw": ("employer_no", "employer.id"),
}
LEARNED_CODES = {"self": "employee", "partner": "spouse", "child": "dependent"}
PROMOTED_FIELD = "contact pref"
PROMOTED_COLUMN = "contact_pref_raw"


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
