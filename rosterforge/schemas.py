"""Column names, keys and schemas for all tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RUN = "load_run_id"
VENDOR = "source_vendor"
FILE = "source_file"
ROW = "source_row"
MEMBER = "member_id_canonical"

# The lineage key identifies a record. Retried loads can leave exact duplicate rows with the same key.
LINEAGE_KEY = (RUN, VENDOR, FILE, ROW)
FILE_KEY = (RUN, VENDOR, FILE)
# Sort order of records within a run, used by every rule that keeps the first record.
POSITION_COLUMNS = (VENDOR, FILE, ROW)
# The lineage key for joins and windows. Spark sorts fastest with the highest-cardinality column first.
RECORD_KEY = (ROW, FILE, VENDOR, RUN)

# Allowed values in the unified table.
PLAN_TYPES = ("medical", "dental", "vision")
RELATIONSHIPS = ("employee", "spouse", "dependent")
OTHER_RELATIONSHIP = "OTHER"

ADDRESS_COLUMNS = ("address_line1", "city", "state", "zip")
PLAN_COLUMNS = ("provider", "plan_id", "plan_tier")
IDENTITY_COLUMNS = ("identity_first", "identity_last", "dob_norm")

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def table(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *table(**columns)])


# Bronze: all records from all runs, with standardized column names and raw values.
BRONZE = table(
    source_vendor=TEXT,
    source_file=TEXT,
    source_row=LONG,
    load_run_id=TEXT,
    ingested_at=TIMESTAMP,
    source_extract_date=DATE,
    record_hash_raw=TEXT,
    group_id_raw=TEXT,
    subscriber_id_raw=TEXT,
    person_id_raw=TEXT,
    dependent_seq_raw=TEXT,
    ssn_hash_raw=TEXT,
    first_name_raw=TEXT,
    last_name_raw=TEXT,
    dob_raw=TEXT,
    relationship_raw=TEXT,
    address_line1=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    plan_type=TEXT,
    provider=TEXT,
    plan_id=TEXT,
    plan_tier=TEXT,
    is_active_raw=TEXT,
    extra_payload=TEXT,
)
# Content columns hold a record's business data, as opposed to its lineage metadata.
_METADATA_COLUMNS = (
    *LINEAGE_KEY,
    "ingested_at",
    "source_extract_date",
    "record_hash_raw",
    "extra_payload",
)
CONTENT_COLUMNS = tuple(name for name in BRONZE.names if name not in _METADATA_COLUMNS)
# Plan type and provider are constant per feed; the other content columns are mapped from vendor fields.
MAPPED_COLUMNS = tuple(
    name for name in CONTENT_COLUMNS if name not in ("plan_type", "provider")
)

# Payloads: each complete raw record, as sent by the vendor.
PAYLOAD = table(
    load_run_id=TEXT,
    source_vendor=TEXT,
    source_file=TEXT,
    source_row=LONG,
    ingested_at=TIMESTAMP,
    record_hash_raw=TEXT,
    raw_payload_json=TEXT,
)

# Silver: each record's normalized identity fields, alongside their raw source values.
SILVER = table(
    load_run_id=TEXT,
    source_vendor=TEXT,
    source_file=TEXT,
    source_row=LONG,
    record_hash_raw=TEXT,
    first_name_norm=TEXT,
    last_name_norm=TEXT,
    dob_norm=DATE,
    relationship_norm=TEXT,
    plan_type=TEXT,
    provider=TEXT,
    first_name_raw=TEXT,
    last_name_raw=TEXT,
    dob_raw=TEXT,
    relationship_raw=TEXT,
    ingested_at=TIMESTAMP,
    cleaned_at=TIMESTAMP,
)

# Unified: one row per run and eligible member, with a set of columns for each plan type.
UNIFIED = table(
    member_id_canonical=TEXT,
    family_id=TEXT,
    relationship=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    dob=DATE,
    address_line1=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    medical_provider=TEXT,
    medical_plan_id=TEXT,
    medical_plan_tier=TEXT,
    dental_provider=TEXT,
    dental_plan_id=TEXT,
    dental_plan_tier=TEXT,
    vision_provider=TEXT,
    vision_plan_id=TEXT,
    vision_plan_tier=TEXT,
    source_lineage=TEXT,
    load_run_id=TEXT,
)
MEMBER_MASTER = extend_schema(UNIFIED, first_run_id=TEXT)

MANIFEST = table(
    load_run_id=TEXT,
    source_vendor=TEXT,
    source_file=TEXT,
    relative_path=TEXT,
    size_bytes=LONG,
    modified_time_utc=TEXT,
    sha256=TEXT,
    row_count_read=LONG,
    status=TEXT,
    failure=TEXT,
    error=TEXT,
)
REJECTION_REPORT = table(
    load_run_id=TEXT,
    source_vendor=TEXT,
    outcome=TEXT,
    record_count=LONG,
    member_count=LONG,
    share=DoubleType(),
)
VALIDATION = table(
    load_run_id=TEXT,
    records=LONG,
    payload_faults=LONG,
    silver_faults=LONG,
    file_faults=LONG,
    published=BooleanType(),
    sample=ArrayType(
        table(
            source_vendor=TEXT,
            source_file=TEXT,
            source_row=LONG,
            first_name_raw=TEXT,
            first_name_norm=TEXT,
            relationship_raw=TEXT,
            relationship_norm=TEXT,
        )
    ),
)
QUARANTINE = table(
    load_run_id=TEXT,
    source_vendor=TEXT,
    source_file=TEXT,
    source_row=LONG,
    reason=TEXT,
    subscriber_id_raw=TEXT,
    person_id_raw=TEXT,
    first_name_raw=TEXT,
    last_name_raw=TEXT,
    dob_raw=TEXT,
    raw_payload_json=TEXT,
)
ROSTER = table(
    load_run_id=TEXT,
    employer=TEXT,
    line_no=LONG,
    family_no=LONG,
    roster_size=LONG,
    member_id_canonical=TEXT,
    family_id=TEXT,
    relationship=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    dob=DATE,
    medical_plan_id=TEXT,
    dental_plan_id=TEXT,
    vision_plan_id=TEXT,
)

LANDED_FILES = table(
    source_file=TEXT, source_vendor=TEXT, modified_at=TIMESTAMP, content=BinaryType()
)
EXPECTED_FILES = table(source_file=TEXT, source_vendor=TEXT, due_at=TIMESTAMP)
FINGERPRINT = table(
    source_vendor=TEXT,
    source_file=TEXT,
    modified_at=TIMESTAMP,
    size_bytes=LONG,
    sha256=TEXT,
)
FILE_BY_URI = extend_schema(FINGERPRINT, uri=TEXT)
# Files are read as blocks of consecutive unparsed records. Every file produces at least one block,
# so empty files and files with an `error` are still tracked.
BLOCK = extend_schema(
    FINGERPRINT, error=TEXT, header=TEXT_ARRAY, first_row=LONG, records=TEXT_ARRAY
)

FEED_SPECS = table(
    source_vendor=TEXT,
    plan_type=TEXT,
    provider=TEXT,
    file_format=TEXT,
    delimiter=TEXT,
    sheet_name=TEXT,
    dob_format=TEXT,
    internal_fields=TEXT_ARRAY,
)
COLUMN_MAPPINGS = table(source_vendor=TEXT, source_column=TEXT, canonical_column=TEXT)
RELATIONSHIP_CODES = table(source_vendor=TEXT, code=TEXT, relationship=TEXT)

# Candidate match pairs queued for data steward review, with the decision if one has been made.
MATCH_REVIEWS = table(
    review_id=LONG,
    queued_at=TIMESTAMP,
    load_run_id=TEXT,
    left_vendor=TEXT,
    left_file=TEXT,
    left_row=LONG,
    right_vendor=TEXT,
    right_file=TEXT,
    right_row=LONG,
    same_person=BooleanType(),
)
