"""Test data builders and assertion helpers. All people, ids and addresses here are fictitious."""

from collections import Counter
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rosterforge import FeedConfig, FeedSpec, Run, paths, schemas
from rosterforge.plans.load import Load
from rosterforge.sinks.warehouse import Warehouse
from rosterforge.sources.delivery import Delivery
from rosterforge.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 12, 31, 12, tzinfo=UTC)
RUN = Run.named("20250102T060000Z_0a1b2c3d")

_FIELDS = {
    "subscriber_id_raw": "sub",
    "first_name_raw": "first",
    "last_name_raw": "last",
    "dob_raw": "born",
    "relationship_raw": "rel",
}
_JSON_FIELDS = {
    "subscriber_id_raw": "sub",
    "first_name_raw": "name.first",
    "last_name_raw": "name.last",
    "relationship_raw": "rel",
}
CODES = {"e": "employee", "s": "spouse", "d": "dependent"}
CONFIG = FeedConfig(
    feeds=(
        FeedSpec(
            "comma",
            "medical",
            "Comma Care",
            "csv",
            dob_format="%Y-%m-%d",
            columns=_FIELDS,
        ),
        FeedSpec(
            "pipe",
            "medical",
            "Pipe Care",
            "txt",
            dob_format="%m/%d/%Y",
            columns=_FIELDS,
        ),
        FeedSpec(
            "json",
            "vision",
            "Json Sight",
            "jsonl",
            dob_format="%Y-%m-%d",
            columns=_JSON_FIELDS,
        ),
        FeedSpec(
            "book",
            "dental",
            "Book Dental",
            "xlsx",
            None,
            "members",
            "%Y-%m-%d",
            _FIELDS,
        ),
    ),
    relationship_codes=dict.fromkeys(("comma", "pipe", "json", "book"), CODES),
)


def make_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_row(row_number: int, **overrides) -> dict:
    """Build a bronze row from defaults that pass every rule, then apply `overrides`."""
    defaults = {
        "load_run_id": "r1",
        "source_vendor": "comma",
        "source_file": "a.csv",
        "source_row": row_number,
        "ingested_at": NOON,
        "record_hash_raw": f"hash{row_number}",
        "subscriber_id_raw": "S1",
        "first_name_raw": "Ada",
        "last_name_raw": "Quill",
        "dob_raw": "1980-05-06",
        "relationship_raw": "E",
        "plan_type": "medical",
        "provider": "Comma Care",
        "plan_id": "M1",
    }
    return defaults | overrides


def make_bronze_df(spark, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.BRONZE)


def landed(name: str, content: bytes | str, vendor: str | None = None) -> dict:
    """Build a landed file row. The vendor defaults to the file name up to its first `_` or `.`."""
    return {
        "source_file": name,
        "source_vendor": vendor or name.replace(".", "_").split("_")[0],
        "modified_at": NOON,
        "content": content.encode() if isinstance(content, str) else content,
    }


def make_delivery(
    spark, *files: dict, also_expected: tuple[dict, ...] = ()
) -> Delivery:
    expected_files_df = make_df(spark, [*files, *also_expected], schemas.EXPECTED_FILES)
    return Delivery(
        make_df(spark, list(files), schemas.LANDED_FILES), expected_files_df
    )


def make_csv(*first_names: str) -> str:
    """Build CSV content for the `comma` vendor with one eligible employee per name."""
    rows = (f"S{i},{name},Quill,1980-05-06,E\n" for i, name in enumerate(first_names))
    return "sub,first,last,born,rel\n" + "".join(rows)


def make_load(
    warehouse: Warehouse, *files: dict, run: Run = RUN, config: FeedConfig = CONFIG
) -> Load:
    return Load(make_delivery(warehouse.spark, *files), config, warehouse, run)


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    """Write `files`, keyed by path relative to `directory`, and return the directory path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_data_files(directory: str) -> set[Path]:
    """List current data files recursively. Each write uses new names, so an unchanged set means no write."""
    return {
        file
        for file in Path(directory).rglob("part-*")
        if "_replaced" not in file.parts
    }


def fail_on_nth_move(monkeypatch, n: int) -> None:
    """Patch `paths.move` to raise on its `n`th call, before moving the file or directory."""
    original_move, call_counter = paths.move, count(1)

    def move_or_fail(*args) -> None:
        if next(call_counter) == n:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(paths, "move", move_or_fail)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose job fails as soon as a task evaluates a row."""
    return df.where(F.assert_true(F.spark_partition_id() < 0, "stopped").isNull())


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(conn.sql(statement))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str, by: str | list[str] = "source_row") -> list:
    """Collect `columns` sorted on `by`, as tuples for multiple columns or scalars for a single column."""
    rows = df.orderBy(by).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
):
    """Assert that rows match in values, column names and duplicate counts, ignoring order."""

    def to_multiset(rows) -> Counter:
        rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
        rows = rows.to_pylist() if isinstance(rows, pa.Table) else rows
        return Counter(tuple(sorted(row.items())) for row in rows)

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    details = (
        f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"
    )
    assert not (extra or missing), details


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return list(Counter(df.select(F.spark_partition_id()).collect()).values())


def total_shuffle_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
