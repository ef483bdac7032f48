"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterforge.operators.sketches import PLACEHOLDER_COLUMNS, frequent_values
from rosterforge.queries import audits, sql
from tests.support import read_table, run_sql


def test_age_quantiles_are_within_error_bounds(spark, data_dir):
    ages = defaultdict(list)
    for row in run_sql(data_dir, sql.build_statement("silver_rows")).to_pylist():
        if row["dob_norm"]:
            age = (date(2025, 1, 1) - row["dob_norm"]).days
            ages[row["source_vendor"], row["relationship_norm"]].append(age)
    rows = sorted(audits.approx_age_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*group, p) for group in sorted(ages) for p in (1, 25, 50, 75, 99)
    ]
    for vendor, relationship, percentile, record_count, age in rows:
        sorted_ages = sorted(ages[vendor, relationship])
        assert record_count == len(sorted_ages) and age in sorted_ages
        assert 100 * bisect_right(sorted_ages, age) / record_count >= percentile - 0.1
        assert 100 * bisect_left(sorted_ages, age) / record_count <= percentile + 0.1


def test_frequent_values_are_within_error_bounds(spark, data_dir):
    bronze_rows = read_table(data_dir, "raw_staging")
    vendor_counts = Counter(row["source_vendor"] for row in bronze_rows)
    cells = (
        (row["source_vendor"], column, row[column])
        for row in bronze_rows
        for column in PLACEHOLDER_COLUMNS
    )
    exact_counts = Counter(cell for cell in cells if cell[2] is not None)
    estimates = {
        row[:3]: row[3:]
        for row in audits.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        cell
        for cell, count in exact_counts.items()
        if count >= 0.004 * vendor_counts[cell[0]]
    } <= set(estimates)
    for cell, (estimate, total_rows) in estimates.items():
        assert (
            total_rows == vendor_counts[cell[0]]
            and exact_counts[cell] >= 0.002 * total_rows
        )
        assert estimate == pytest.approx(exact_counts[cell], abs=0.001 * total_rows)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 250 == 0, "often")
        .when(row_id % 501 == 1, "rare")
        .otherwise(F.hex(row_id))
    )
    df = spark.range(500_000).select(
        F.lit("v").alias("source_vendor"), value.alias("zip")
    )
    (result,) = frequent_values(df, ["zip"]).collect()
    assert (result.raw_value, result.estimated_rows) == (
        "often",
        pytest.approx(2_000, abs=500),
    )
