"""Tests that the models are accurate on held-out data and free of data leakage."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rosterforge.models.column_mapping import suggest_column_mapping
from rosterforge.models.file_anomalies import detect_anomalous_files, profile_files
from rosterforge.models.pair_evidence import compare_pairs
from rosterforge.models.relationships import build_family_features, impute_relationships
from rosterforge.models.supervised_matching import learn_match_model
from rosterforge.models.unsupervised_matching import link_probabilistically
from rosterforge.queries import audits, defaults, sql
from rosterforge.scale.groups import MIN_HOT_ROWS_SETTING, TASK_ROWS_SETTING
from rosterforge.schemas import (
    FILE_KEY,
    LINEAGE_KEY,
    MANIFEST,
    MATCH_REVIEWS,
    RELATIONSHIPS,
)
from rosterforge.sources.tables import InputTables
from tests.support import (
    CONFIG,
    make_bronze_df,
    list_data_files,
    make_delivery,
    make_df,
    landed,
    partition_sizes,
    make_bronze_row,
    read_table,
    run_sql,
    values,
)


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def mean_recall(labels_and_predictions: list[tuple]) -> float:
    hits_by_class = defaultdict(list)
    for label, prediction in labels_and_predictions:
        hits_by_class[label].append(label == prediction)
    return mean(mean(hits) for hits in hits_by_class.values())


def read_review_labels(data_dir: str) -> dict[int, bool | None]:
    return {
        review["review_id"]: review["same_person"]
        for review in read_table(data_dir, "match_reviews")
    }


def swap_pair_sides(reviews_df):
    """Swap the left and right records of each pair."""
    for suffix in ("vendor", "file", "row"):
        left, right = f"left_{suffix}", f"right_{suffix}"
        reviews_df = reviews_df.withColumns({left: F.col(right), right: F.col(left)})
    return reviews_df


def collect_probabilities(scored_df) -> list[float]:
    return values(scored_df, "match_probability", by="review_id")


@pytest.mark.parametrize(
    ("model", "unused", "stored"),
    [
        (learn_match_model, "review_id % 5 = 0", "quality"),
        (link_probabilistically, "true", "weights"),
    ],
)
def test_scores_are_symmetric_and_ignore_non_training_labels(
    spark, hostile_dir, tmp_path, model, unused, stored
):
    tables = InputTables(spark, hostile_dir)
    reviews_df = tables.read("match_reviews")
    altered_df = swap_pair_sides(reviews_df).withColumn(
        "same_person", F.col("same_person") != F.expr(unused)
    )
    baseline = collect_probabilities(
        model(
            compare_pairs(reviews_df, tables.bronze, tables.config), f"{tmp_path}/first"
        )
    )
    rescored = collect_probabilities(
        model(
            compare_pairs(altered_df, tables.bronze, tables.config),
            f"{tmp_path}/second",
        )
    )
    assert baseline == pytest.approx(rescored) and all(
        0 <= probability <= 1 for probability in baseline
    )
    assert list_data_files(f"{tmp_path}/first/{stored}")

    bronze_keys = {
        tuple(row[name] for name in LINEAGE_KEY)
        for row in read_table(hostile_dir, "raw_staging")
    }
    right_keys = reviews_df.select(
        "load_run_id", "right_vendor", "right_file", "right_row"
    ).collect()
    assert len(baseline) == sum(tuple(key) in bronze_keys for key in right_keys) > 0


def test_values_missing_on_both_sides_do_not_match(spark):
    missing_fields = {
        "first_name_raw": " ",
        "dob_raw": None,
        "person_id_raw": "UNKNOWN",
    }
    review = {"review_id": 1, "load_run_id": "r1", "left_row": 1, "right_row": 2}
    review |= {
        "left_vendor": "comma",
        "left_file": "a.csv",
        "right_vendor": "comma",
        "right_file": "a.csv",
    }
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(1, **missing_fields),
        make_bronze_row(2, **missing_fields, last_name_raw="Quil"),
    )
    (pair,) = compare_pairs(
        make_df(spark, [review], MATCH_REVIEWS), bronze_df, CONFIG
    ).collect()
    assert (pair.first_name, pair.dob, pair.address, pair.identifier) == (
        None,
        None,
        None,
        None,
    )
    assert (pair.last_name, pair.relationship) == ("close", "same")


def test_family_features_ignore_source_row_gaps(spark):
    def collect_features(step: int) -> list[tuple]:
        birth_dates = ["1970-01-01", "1972-01-01", "2000-01-01", "2003-01-01"]
        family = [
            make_bronze_row(1 + i * step, dob_raw=dob)
            for i, dob in enumerate(birth_dates)
        ]
        oversized_family = [
            make_bronze_row(10**6 + i, subscriber_id_raw="000") for i in range(30)
        ]
        features_df = build_family_features(
            make_bronze_df(spark, *family, *oversized_family), CONFIG
        )
        return values(features_df, "place_in_family", "years_below_head", "family_size")

    features_with_gaps = collect_features(step=5_000)
    assert features_with_gaps == collect_features(step=1)
    assert features_with_gaps[1:3] == [
        ("below_2", "below_8", "below_20"),
        ("more", "more", "below_20"),
    ]
    assert features_with_gaps[-1] == ("more", "below_8", "more")


def test_family_feature_partition_size_stays_bounded_as_input_grows(spark, set_conf):
    set_conf({TASK_ROWS_SETTING: 500})
    row_count = 2_000 * spark.sparkContext.defaultParallelism
    numbered_df = make_bronze_df(spark, make_bronze_row(1)).crossJoin(
        spark.range(row_count, numPartitions=1)
    )
    subscriber_id = F.floor(F.col("id") / 4).cast("string")
    bronze_df = numbered_df.withColumns(
        {"source_row": F.col("id"), "subscriber_id_raw": subscriber_id}
    )
    sizes = partition_sizes(
        build_family_features(bronze_df, CONFIG).filter("family_size = 'below_20'")
    )
    assert sum(sizes) == row_count and max(sizes) < 1_000


@pytest.mark.parametrize("min_hot_rows", [3, 5_000])
def test_family_features_do_not_depend_on_hot_key_threshold(
    spark, set_conf, min_hot_rows
):
    set_conf({MIN_HOT_ROWS_SETTING: min_hot_rows})
    family = [
        make_bronze_row(1),
        make_bronze_row(1),
        make_bronze_row(2, dob_raw="1990-01-01"),
        make_bronze_row(3, dob_raw=None),
    ]
    other_rows = [
        make_bronze_row(4 + i, subscriber_id_raw=key)
        for i, key in enumerate(["S2", None, " ", " ", " "])
    ]
    features_df = build_family_features(
        make_bronze_df(spark, *family, *other_rows), CONFIG
    )
    assert values(
        features_df, "place_in_family", "years_below_head", "family_size"
    ) == [
        ("below_1", "below_8", "below_20"),
        ("below_2", "below_17", "below_20"),
        ("more", None, "below_20"),
        ("below_1", "below_8", "below_2"),
        *[(None, None, None)] * 4,
    ]


def test_held_out_labels_do_not_affect_predictions(spark, hostile_dir, tmp_path):
    tables = InputTables(spark, hostile_dir)
    is_held_out = F.sha2(F.coalesce("subscriber_id_raw", F.lit("")), 256).rlike(
        "^[012]"
    )
    altered_label = F.when(is_held_out, "S").otherwise(F.col("relationship_raw"))

    def predict(bronze_df, name: str) -> list[tuple]:
        predictions_df = impute_relationships(
            bronze_df, tables.config, f"{tmp_path}/{name}"
        )
        return values(
            predictions_df, "predicted_relationship", F.round("confidence", 9)
        )

    baseline = predict(tables.bronze, "first")
    assert baseline == predict(
        tables.bronze.withColumn("relationship_raw", altered_label), "second"
    )
    assert (
        len(baseline)
        == run_sql(hostile_dir, sql.build_statement("silver_rows")).num_rows
    )
    assert all(
        prediction in RELATIONSHIPS and 0 < confidence <= 1
        for prediction, confidence in baseline
    )


def test_column_mapping_is_inferred_from_values(spark, large_dir):
    suggestions = audits.suggest_column_mapping(spark, large_dir).collect()
    mapping = {row.source_column: row.canonical_column for row in suggestions}
    assert (
        sum(
            mapping[field] == column
            for column, field in defaults.NEW_FEED.columns.items()
        )
        >= 10
    )
    mapped_columns = [column for column in mapping.values() if column]
    assert len(mapped_columns) == len(set(mapped_columns))


def test_column_mapping_ignores_misleading_field_names(spark):
    bronze_df = make_bronze_df(
        spark,
        *(
            make_bronze_row(n, zip=f"{n:05}", dob_raw=f"19{n}-01-02")
            for n in range(10, 99)
        ),
    )
    content = "zip,dob_raw,notes\n" + "".join(
        f"19{n}-03-04,{n * 7:05},\n" for n in range(10, 60)
    )
    records_df = make_delivery(spark, landed("comma.csv", content)).records(CONFIG)
    suggestions_df = suggest_column_mapping(bronze_df, records_df)
    actual = values(
        suggestions_df, "filled_values", "canonical_column", by="source_column"
    )
    assert actual == [(50, "zip"), (0, None), (50, "dob_raw")]


def test_flags_only_files_with_injected_faults_as_anomalous(spark):
    rng = Random(2)
    rosters = {
        f"f{file_index}": [
            {
                "person_id_raw": f"P{file_index}-{row_index}",
                "first_name_raw": rng.choice(["Ada", "Bo", "Cy"]),
                "last_name_raw": rng.choice(["Quill", "Reed", "Stone"]),
                "dob_raw": (
                    str(date(1960, 1, 1) + timedelta(rng.randrange(9_000)))
                    if row_index % 30
                    else None
                ),
            }
            for row_index in range(60)
        ]
        for file_index in range(6)
    }
    faults = {
        "f0": lambda row: {
            "first_name_raw": row["last_name_raw"],
            "last_name_raw": row["first_name_raw"],
        },
        "f1": lambda row: {"dob_raw": "1959-01-01"},
        "f2": lambda row: {"dob_raw": "5/6/1980"},
    }
    rows, entries = [], []
    for run_id in ("r1", "r2", "r3"):
        for name, roster in rosters.items():
            file_key = {"load_run_id": run_id, "source_file": name}
            if run_id == "r3" and name in faults:
                roster = [person | faults[name](person) for person in roster]
            if run_id == "r3" and name == "f3":
                roster = roster[:20]
            rows += [
                make_bronze_row(i, **file_key, **person)
                for i, person in enumerate(roster)
            ]
            entries.append(
                make_bronze_row(0, **file_key, status="success", row_count_read=60)
            )

    profiles_df = profile_files(
        make_bronze_df(spark, *rows), make_df(spark, entries, MANIFEST), CONFIG
    )
    ranked = detect_anomalous_files(profiles_df).orderBy("vendor_rank").collect()
    assert [file.is_anomalous for file in ranked] == [True] * 4 + [False] * 14
    assert {file.source_file: file.symptom for file in ranked[:4]} == {
        "f0": "exchanged_names",
        "f1": "shifted_dobs_or_ids",
        "f2": "unparsed_dobs",
        "f3": "row_count_gap",
    }


def test_every_loaded_file_is_ranked_once(spark, data_dir):
    file_keys = {
        tuple(row[name] for name in FILE_KEY)
        for row in read_table(data_dir, "raw_staging")
    }
    ranked = audits.detect_anomalous_files(spark, data_dir).collect()
    assert sorted(row[:3] for row in ranked) == sorted(file_keys)
    assert len({(row.source_vendor, row.vendor_rank) for row in ranked}) == len(
        file_keys
    )
    assert all(row.score is not None for row in ranked)


@pytest.mark.parametrize(
    "query",
    [
        audits.suggest_column_mapping,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
