"""Tests for ML models: accuracy on held-out data and absence of data leakage."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import to_multiset, read_rows, read_rows, run_sql
from tidyroster import TableStore
from tidyroster.learning import divisions, dormancy, matcher, outliers, people
from tidyroster.queries import predictions
from tidyroster.sources.parquet import read_table, read_tables
from tidyroster.sources.scratch import materialize

# The rows that each query must return, excluding its prediction columns.
EXPECTED_COLUMNS_SQL = {
    "learn_duplicate_matcher": """
        SELECT review_id, user_id_a, user_id_b, least(user_id_a, user_id_b) % 5 = 0 AS held_out
        FROM match_reviews
        WHERE user_id_a IN (SELECT id FROM users) AND user_id_b IN (SELECT id FROM users)""",
    "learn_account_dormancy": """
        SELECT id, NOT EXISTS (
            FROM user_logs l
            WHERE user_id = users.id AND date_trunc('quarter', l.created_at) = '2024-10-01'
        ) AS was_dormant
        FROM users WHERE created_at < '2024-10-01'""",
    "learn_missing_divisions": """
        SELECT id, id % 5 = 0 AS held_out, (
            SELECT arg_max(name, d.id)
            FROM user_divisions d JOIN unnest(['HR', 'Tech', 'Finance', 'Ops']) supported(name)
                ON lower(name) = lower(trim(division_name, ' '))
            WHERE user_id = users.id
        ) AS known_division
        FROM users WHERE id IN (SELECT user_id FROM user_logs)""",
    "resolve_people_with_matcher": "SELECT id FROM users",
    "unusual_account_detection": "SELECT id FROM users",
}
PREDICTION_CHECKS = {
    "learn_duplicate_matcher": "match_probability BETWEEN 0 AND 1",
    "learn_account_dormancy": "dormant_probability BETWEEN 0 AND 1",
    "learn_missing_divisions": "predicted_division IN ('HR', 'Tech', 'Finance', 'Ops')",
    "resolve_people_with_matcher": "person_id <= id AND account_count >= 1",
    "unusual_account_detection": "anomaly_score BETWEEN 0 AND 100",
}


def area_under_roc(scores_and_labels):
    """Compute ROC AUC from ``(score, label)`` pairs by counting negatives below each positive."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = sorted(score for score, label in scores_and_labels if label is False)
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / 2 / len(positives) / len(negatives)


@pytest.mark.parametrize("fixture", ["awkward_export", "empty_export"])
@pytest.mark.parametrize("query", EXPECTED_COLUMNS_SQL)
def test_every_row_gets_a_prediction(request, spread_spark, fixture, query):
    export = request.getfixturevalue(fixture)
    result_df = getattr(predictions, query)(spread_spark, export)
    columns, expected_rows = run_sql(export, EXPECTED_COLUMNS_SQL[query])
    checked_df = result_df.selectExpr(*columns, PREDICTION_CHECKS[query])
    assert to_multiset(checked_df) == to_multiset((*row, True) for row in expected_rows)


@pytest.fixture(scope="module")
def profiles(spark, sample_export):
    return materialize(
        matcher.build_match_profiles(
            *read_tables(spark, sample_export, "users", "auth")
        )
    )


@pytest.fixture(scope="module")
def reviews(spark, sample_export):
    return read_table(spark, sample_export, "match_reviews")


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory, reviews, profiles):
    store = TableStore(spark, str(tmp_path_factory.mktemp("matcher")))
    return store, matcher.train_matcher(store, reviews, profiles)


def test_matcher_meets_auc_threshold_on_held_out_pairs(trained, reviews):
    store, scored_df = trained
    held_out_df = scored_df.filter("held_out").join(reviews, "review_id")
    auc = area_under_roc(
        held_out_df.select("match_probability", "same_person").collect()
    )
    assert auc >= 0.9
    metrics = store.read(matcher.QUALITY_REPORT).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_leak_into_matcher(trained, reviews, profiles, store):
    flipped_label = F.expr(
        "if(least(user_id_a, user_id_b) % 5 = 0, NOT same_person, same_person)"
    )
    rescored_df = matcher.train_matcher(
        store, reviews.withColumn("same_person", flipped_label), profiles
    )
    assert to_multiset(rescored_df) == to_multiset(trained[1])


def test_saved_matcher_scores_are_symmetric(spark, trained, profiles):
    store, scored_df = trained
    model = matcher.load_matcher(TableStore(spark, store.folder.location))
    swapped_df = scored_df.selectExpr(
        "review_id", "user_id_b AS user_id_a", "user_id_a AS user_id_b"
    )
    columns = ("review_id", "match_probability")
    rescored_df = matcher.score_pairs(model, swapped_df, profiles)
    assert to_multiset(rescored_df.select(*columns)) == to_multiset(
        scored_df.select(*columns)
    )


@pytest.fixture(scope="module")
def persons(trained, profiles):
    return to_multiset(
        people.resolve_people(matcher.load_matcher(trained[0]), profiles)
    )


def test_entity_resolution_equals_transitive_closure_of_matches(
    trained, profiles, persons
):
    model = matcher.load_matcher(trained[0])
    accounts = profiles.collect()
    ids_by_field_value = defaultdict(list)
    for account in accounts:
        for field in matcher.FIELDS:
            if account[field] is not None:
                ids_by_field_value[field, account[field]].append(account.id)

    match_weights, rarity = Counter(), Counter()
    for (field, _), account_ids in ids_by_field_value.items():
        for pair in combinations(sorted(account_ids), 2):
            match_weights[pair] += model.weights[matcher.feature_name(field)]
            rarity[pair] += math.log(len(accounts) / (len(account_ids) - 1))
    min_rarity = math.log(len(accounts) / people.MAX_CHANCE_MATCHES)
    positive_pairs = (
        pair for pair in match_weights if match_weights[pair] + model.intercept > 0
    )
    matches = [pair for pair in positive_pairs if rarity[pair] >= min_rarity]
    assert persons == to_multiset(
        brute_force.components((account.id for account in accounts), matches)
    )


def test_entity_resolution_agrees_with_held_out_labels(trained, reviews, persons):
    person_by_account = {account_id: person_id for account_id, person_id, _ in persons}
    held_out_df = reviews.join(trained[1].filter("held_out"), "review_id", "left_semi")
    labeled_pairs = (
        held_out_df.select("user_id_a", "user_id_b", "same_person").dropna().collect()
    )
    correct = [
        (person_by_account[id_a] == person_by_account[id_b]) == label
        for id_a, id_b, label in labeled_pairs
    ]
    assert sum(correct) / len(correct) >= 0.85


def test_dormancy_is_predicted_from_pre_cutoff_data_only(spark, sample_export, store):
    users_df, logs_df = read_tables(spark, sample_export, "users", "user_logs")
    scored_df = dormancy.predict_dormancy(store, users_df, logs_df, date(2024, 10, 1))
    auc = area_under_roc(
        scored_df.select("dormant_probability", "was_dormant").collect()
    )
    assert auc >= 0.75
    metrics = store.read(dormancy.QUALITY_REPORT).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)

    pre_cutoff_logs_df = logs_df.filter("created_at < TIMESTAMP_NTZ '2024-10-01'")
    rescored_df = dormancy.predict_dormancy(
        store, users_df, pre_cutoff_logs_df, date(2024, 10, 1)
    )
    assert to_multiset(rescored_df.drop("was_dormant")) == to_multiset(
        scored_df.drop("was_dormant")
    )


def test_divisions_are_predicted_without_label_leakage(spark, sample_export, store):
    users_df, logs_df = read_tables(spark, sample_export, "users", "user_logs")
    assignments_df = read_table(spark, sample_export, "user_divisions")
    predicted_df = divisions.suggest_divisions(store, users_df, assignments_df, logs_df)
    held_out_rows = predicted_df.filter(
        "held_out AND known_division IS NOT NULL"
    ).collect()
    metrics = store.read(divisions.QUALITY_REPORT).first()
    num_correct = sum(
        user.known_division == user.predicted_division for user in held_out_rows
    )
    assert metrics.accuracy == pytest.approx(num_correct / len(held_out_rows))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.1
    unassigned_df = predicted_df.filter("known_division IS NULL").select(
        "id", "predicted_division"
    )
    assert to_multiset(store.read(divisions.SUGGESTIONS_TABLE)) == to_multiset(
        unassigned_df
    )

    relabeled_df = assignments_df.withColumn(
        "division_name", F.expr("if(user_id % 5 = 0, 'HR', division_name)")
    )
    repredicted_df = divisions.suggest_divisions(store, users_df, relabeled_df, logs_df)
    assert to_multiset(repredicted_df.drop("known_division")) == to_multiset(
        predicted_df.drop("known_division")
    )


def test_injected_anomalies_are_detected(spark, sample_export, make_export):
    # Inject two synthetic anomalies: a bot and a faulty import.
    bot_id = -1
    imported_id = -2
    start = datetime(2024, 5, 1)
    tables = {
        name: read_rows(sample_export, name)
        for name in ("users", "user_roles", "user_logs")
    }
    tables["users"] += [{**tables["users"][5], "id": bot_id}, {"id": imported_id}]
    tables["user_roles"] += [
        {"id": -n, "user_id": imported_id, "role": "user"} for n in range(1, 500)
    ]
    tables["user_logs"] += [
        {
            "id": -n,
            "user_id": bot_id,
            "action": "login_failed",
            "created_at": start + timedelta(0, n),
        }
        for n in range(1, 900)
    ]
    scored_df = predictions.unusual_account_detection(spark, make_export(**tables))
    top_by_id = {
        row.id: row for row in scored_df.orderBy(F.desc("anomaly_score")).take(20)
    }
    assert top_by_id[bot_id].is_unusual and top_by_id[bot_id].main_signal in (
        "busiest_day",
        "failed_logins",
    )
    assert (
        top_by_id[imported_id].is_unusual
        and top_by_id[imported_id].main_signal == "role_count"
    )
    assert scored_df.filter("is_unusual").count() < 0.03 * scored_df.count()


@pytest.mark.parametrize(
    ("signal", "value", "unusual"),
    [
        ("failed_logins", "if(id = 0, 900, id % 20)", [0]),
        ("role_count", "if(id = 0, 90000, if(id < 3, 900, id % 20))", [0, 1, 2]),
        ("failed_logins", "if(id = 0, 40, id % 20)", []),
        ("failed_logins", "if(id < 100, 900, id % 20)", []),
        ("profile_kilobytes", "if(id = 0, 900, id % 20)", []),
    ],
    ids=[
        "one far out",
        "several far out",
        "merely the highest",
        "a large group",
        "a long text",
    ],
)
def test_only_rare_extreme_row_counts_are_flagged(spark, signal, value, unusual):
    zeroed_signals = (f"0L AS {name}" for name in outliers.SIGNALS if name != signal)
    signals_df = spark.range(500).selectExpr(
        "id", f"{value} AS {signal}", *zeroed_signals
    )
    flagged_df = outliers.score_accounts(signals_df).filter("is_unusual")
    assert sorted(row.id for row in flagged_df.collect()) == unusual


def test_moderator_rejected_accounts_have_high_anomaly_scores(spark, large_export):
    scored_df = predictions.unusual_account_detection(spark, large_export)
    score_by_id = dict(scored_df.select("id", "anomaly_score").collect())
    account_reviews = read_rows(large_export, "account_reviews")
    matched_reviews = [row for row in account_reviews if row["user_id"] in score_by_id]
    for anomaly_type in ("bot", "test", "faulty_import"):
        eval_rows = [
            row
            for row in matched_reviews
            if row["verdict"] in ("genuine", anomaly_type)
        ]
        scores_and_labels = [
            (score_by_id[row["user_id"]], row["verdict"] == anomaly_type)
            for row in eval_rows
        ]
        assert area_under_roc(scores_and_labels) > 0.75, anomaly_type
