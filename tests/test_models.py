"""Tests for the ML jobs, with predictions evaluated on held-out data."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from lapsewatch import models
from lapsewatch.definitions import get_definition
from lapsewatch.plans.register import ITEM_KINDS
from lapsewatch.session import overridden
from tests.support import (
    assert_same_rows,
    parse_ts,
    sample_folder,
    connect_duckdb,
    collect_tuples,
    write_tables,
)


def make_term(subscription_id, begin, end, service="Internet", doc_id=None):
    return subscription_id, 1, subscription_id, doc_id, None, None, service, begin, end


def run_sql_definition(folder, name):
    with connect_duckdb(folder) as conn:
        return conn.execute(get_definition(name)).df()


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    return (
        models.renewal_prediction(spark, sample_folder("sf0.01"), target=model_dir),
        model_dir,
    )


def test_renewal_model_beats_base_rate_on_holdout(trained):
    terms = run_sql_definition(
        sample_folder("sf0.01"), "subscription_renewals"
    ).set_index("subscription_id")
    train_mask = terms.end_ts < "2023-01-01"
    predictions = trained[0].toPandas().set_index("subscription_id")
    assert sorted(predictions.index) == sorted(terms.index[~train_mask])
    assert predictions.renew_probability.between(0, 1).all()
    assert predictions.renewed[predictions.split == "score"].isna().all()

    holdout = predictions[predictions.split == "test"]
    assert sorted(holdout.index) == sorted(
        terms.index[~train_mask & (terms.end_ts < "2023-12-01")]
    )
    renewed = terms.renewed[holdout.index]
    assert (holdout.renewed == renewed).all()
    ranks = holdout.renew_probability.rank()
    positives = renewed.sum()
    auc = (ranks[renewed].mean() - (positives + 1) / 2) / (~renewed).sum()
    baseline_brier_score = ((terms.renewed[train_mask].mean() - renewed) ** 2).mean()
    assert auc > 0.75
    assert (
        (holdout.renew_probability - renewed) ** 2
    ).mean() < 0.85 * baseline_brier_score


def test_training_is_deterministic(spark, trained):
    assert_same_rows(
        models.renewal_prediction(spark, sample_folder("sf0.01")),
        collect_tuples(trained[0]),
    )


def test_saved_model_scores_without_retraining(spark, trained):
    predictions_df, model_dir = trained
    columns = ["subscription_id", "renew_probability"]
    scores_df = models.renewal_scores(spark, sample_folder("sf0.01"), model_dir)
    scores = set(collect_tuples(scores_df.select(columns)))
    assert scores and scores <= set(collect_tuples(predictions_df.select(columns)))


def test_renewals_at_risk_sums_lapse_probabilities_from_saved_model(spark, trained):
    folder, (predictions_df, model_dir) = sample_folder("sf0.01"), trained
    probabilities = dict(
        collect_tuples(predictions_df.select("subscription_id", "renew_probability"))
    )
    with connect_duckdb(folder) as conn:
        open_terms = conn.execute(
            f"""SELECT customer_id, list(DISTINCT subscription_id), min(end_ts)
                FROM ({get_definition("subscriptions_ending_within")})
                ANTI JOIN (FROM ({get_definition("subscription_renewals")}) WHERE renewed)
                    USING (subscription_id)
                GROUP BY ALL"""
        ).fetchall()
        staff_query = f"FROM group_members SEMI JOIN ({get_definition('staff_groups')}) USING (group_id)"
        memberships = set(conn.execute(staff_query).fetchall())
    entries_by_group = defaultdict(list)
    for customer, ids, first_end in open_terms:
        expected_lapses = round(
            sum(1 - probabilities[n] for n in ids if n in probabilities), 6
        )
        row = (
            len(ids),
            sum(n not in probabilities for n in ids),
            first_end,
            float(expected_lapses),
        )
        for group in [group for member, group in memberships if member == customer] or [
            None
        ]:
            entries_by_group[group].append((-expected_lapses, customer, row))
    expected = [
        (group, customer, rank, *row)
        for group, entries in entries_by_group.items()
        for rank, (_, customer, row) in enumerate(sorted(entries), 1)
    ]
    model_files_before = list(model_dir.iterdir())
    assert_same_rows(models.renewals_at_risk(spark, folder, target=model_dir), expected)
    assert list(model_dir.iterdir()) == model_files_before


def test_renewals_at_risk_trains_model_if_none_is_saved(spark, handmade):
    unscored_row = (902, 2, 1, 1, 1, parse_ts("2024-04-30"), 0.0)
    assert collect_tuples(models.renewals_at_risk(spark, handmade)) == [unscored_row]


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path, subscriptions=[make_term(1, "2023-06-01", "2024-06-01")]
    )
    assert collect_tuples(models.renewal_prediction(spark, source)) == [
        (1, "score", None, 0.5)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark):
    folder = sample_folder("sf0.1")
    with connect_duckdb(folder) as conn:
        counts = conn.execute(
            """SELECT (service_name, date_trunc('month', end_ts + INTERVAL 1 SECOND)::DATE),
                      count(DISTINCT subscription_id)
               FROM subscriptions
               WHERE parent_subscription_id IS NULL AND service_name <> '' AND end_ts IS NOT NULL
               GROUP BY ALL"""
        ).fetchall()
    counts = dict(counts)
    rows = collect_tuples(models.expiry_volume_forecast(spark, folder))
    services = {service for service, month in counts if month.year < 2023}
    service_months = [
        (service, date(2023, n, 1)) for service in services for n in range(1, 13)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts.get(key, 0)) for key in service_months
    )
    forecast_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    prior_year_counts = [
        counts.get((service, month.replace(2022)), 0) for service, month, *_ in rows
    ]
    naive_error = sum(
        abs(prior_count - row[2]) for prior_count, row in zip(prior_year_counts, rows)
    )
    assert min(row[3] for row in rows) >= 0 and forecast_error < 0.7 * naive_error


def test_forecast_has_no_leakage_from_target_year(spark, tmp_path):
    end_timestamps = (
        ["2021-03-15"] * 2 + ["2022-02-28 23:59:59"] * 3 + ["2023-07-01"] * 50
    )
    terms = [make_term(n, None, end) for n, end in enumerate(end_timestamps)]
    terms += [
        make_term(100, None, "1970-01-01", "Telex"),
        make_term(101, None, "2023-01-01", "New"),
    ]
    source = write_tables(tmp_path, subscriptions=terms * 2)
    rows = collect_tuples(models.expiry_volume_forecast(spark, source))
    assert len(rows) == 24
    assert sorted(row for row in rows if row[2] or row[3]) == [
        ("Internet", date(2023, 3, 1), 0, pytest.approx(4)),
        ("Internet", date(2023, 7, 1), 50, 0),
    ]


def test_segments_are_compact_converged_and_independent_of_partitioning(spark, sliced):
    folder = sample_folder("sf0.1")
    with overridden(spark, {"spark.sql.shuffle.partitions": "4"}):
        result_df = models.customer_expiry_segments(spark, folder)
    segments = result_df.toPandas().set_index("customer_id").sort_index()
    counts = (
        run_sql_definition(folder, "customer_next_expiry")
        .dropna()
        .set_index("customer_id")
        .sort_index()
    )
    counts = counts[[f"{kind}_count" for kind in ITEM_KINDS]]
    assert segments.item_count.to_dict() == counts.sum(axis=1).to_dict()

    points = np.log1p(counts.to_numpy(float))
    centroids = np.array(
        [points[segments.segment == n].mean(axis=0) for n in range(1, 6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        segments.distance, distances[np.arange(len(points)), segments.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == segments.segment).mean() >= 0.99
    assert (segments.distance**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        rerun_df = models.customer_expiry_segments(spark, folder)
        assert sorted(collect_tuples(rerun_df)) == sorted(collect_tuples(result_df))


def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(spark, handmade):
    rows = collect_tuples(models.customer_expiry_segments(spark, handmade))
    # Customers 1 and 3 both have one contract, two addresses and one device attribute.
    assert sorted(rows) == [(1, 4, 1, 0), (2, 7, 2, 0), (3, 4, 1, 0)]


def test_injected_year_typos_rank_first_and_are_corrected(spark, tmp_path):
    # Generate valid terms, then corrupt the end year of the first 12.
    rng = random.Random(0)
    terms, original_ends = [], {}
    for n in range(600):
        begin = parse_ts("2021-03-01") + timedelta(days=rng.randrange(300))
        end = begin + timedelta(
            days=rng.choice([92, 183, 365, 365, 365, 730]), seconds=-1
        )
        if n < 12:
            original_ends[n], end = end, end.replace(
                year=end.year + rng.choice([-20, -10, 10, 20])
            )
        terms.append(make_term(n, begin, end, rng.choice(["Internet", None])))
    sentinel_dates = ["1970-01-01", "2099-12-31 23:59:59"]
    placeholders = [
        make_term(n, "2019-01-01", sentinel_dates[n % 2]) for n in range(800, 812)
    ]
    term_matching_contract = make_term(701, "2021-01-01", "2032-01-01", doc_id=1)
    source = write_tables(
        tmp_path,
        subscriptions=[
            *terms,
            *terms[:5],
            *placeholders,
            term_matching_contract,
            make_term(702, None, None),
        ],
        billing_docs=[(1, None, "C1", None, 1, "2031-12-31 23:59:59")],
    )

    ranked_df = models.suspect_end_dates(spark, source).orderBy("place")
    ranked_rows = collect_tuples(
        ranked_df.select("place", "subscription_id", "suggested_end_ts")
    )
    assert [row[0] for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert dict(row[1:] for row in ranked_rows[:12]) == original_ends
    assert [row[1:] for row in ranked_rows[12:]] == [
        (row[0], None) for row in placeholders
    ]
    assert ranked_df.where("reason = 'placeholder'").count() == len(placeholders)
