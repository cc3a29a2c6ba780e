"""Evaluate models on held-out tickets and check for data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from curbline.models.anomalies import ticket_anomaly_scores
from curbline.models.classification import (
    precinct_imputation_model,
    violation_code_model,
)
from curbline.models.clustering import precinct_profile_clusters
from curbline.models.forecast import FORECAST_FROM, daily_volume_forecast
from curbline.models.risk import repeat_offence_risk
from curbline.plans.cleaning import stray_date_repair
from tests.support import (
    LARGE_DATA_SETTINGS,
    read_rows,
    collect_sorted_rows,
    settings,
    ticket,
    tickets_between,
    tickets_of_2017,
    write_tables,
)

NEW_YEAR = date(2018, 1, 1)
MODELS = [
    violation_code_model,
    precinct_imputation_model,
    precinct_profile_clusters,
    daily_volume_forecast,
    repeat_offence_risk,
    ticket_anomaly_scores,
]


def before(row, cutoff):
    return row["issue_date"] is not None and row["issue_date"] < cutoff


def commonest(values):
    return Counter(values).most_common(1)[0][0]


def area_under_roc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels].mean() - (n_positives + 1) / 2) / (len(labels) - n_positives)


@pytest.mark.parametrize("model", MODELS)
def test_results_do_not_depend_on_row_order_or_plan(
    spark, awkward_dir, tmp_path, model
):
    reversed_tables = {
        name: read_rows(awkward_dir, name)[::-1] for name in ("tickets", "precincts")
    }
    expected = collect_sorted_rows(model(spark, awkward_dir))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(model(spark, write_tables(tmp_path, **reversed_tables)))
            == expected
            != []
        )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_input(spark, empty_dir, model):
    rows = model(spark, empty_dir).collect()
    if model is daily_volume_forecast:
        assert len(rows) == 9 * 28 and {(row.n, row.forecast) for row in rows} == {
            (0, 0)
        }
    else:
        assert rows == []


def test_code_model_beats_majority_class_baseline(spark, sample_dir):
    dated_tickets = tickets_between(sample_dir, date.min, date.max)
    labeled_tickets = [t for t in dated_tickets if t["violation_code"] is not None]
    train_labels = [t["violation_code"] for t in labeled_tickets if before(t, NEW_YEAR)]
    predictions = violation_code_model(spark, sample_dir).toPandas()
    assert len(predictions) == len(labeled_tickets) - len(train_labels)
    assert predictions.predicted_code.isin(train_labels).all()
    baseline = (predictions.violation_code == commonest(train_labels)).mean()
    assert (
        predictions.violation_code == predictions.predicted_code
    ).mean() >= 2 * baseline


def test_code_model_ignores_holdout_labels_and_handles_unseen_values(spark, tmp_path):
    train = [ticket(violation_code=1, violation_time="0900A")] * 60
    train += [ticket(violation_code=2, violation_time="0900P")] * 40
    holdout = [
        ticket(
            summons_number=number, issue_date=NEW_YEAR, violation_code=77, **overrides
        )
        for number, overrides in enumerate(
            [
                {"violation_time": "0930P"},
                {
                    "violation_time": "0930P",
                    "violation_precinct": 404,
                    "vehicle_body_type": None,
                },
                {
                    "violation_time": "junk",
                    "violation_precinct": None,
                    "vehicle_body_type": "NEW",
                },
            ]
        )
    ]
    predictions_df = violation_code_model(
        spark, write_tables(tmp_path / "a", tickets=train + holdout)
    )
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == [2, 2, 1]
    untrained_df = violation_code_model(
        spark, write_tables(tmp_path / "b", tickets=holdout)
    )
    assert [row[-1] for row in collect_sorted_rows(untrained_df)] == [None] * 3


def test_precinct_imputation_meets_accuracy_thresholds(spark, sample_dir):
    tickets = read_rows(sample_dir, "tickets")
    past_precincts = [t["violation_precinct"] for t in tickets if before(t, NEW_YEAR)]
    train_labels = [precinct for precinct in past_precincts if precinct]
    predictions = precinct_imputation_model(spark, sample_dir).toPandas()
    assert len(predictions) == len(tickets) - len(train_labels)
    assert predictions.predicted_precinct.isin(train_labels).all()

    labeled = predictions[predictions.violation_precinct.fillna(0) != 0]
    assert (labeled.violation_precinct == labeled.predicted_precinct).mean() >= 0.75
    missing_issuer = labeled[labeled.issuer_precinct.fillna(0) == 0]
    baseline = (missing_issuer.violation_precinct == commonest(train_labels)).mean()
    assert (
        missing_issuer.violation_precinct == missing_issuer.predicted_precinct
    ).mean() >= 3 * baseline


def test_imputation_falls_back_from_issuer_to_plate_to_code_to_global_mode(
    spark, tmp_path
):
    def make_ticket(issuer, plate, code, **overrides):
        return ticket(
            issuer_precinct=issuer, plate_id=plate, violation_code=code, **overrides
        )

    train = [
        make_ticket(10, "X", 0, violation_precinct=1),
        make_ticket(0, "P", 0, violation_precinct=2),
    ]
    train += [make_ticket(None, None, 30, violation_precinct=3)]
    train += [make_ticket(0, "Y", 0, violation_precinct=4)] * 2
    feature_rows = [(10, "P", 30), (0, "P", 30), (404, None, 30), (None, "NEW", None)]
    holdout = [
        make_ticket(
            *features, summons_number=number, issue_date=NEW_YEAR, violation_precinct=9
        )
        for number, features in enumerate(feature_rows)
    ]
    predictions_df = precinct_imputation_model(
        spark, write_tables(tmp_path, tickets=train + holdout)
    )
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == [1, 2, 3, 4]


def test_k_means_converges_to_compact_clusters(spark, sample_dir):
    tickets = pd.DataFrame(tickets_of_2017(sample_dir))
    valid_precincts = [
        row["precinct"] for row in read_rows(sample_dir, "precincts") if row["precinct"]
    ]
    tickets = tickets[tickets.violation_precinct.isin(valid_precincts)]
    counts = pd.crosstab(tickets.violation_precinct, tickets.violation_code)
    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    clusters = (
        precinct_profile_clusters(spark, sample_dir).toPandas().sort_values("precinct")
    )
    assert list(clusters.precinct) == list(counts.index) and list(clusters.n) == list(
        counts.sum(axis=1)
    )
    assert clusters.cluster_id.nunique() == 5
    assert (
        clusters.groupby("cluster_id").precinct.transform("min") == clusters.cluster_id
    ).all()

    centroids = [
        shares[clusters.cluster_id == label].mean(axis=0)
        for label in clusters.cluster_id.unique()
    ]
    min_distances = np.linalg.norm(shares[:, None] - np.array(centroids), axis=2).min(
        axis=1
    )
    assert clusters.distance.to_numpy() == pytest.approx(min_distances, abs=1e-9)
    assert (min_distances**2).sum() <= 0.5 * ((shares - shares.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_profiles", [1, 3, 5, 6, 7])
def test_precincts_with_equal_profiles_share_a_cluster(spark, tmp_path, n_profiles):
    tickets = [
        ticket(violation_precinct=precinct, violation_code=precinct % n_profiles)
        for precinct in range(1, 15)
        for _ in range(precinct)
    ]
    folder = write_tables(
        tmp_path, tickets=tickets, precincts=[{"precinct": p} for p in range(15)]
    )
    clusters = precinct_profile_clusters(spark, folder).toPandas()
    assert clusters.cluster_id.nunique() == min(5, n_profiles)
    assert (
        clusters.groupby(clusters.precinct % n_profiles).cluster_id.nunique() == 1
    ).all()


def test_forecast_beats_recent_mean_without_data_leakage(spark, sample_dir, tmp_path):
    tickets = read_rows(sample_dir, "tickets")
    precincts = read_rows(sample_dir, "precincts")
    history = [t for t in tickets if before(t, FORECAST_FROM)]
    baseline_start = FORECAST_FROM - timedelta(28)
    recent_counts = Counter(
        t["violation_precinct"] for t in history if not before(t, baseline_start)
    )
    actual_counts = Counter((t["violation_precinct"], t["issue_date"]) for t in tickets)

    rows = collect_sorted_rows(daily_volume_forecast(spark, sample_dir))
    assert len(rows) == 28 * len(precincts)
    assert all(
        n == actual_counts[precinct, day] and forecast >= 0
        for precinct, day, n, forecast in rows
    )
    squared_error = sum((n - forecast) ** 2 for _, _, n, forecast in rows)
    assert squared_error <= 0.9 * sum(
        (n - recent_counts[precinct] / 28) ** 2 for precinct, _, n, _ in rows
    )

    history_only_df = daily_volume_forecast(
        spark, write_tables(tmp_path, tickets=history, precincts=precincts)
    )
    assert [row[-1] for row in collect_sorted_rows(history_only_df)] == [
        row[-1] for row in rows
    ]


def test_risk_is_discriminative_and_calibrated_without_data_leakage(
    spark, sample_dir, tmp_path
):
    tickets = read_rows(sample_dir, "tickets")

    def count_by_vehicle(start_date, end_date):
        period_tickets = tickets_between(sample_dir, start_date, end_date)
        vehicle_keys = (
            (t["plate_id"], t["registration_state"]) for t in period_tickets
        )
        return Counter(vehicle for vehicle in vehicle_keys if None not in vehicle)

    year_counts = count_by_vehicle(date(2017, 1, 1), date(2017, 12, 31))
    followup_counts = count_by_vehicle(NEW_YEAR, date(2018, 6, 30))
    rows = collect_sorted_rows(repeat_offence_risk(spark, sample_dir))
    assert [row[:4] for row in rows] == sorted(
        (*v, n, v in followup_counts) for v, n in year_counts.items()
    )

    labels = np.array([row[3] for row in rows])
    risk = np.array([row[4] for row in rows])
    assert area_under_roc(labels, risk) >= 0.7
    assert ((risk - labels) ** 2).mean() <= 0.86 * labels.var()

    history_dir = write_tables(
        tmp_path, tickets=[t for t in tickets if before(t, NEW_YEAR)]
    )
    assert [
        row[4] for row in collect_sorted_rows(repeat_offence_risk(spark, history_dir))
    ] == list(risk)


def test_risk_stays_calibrated_when_many_vehicles_have_same_history(
    spark, large_sample_dir
):
    scores = repeat_offence_risk(spark, large_sample_dir).toPandas()
    labels = scores.ticketed_again.to_numpy()
    assert area_under_roc(labels, scores.risk) >= 0.7
    assert ((scores.risk - labels) ** 2).mean() <= 0.86 * labels.var()


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, tickets=[ticket(issue_date=date(2017, 12, 1))] * 500
    )
    assert repeat_offence_risk(spark, folder).first().risk == pytest.approx(0.5)


def test_tickets_with_swapped_values_rank_as_anomalous(spark, sample_dir, tmp_path):
    tickets = read_rows(sample_dir, "tickets")
    rng = random.Random(6)
    # Simulate data entry errors by sampling each column independently from existing tickets.
    corrupted = [
        {
            **{name: rng.choice(tickets)[name] for name in tickets[0]},
            "summons_number": -1,
        }
        for _ in range(200)
    ]
    folder = write_tables(tmp_path, tickets=tickets + corrupted)
    scored = ticket_anomaly_scores(spark, folder).toPandas()
    is_corrupted = scored.summons_number == -1
    assert len(scored) == len(tickets) + len(corrupted)
    assert (scored.rnk == scored.score.rank(method="min", ascending=False)).all()
    assert scored.reason[scored.score > 0].notna().all()
    assert area_under_roc(is_corrupted, scored.score) >= 0.85
    assert is_corrupted[scored.rnk <= 500].mean() >= 10 * is_corrupted.mean()


def test_forecast_scales_with_seasonality_and_ignores_data_gaps(spark, tmp_path):
    def get_mean_forecast(season_level, baseline_level=10):
        daily_levels = dict.fromkeys(range(-420, -364), baseline_level) | dict.fromkeys(
            range(-56, 0), 10
        )
        daily_levels |= dict.fromkeys(range(-364, -336), season_level)
        days = [
            FORECAST_FROM + timedelta(offset)
            for offset, n in daily_levels.items()
            for _ in range(n * 10)
        ]
        folder = write_tables(
            tmp_path / f"{season_level}-{baseline_level}",
            tickets=[ticket(issue_date=day) for day in days],
            precincts=[{"precinct": 5}],
        )
        return np.mean(
            [
                row[-1]
                for row in collect_sorted_rows(daily_volume_forecast(spark, folder))
            ]
        )

    assert [round(get_mean_forecast(n)) for n in (3, 20, 21, 50)] == [33, 195, 205, 481]
    assert get_mean_forecast(0) == pytest.approx(100) and get_mean_forecast(
        10, baseline_level=0
    ) == pytest.approx(100)


def test_code_model_learns_from_rare_predictive_category(spark, tmp_path):
    rare_values = {"vehicle_body_type": "RARE", "violation_code": 7}
    tickets = (
        [ticket()] * 30 + [ticket(violation_code=7)] * 15 + [ticket(**rare_values)] * 9
    )
    folder = write_tables(
        tmp_path, tickets=[*tickets, ticket(issue_date=NEW_YEAR, **rare_values)]
    )
    assert [
        row[-1] for row in collect_sorted_rows(violation_code_model(spark, folder))
    ] == [7]


def test_injected_year_errors_are_detected_and_repaired_within_tolerance(
    spark, large_sample_dir, tmp_path
):
    in_range_tickets = tickets_between(
        large_sample_dir, date(2016, 7, 1), date(2018, 6, 30)
    )
    true_dates = {
        t["summons_number"]: t["issue_date"]
        for t in in_range_tickets
        if t["summons_number"]
    }
    rng = random.Random(8)
    corrupted_dates = {
        number: true_dates[number]
        + timedelta(365 * rng.choice([-40, -10, -3, 3, 10, 50]))
        for number in rng.sample(sorted(true_dates), 2000)
    }
    tickets = [
        {"summons_number": n, "issue_date": day}
        for n, day in (true_dates | corrupted_dates).items()
    ]
    repairs_df = stray_date_repair(spark, write_tables(tmp_path, tickets=tickets))
    repaired_dates = {
        row[0]: row[2]
        for row in collect_sorted_rows(repairs_df.where("reason = 'implausible'"))
    }

    error_days = [
        abs((repaired_dates[number] - true_dates[number]).days)
        for number in corrupted_dates
        if number in repaired_dates
    ]
    assert len(error_days) >= 0.99 * len(repaired_dates) and len(
        error_days
    ) >= 0.98 * len(corrupted_dates)
    assert np.median(error_days) <= 2 and np.quantile(error_days, 0.9) <= 7
