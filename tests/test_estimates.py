"""Tests for sketches, models and text mining against exact results or held-out data."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedloom.operators.inventory import stockout_model
from feedloom.operators.kmeans import fit_kmeans
from feedloom.operators.survey import score_model, segments
from feedloom.operators.survey.answer_sets import find_frequent_itemsets
from feedloom.operators.survey.segments import Segmentation
from feedloom.operators.survey.themes import extract_note_themes
from feedloom.queries import (
    feedback_sql,
    feeds,
    feeds_sql,
    insights,
    inventory,
    inventory_sql,
)
from feedloom.session import create_local_dataframe
from feedloom.sinks.tables import VersionedTable
from feedloom.sinks.weights import load_weights
from feedloom.sources.form import Form
from feedloom.sources.survey_export import load_submissions
from tests.builders import DeliveryBuilder, add_rows, make_feed_row
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    rows_of,
    run_duckdb_query,
    read_table_rows,
)
from tests.questionnaire import FORM, submissions


def test_assortment_estimates_are_within_tolerance(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    exact = {
        (r["is_total"], r["supplier"]): r
        for r in run_duckdb_query(tables, feeds_sql.EXACT_ASSORTMENT)
    }
    for row in rows_of(feeds.approx_supplier_assortment(spark, tables)):
        expected = exact.pop((row["is_total"], row["supplier"]))
        assert row["lines"] == expected["lines"]
        for column in ("products", "barcodes"):
            assert row[column] == pytest.approx(expected[column], rel=0.05, abs=2)
    assert not exact


def test_price_gap_quantile_rank_error_is_within_one_percent(spark, tables):
    gaps = defaultdict(list)
    for row in run_duckdb_query(tables, inventory_sql.SUPPLIER_RECONCILIATION):
        if row["price_gap_pct"] is not None:
            for group in ((False, row["supplier"]), (True, None)):
                gaps[group].append(row["price_gap_pct"])
    for row in rows_of(inventory.approx_price_gap_quantiles(spark, tables)):
        values = np.array(gaps.pop((row["is_total"], row["supplier"])))
        assert row["products"] == len(values)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.01
            assert (values <= row[name]).mean() >= quantile - 0.01
    assert not gaps


def area_under_curve(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return (
        np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive])).mean() + 1
    ) / 2


def test_stockout_risk_outperforms_constant_and_quantity_baselines(
    spark, data_dir, tmp_path
):
    rows = rows_of(
        inventory.stockout_risk(spark, str(data_dir / "sf0.1"), str(tmp_path))
    )
    assert all(0 <= row["risk"] <= 1 and row["qty"] > 0 for row in rows)
    labeled_rows = [row for row in rows if row["went_out"] is not None]
    risk, qty, is_stockout = (
        np.array([r[name] for r in labeled_rows])
        for name in ("risk", "qty", "went_out")
    )
    assert ((risk - is_stockout) ** 2).mean() < is_stockout.var()
    assert area_under_curve(risk, is_stockout) > area_under_curve(-qty, is_stockout)
    assert set(load_weights(spark, str(tmp_path))["went_out"]) > set(
        stockout_model.FEATURES
    )


def test_held_out_delivery_does_not_leak_into_stockout_risk(
    spark, small_tables, tmp_path
):
    lines = read_table_rows(small_tables, "feed_a_rows")
    holdout_id = max(lines, key=lambda line: line["line_id"])["delivery_id"]
    modified_lines = [
        line | {"qty": "0"} if line["delivery_id"] == holdout_id else line
        for line in lines
    ]
    DeliveryBuilder(tmp_path)
    add_rows(tmp_path, "feed_a_rows", modified_lines)
    add_rows(
        tmp_path, "feed_deliveries", read_table_rows(small_tables, "feed_deliveries")
    )
    baseline, modified = (
        collect_by_key(inventory.stockout_risk(spark, tables), "product_id")
        for tables in (small_tables, str(tmp_path))
    )
    assert False not in {row["went_out"] for row in modified.values()}
    assert [modified[p]["risk"] for p in baseline] == pytest.approx(
        [r["risk"] for r in baseline.values()]
    )


def test_stockout_risk_requires_three_deliveries(spark, tmp_path):
    builder = DeliveryBuilder(tmp_path)
    for hour in (1, 2):
        builder.deliver(
            "source_a",
            hour,
            [make_feed_row(1), make_feed_row(2), make_feed_row(3, qty=0)],
        )
    assert inventory.stockout_risk(spark, builder.path).isEmpty()
    builder.deliver("source_a", 3, [make_feed_row(1, qty=0)])
    risks = sorted(inventory.stockout_risk(spark, builder.path).collect())
    assert [(row.went_out, round(row.risk, 9)) for row in risks] == [
        (True, 0.25),
        (None, 0.25),
    ]


def test_score_model_halves_baseline_error_and_is_reproducible_after_reload(
    spark, tables, tmp_path
):
    predictions = collect_by_key(
        insights.learn_form_scores(spark, tables, str(tmp_path)), "submission_id"
    )
    splits = defaultdict(list)
    for row in run_duckdb_query(tables, feedback_sql.EXPORT_SUBMISSIONS):
        is_labeled = row["score_1"] in range(61) and row["score_2"] in range(13)
        is_held_out = (
            hashlib.sha256(row["submission_id"].encode()).hexdigest()[0] in "012"
        )
        split = "unlabeled" if not is_labeled else "test" if is_held_out else "train"
        assert predictions[row["submission_id"]]["split"] == split
        splits[split].append(row | predictions[row["submission_id"]])
    for score in ("score_1", "score_2"):
        y_true, y_pred = (
            np.array([r[n] for r in splits["test"]])
            for n in (score, f"predicted_{score}")
        )
        train_mean = np.mean([row[score] for row in splits["train"]])
        assert (
            np.linalg.norm(y_true - y_pred) <= np.linalg.norm(y_true - train_mean) / 2
        )

    examples_df = score_model.build_score_examples(
        load_submissions(spark, tables), Form.from_tables(spark, tables)
    )
    rescored_df = score_model.predict_scores(
        examples_df, load_weights(spark, str(tmp_path))
    )
    assert_same_rows(rescored_df, predictions.values())


def test_score_model_recovers_additive_form_weights(spark):
    rows = [
        {
            "blockers_cash": str(n % 2 == 1),
            "blockers_habit": str(n % 3 == 1),
            "score_2": "5",
        }
        | {"score_1": str(10 * (n % 2) + 4 * (n % 3 == 1))}
        for n in range(300)
    ]
    examples_df = score_model.build_score_examples(submissions(spark, *rows), FORM)
    weights = score_model.fit_score_model(examples_df)["score_1"]
    assert [weights["blockers:cash"], weights["blockers:habit"]] == pytest.approx(
        [10, 4], abs=0.2
    )
    assert score_model.fit_score_model(examples_df.where("split = 'test'")) == {}
    assert score_model.predict_scores(examples_df, {}).dropna().isEmpty()


def test_reported_weights_match_saved_model(spark, tables, tmp_path):
    insights.learn_form_scores(spark, tables, str(tmp_path))
    actual = {
        row[:2]: row[2] for row in insights.form_score_weights(spark, tables).collect()
    }
    saved = load_weights(spark, str(tmp_path))
    expected = {
        (score, name): weight
        for score in saved
        for name, weight in saved[score].items()
    }
    assert actual == pytest.approx(expected, abs=1e-6)
    assert saved.keys() == {"score_1", "score_2"}


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(50):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        )
    return distances.min(axis=1).sum()


def test_segments_have_low_inertia_and_are_independent_of_partitioning(
    spark, tables, tmp_path, with_settings
):
    members = collect_by_key(
        insights.respondent_segments(spark, tables, str(tmp_path)), "submission_id"
    )
    flags_sql = feedback_sql.from_export(
        "SELECT submission_id, list(is_selected::INT ORDER BY option_key) AS flags "
        "FROM marks GROUP BY submission_id"
    )
    vectors = {
        row["submission_id"]: row["flags"]
        for row in run_duckdb_query(tables, flags_sql)
    }
    points = np.array([vectors[submission_id] for submission_id in members], float)
    segment, size, distance = np.array(
        [list(row.values())[1:] for row in members.values()]
    ).T
    profiles = rows_of(
        VersionedTable(spark, str(tmp_path)).read().orderBy("question", "option_code")
    )
    sizes = Counter(segment)
    assert [sizes[segment_id] for segment_id in (1, 2, 3, 4)] == sorted(
        sizes.values(), reverse=True
    )
    for segment_id in sizes:
        in_segment = segment == segment_id
        centroid = points[in_segment].mean(axis=0)
        assert set(size[in_segment]) == {in_segment.sum()}
        assert distance[in_segment] == pytest.approx(
            ((points[in_segment] - centroid) ** 2).sum(axis=1)
        )
        assert [
            row["share"] for row in profiles if row["segment"] == segment_id
        ] == pytest.approx(centroid)
    assert distance.sum() <= 1.15 * min(lloyd_cost(points, seed) for seed in range(10))

    with_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert_same_rows(insights.segment_profiles(spark, tables), profiles)


@pytest.mark.parametrize("seed", range(10))
def test_kmeans_finds_small_dense_clusters(spark, seed):
    """The ground-truth clustering is optimal, so its cost is a lower bound for any k-means run."""
    rng = np.random.default_rng(seed)
    true_labels = rng.choice(4, 600, p=[0.6, 0.25, 0.1, 0.05])
    noise = (
        rng.random((600, 40))
        < rng.permutation([0.08, 0.03, 0.01, 0.002])[true_labels, None]
    )
    points = ((rng.random((4, 40)) < 0.3)[true_labels] ^ noise).astype(float)
    rows = (
        {"point": list(point), "weight": n}
        for point, n in Counter(map(tuple, points)).items()
    )
    weighted_df = create_local_dataframe(
        spark, rows, "point array<double>, weight long"
    ).coalesce(1 + seed % 3)
    centroids = fit_kmeans(
        weighted_df, 4, starts=40, sample_points=100 if seed % 2 else 1000
    )
    cost = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    true_centroids = np.array(
        [points[true_labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert cost <= 1.02 * ((points - true_centroids[true_labels]) ** 2).sum()


@pytest.mark.parametrize("patterns", [0, 2, 5])
def test_creates_one_segment_per_pattern_up_to_four(spark, patterns):
    labels = ["Cash", "Habit", "Few people", "Cash, Habit", ""][:patterns]
    rows = [{"blockers": label} for label in labels + labels[:1] * 20]
    members = Segmentation(submissions(spark, *rows), FORM).members().collect()
    assert len(members) == len(rows)
    assert {row.segment for row in members} == set(range(1, min(patterns, 4) + 1))


def test_fills_segments_left_empty_by_kmeans(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "fit_kmeans", lambda points_df, *_: fit_kmeans(points_df, 2, 1)
    )
    rows = [
        {"blockers": label}
        for label in ("Cash", "Habit", "Few people", "Cash, Habit", "")
    ]
    members_df = Segmentation(submissions(spark, *rows), FORM, starts=1).members()
    assert {row.segment for row in members_df.collect()} == {1, 2, 3, 4}


def test_min_support_is_inclusive_and_counts_empty_submissions(spark):
    rows = [{"blockers": "Cash, Habit"}] * 3 + [{}] * 27
    expected = [("blockers:cash,blockers:habit", 2, 3, 0.1, pytest.approx(10))]
    assert find_frequent_itemsets(submissions(spark, *rows)).collect() == expected
    assert find_frequent_itemsets(submissions(spark, *rows, {})).collect() == []


def test_extracts_and_classifies_known_themes(spark):
    # The notes, the name and the email address are synthetic.
    rows = [
        {
            "submitted_at": f"2025-{n % 10 + 1:02}-{n % 7 + 1:02} 08:00:00",
            "sector": "Tessile" if n < 10 else "Meccanica",
            "blockers_notes": (
                "Il ritardo degli incassi pesa. <b>Ora</b>" if n % 2 else "Nulla."
            ),
        }
        for n in range(200)
    ]
    for n in (0, 1, 2, 3):
        rows[n] |= {
            "areas": "Selling",
            "sales_criticality": "Sale il PREZZO  del cotone.",
        }
    for n in (19, 29, 39, 49):
        rows[n]["strategic_challenges_notes"] = "Temiamo i dazi sull'acciaio."
    for n in (50, 61, 72):
        rows[n][
            "strategic_challenges_notes"
        ] = "Il costo del gas; vedi ada.neri@ditta.example"
    rows[99]["strategic_challenges_notes"] = "La visita di Ada Neri."

    themes_df = extract_note_themes(submissions(spark, *rows))
    columns = (
        "theme",
        "kind",
        "submissions",
        "top_place",
        "is_rising",
        "is_sector_specific",
    )
    assert sorted(themes_df.select(*columns).collect()) == [
        ("costo del gas", "occasional", 3, "strategic_challenges_notes", False, False),
        (
            "dazi sull'acciaio",
            "weak_signal",
            4,
            "strategic_challenges_notes",
            True,
            False,
        ),
        ("prezzo del cotone", "weak_signal", 4, "sales", False, True),
        ("ritardo degli incassi", "recurring", 100, "blockers_notes", True, False),
    ]


def test_themes_are_whole_phrases_and_their_variants_are_merged(spark):
    notes = [
        "La cassa di fine mese complica la messa a punto delle offerte con effetti a catena.",
        "Il vecchio gestionale rallenta tutto nei mesi di punta.",
        "Il costo delle materie prime sale.",
    ]
    rows = [
        {"blockers_notes": note}
        for note in [*notes * 3, "I costi per le materie prime."]
    ]
    themes_df = extract_note_themes(submissions(spark, *rows)).select(
        "theme", "submissions"
    )
    assert dict(themes_df.collect()) == {
        "cassa di fine mese": 3,
        "messa a punto delle offerte": 3,
        "vecchio gestionale": 3,
        "costo delle materie prime": 4,
    }
