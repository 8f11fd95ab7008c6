"""Test sketch estimates against exact results, and model predictions against held-out labels."""

import math
from datetime import timedelta
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    booking,
    day,
    connect_duckdb,
    make_event,
    create_raw_df,
    report,
    settings,
    values,
)
from tideledger.learning.churn import (
    predict_churn,
    predict_subscription_churn,
    revenue_at_risk,
)
from tideledger.learning.evaluation import compare_resolutions
from tideledger.learning.match_features import build_booking_profiles
from tideledger.learning.owner_matching import (
    assign_blocks,
    find_matched_pairs,
    resolve_owners_learned,
    score_owner_matches,
)
from tideledger.learning.service_types import classify_service_types, predict_categories
from tideledger.learning.turnaround import predict_turnaround
from tideledger.quality.contacts import (
    approx_frequent_contacts,
    estimate_frequent_contacts,
)
from tideledger.reports.revenue import revenue_by_plan
from tideledger.reports.sketches import (
    PERCENTILES,
    approx_response_percentiles,
    approx_vendor_job_counts,
)
from tideledger.sources.literals import create_literal_df
from tideledger.sources.raw import SCHEMAS
from tideledger.sources.scratch import materialize
from tideledger.staging.bookings import clean_bookings
from tideledger.staging.subscriptions import read_subscription_events


def area_under_curve(df, label_col, score_col):
    pdf = df.select(label_col, score_col).dropna().toPandas()
    positives = pdf[label_col].sum()
    rank_sum = pdf[score_col].rank()[pdf[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


def test_approx_job_counts_are_within_tolerance(spark, medium_dir):
    exact = connect_duckdb(medium_dir).sql("""
        SELECT ['VENDOR_MONTH', 'VENDOR', NULL, 'ALL'][grouping(vendor_name, month) + 1], vendor_name, month,
            count(DISTINCT work_order_id)
        FROM (SELECT *, date_trunc('month', synced_at)::DATE AS month FROM raw_work_orders)
        WHERE work_order_id IS NOT NULL GROUP BY ROLLUP (vendor_name, month)
    """)
    exact_counts = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3] for row in approx_vendor_job_counts(spark, medium_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(1, 0.05 * count)
        for group, count in exact_counts.items()
    )


def test_approx_percentiles_are_within_one_percent_rank_error(spark, medium_dir):
    exact = connect_duckdb(medium_dir, "work_order_turnaround").sql("""
        SELECT if(grouping(vendor_name) = 1, 'COMPANY', 'VENDOR'), vendor_name, list_sort(list(turnaround_hours))
        FROM work_order_turnaround WHERE turnaround_hours IS NOT NULL GROUP BY ROLLUP (vendor_name)
    """)
    hours_by_group = {row[:2]: row[2] for row in exact.fetchall()}
    estimates = {
        row[:2]: row for row in approx_response_percentiles(spark, medium_dir).collect()
    }
    assert estimates.keys() == hours_by_group.keys()
    for group, hours in hours_by_group.items():
        assert estimates[group].jobs == len(hours)
        for name, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(hours)) + 1, len(hours))
            assert hours[min_rank - 1] <= estimates[group][name] <= hours[max_rank - 1]


def test_frequent_contacts_include_heavy_hitters_and_exclude_rare_contacts(
    spark, medium_dir
):
    exact = connect_duckdb(medium_dir, "stage_bookings").sql("""
        SELECT coalesce(customer_email, nullif(customer_phone, '')) AS contact, count(*)
        FROM stage_bookings WHERE contact IS NOT NULL GROUP BY contact
    """)
    exact_counts = dict(exact.fetchall())
    total = sum(exact_counts.values())
    estimates = dict(
        values(approx_frequent_contacts(spark, medium_dir), "contact", "approx_rows")
    )
    assert {
        contact for contact, count in exact_counts.items() if count >= 0.004 * total
    } <= estimates.keys()
    for contact, approx_count in estimates.items():
        assert exact_counts[contact] >= 0.002 * total
        assert abs(approx_count - exact_counts[contact]) <= 0.001 * total


def test_frequent_contacts_are_found_when_sketch_capacity_is_exceeded(spark):
    phone = (
        F.when(F.col("id") % 250 == 0, -1)
        .when(F.col("id") % 1_000 == 1, -2)
        .otherwise(F.col("id"))
    )
    bookings = spark.range(500_000).select(
        phone.cast("string").alias("customer_phone"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in ("customer_email", "customer_full_name")
        ),
    )
    with settings(spark, LARGE_DATA_CONF):
        [(contact, _, approx_count)] = estimate_frequent_contacts(bookings).collect()
    assert (contact, approx_count) == ("-1", pytest.approx(2_000, abs=500))


def test_service_classifier_is_accurate_and_calibrated_on_held_out_reviews(
    spark, medium_dir
):
    connection = connect_duckdb(medium_dir)
    connection.register("proposed", classify_service_types(spark, medium_dir).toArrow())
    [(accuracy, confidence)] = connection.sql("""
        SELECT avg((predicted_category = reviewed_category)::INT), avg(confidence)
        FROM service_type_reviews JOIN proposed USING (raw_service_type) WHERE review_id % 5 = 0
    """).fetchall()
    assert accuracy > 0.8
    assert confidence == pytest.approx(accuracy, abs=0.1)


@pytest.mark.parametrize(
    ("known", "expected"), [(0, None), (1, "Rigging"), (2, "Plumbing")]
)
def test_service_classifier_handles_minimal_training_data(spark, known, expected):
    reviews = [("tune mast", "Rigging"), ("fix pump", "Plumbing")][:known]
    reviews = create_literal_df(
        spark, reviews, "raw_service_type string, reviewed_category string"
    )
    texts = create_literal_df(
        spark,
        [("pumpp",), (" PUMPP ",), ("x " * 5_000 + "fix pump",)],
        "raw_service_type string",
    )
    assert set(values(predict_categories(reviews, texts), "predicted_category")) == {
        (expected,)
    }


def test_match_scores_have_high_auc_on_held_out_pairs(spark, medium_dir):
    held_out = score_owner_matches(spark, medium_dir).where("held_out")
    assert area_under_curve(held_out, "same_owner", "match_probability") > 0.95


def test_match_scores_are_independent_of_pair_order_and_held_out_labels(
    spark, small_dir, data_dir_with
):
    connection = connect_duckdb(small_dir)
    altered_reviews = connection.sql("""
        SELECT review_id, booking_id_b AS booking_id_a, booking_id_a AS booking_id_b,
            same_owner <> (review_id % 5 = 0) AS same_owner
        FROM owner_pair_reviews
    """).to_arrow_table()
    bookings = connection.sql("FROM raw_bookings").to_arrow_table()
    altered_dir = data_dir_with(
        owner_pair_reviews=altered_reviews.to_pylist(),
        raw_bookings=bookings.to_pylist(),
    )
    scores = [
        score_owner_matches(spark, data_dir) for data_dir in (small_dir, altered_dir)
    ]
    assert values(scores[0], "review_id", "match_probability") == values(
        scores[1], "review_id", "match_probability"
    )


def test_learned_owner_resolution_matches_held_out_labels(spark, medium_dir, warehouse):
    connection = connect_duckdb(medium_dir, "dedupe_bookings")
    resolved = resolve_owners_learned(spark, medium_dir, warehouse.folder).toArrow()
    connection.register("resolved", resolved)
    [(precision, recall)] = connection.sql("""
        SELECT avg(same_owner::INT) FILTER (a.owner_id = b.owner_id),
            avg((a.owner_id = b.owner_id)::INT) FILTER (same_owner)
        FROM owner_pair_reviews
        JOIN resolved AS a ON a.booking_id = booking_id_a::VARCHAR
        JOIN resolved AS b ON b.booking_id = booking_id_b::VARCHAR
        WHERE review_id % 5 = 0
    """).fetchall()
    assert precision > 0.95 and recall > 0.9
    all_booking_ids = connection.sql(
        "SELECT booking_id FROM dedupe_bookings"
    ).to_arrow_table()
    assert to_multiset(resolved.select(["booking_id"])) == to_multiset(all_booking_ids)
    owners = warehouse["learned_owners"].read()
    assert {(row.owner_id,): row.bookings for row in owners.collect()} == to_multiset(
        resolved.select(["owner_id"])
    )


def test_links_bookings_that_match_each_other_but_not_the_block_anchor(spark):
    # Synthetic contacts for people who are all named Ann Lee. Only the last two bookings share an owner.
    contacts = [f"ann.lee.x{i}@mail.example" for i in range(40)] + ["555-0100"]
    rows = [
        booking(
            n,
            n + 10,
            raw_contact=contact,
            hull_id=f"HULL{n:04}",
            boat_name=f"Boat {n}" if n < 39 else None,
        )
        for n, contact in enumerate(contacts)
    ]
    members = assign_blocks(
        build_booking_profiles(
            clean_bookings(create_raw_df(spark, "raw_bookings", rows))
        )
    )
    compared_pairs = []

    def filter_matches(pairs):
        compared_pairs.extend(values(pairs, "*"))
        return pairs.where("least(booking_a, booking_b) = '49'")

    assert values(
        find_matched_pairs(materialize(members, "blocks"), filter_matches), "*"
    ) == [("50", "49")]
    assert len(compared_pairs) < 2 * len(rows)


def test_anchor_mismatches_in_small_blocks_are_compared_with_all_other_members(spark):
    # Neither b nor c matches their anchor, e matches the anchor of its other block, and j matches only a matched member.
    blocks = ["abc", "de", "0ef", "hij"]
    matches = ["cb", "ed", "fe", "ih", "ji"]
    rows = [
        (booking_id, block)
        for block, booking_ids in enumerate(blocks)
        for booking_id in booking_ids
    ]
    members = create_literal_df(
        spark, rows, "booking_id string, block long"
    ).withColumns(
        {
            "gaps": F.lit(0),
            "agreed": F.lit(3),
            "parts": F.array_repeat(F.xxhash64("booking_id"), 6),
        }
    )

    def filter_matches(pairs):
        return pairs.where(F.concat("booking_a", "booking_b").isin(matches))

    matched_pairs = values(
        find_matched_pairs(materialize(members, "blocks"), filter_matches), "*"
    )
    assert sorted(map("".join, matched_pairs)) == matches


def test_resolution_metrics_use_only_labeled_pairs_of_known_bookings(spark):
    def create_owners_df(*names):
        return create_literal_df(
            spark,
            [(str(n), name) for n, name in enumerate(names)],
            "booking_id string, owner string",
        )

    labeled_pairs = [
        (0, 1, True),
        (1, 0, True),
        (1, 2, False),
        (2, 3, True),
        (0, 3, None),
        (0, 9, True),
    ]
    reviews = create_literal_df(
        spark,
        [(n, *pair) for n, pair in enumerate(labeled_pairs)],
        SCHEMAS["owner_pair_reviews"],
    )
    metrics = compare_resolutions(
        {
            "eager": create_owners_df("a", "a", "a", "b"),
            "shy": create_owners_df("a", "b", None, None),
        },
        reviews,
    )
    assert {row[0]: row[1:] for row in metrics.collect()} == {
        "OWNERS": (2, 2),
        "LARGEST_OWNER": (3, 1),
        "TRUE_MATCHES": (2, 0),
        "FALSE_MATCHES": (1, 0),
        "MISSED_MATCHES": (1, 3),
        "PRECISION": (2 / 3, None),
        "RECALL": (2 / 3, 0),
        "F1": (2 / 3, 0),
    }


def test_service_classifier_supports_many_categories(spark):
    rows = [(md5(bytes(i)).hexdigest(), f"category {i}") for i in range(300)]
    reviews = create_literal_df(
        spark, rows, "raw_service_type string, reviewed_category string"
    )
    predictions = predict_categories(reviews, reviews.select("raw_service_type"))
    assert values(predictions, "raw_service_type", "predicted_category") == sorted(rows)


def test_predicted_turnaround_can_reach_training_maximum(spark, data_dir_with):
    long_order = report(1, "refit", created_at="2023-07-01", completed_at="2025-07-01")
    open_order = report(
        2, "new", created_at="2025-12-01", status="in progress", synced_at=day(160)
    )
    predictions = predict_turnaround(
        spark, data_dir_with(raw_work_orders=[long_order, open_order])
    )
    assert values(predictions, "predicted_hours") == [(731 * 24,)]


def test_turnaround_model_beats_median_baseline(spark, medium_dir):
    log_hours = (
        predict_turnaround(spark, medium_dir)
        .dropna()
        .select(F.log1p("actual_hours"), F.log1p("predicted_hours"))
    )
    pdf = log_hours.toDF("actual", "predicted").toPandas()
    assert (pdf.actual - pdf.predicted).abs().mean() < 0.65 * (
        pdf.actual - pdf.actual.median()
    ).abs().mean()


@pytest.mark.parametrize(("finished", "expected"), [(0, None), (1, 2.0)])
def test_turnaround_model_handles_minimal_training_data(
    spark, data_dir_with, finished, expected
):
    open_order = report(
        2,
        "new",
        vendor_name=None,
        created_at="2025-12-01",
        status="in progress",
        synced_at=day(160),
    )
    data_dir = data_dir_with(
        raw_work_orders=[open_order, *[report(1, "old")][:finished]]
    )
    assert values(predict_turnaround(spark, data_dir), "*") == [("new", None, expected)]


def test_churn_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions = predict_subscription_churn(spark, medium_dir)
    assert area_under_curve(predictions, "churned", "churn_probability") > 0.65
    expected, actual = predictions.agg(
        F.sum("churn_probability"), F.count_if("churned")
    ).first()
    assert expected == pytest.approx(actual, abs=3 * math.sqrt(actual))


def test_churn_model_ignores_events_after_cutoff(spark, small_dir):
    events = read_subscription_events(spark, small_dir)
    past_events = events.where(F.col("event_timestamp") < F.lit(day(1)))
    with_future, without_future = (
        predict_churn(df, day(1), timedelta(days=60)) for df in (events, past_events)
    )
    assert to_multiset(with_future) == to_multiset(without_future)


def test_churn_probability_defaults_to_half_without_history(spark):
    events = create_raw_df(spark, "raw_subscription_events", [make_event(1, "s")])
    assert values(
        predict_churn(events, day(2), timedelta(days=60)), "churn_probability"
    ) == [(0.5,)]


def test_revenue_at_risk_reflects_historical_churn_by_plan(spark, medium_dir):
    plans = (
        revenue_at_risk(spark, medium_dir).where("active_subscriptions > 100").collect()
    )
    predicted_churn = {
        plan.plan: plan.expected_cancellations / plan.active_subscriptions
        for plan in plans
    }
    history = (
        revenue_by_plan(spark, medium_dir)
        .where(F.col("plan").isin(*predicted_churn))
        .collect()
    )
    historical_churn = {
        plan.plan: plan.inactive_subscriptions / plan.active_subscriptions
        for plan in history
    }
    assert max(predicted_churn, key=predicted_churn.get) == max(
        historical_churn, key=historical_churn.get
    )
    assert all(0 < plan.expected_lost_mrr < plan.active_mrr for plan in plans)
