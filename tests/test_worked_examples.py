"""Tests for reports on small synthetic datasets, with hand-calculated boundary cases."""

from dataclasses import asdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.operators.inventory.reports import assign_abc_classes
from feedloom.queries import feeds, insights
from tests.builders import DeliveryBuilder, add_rows, make_catalog_record, make_feed_row
from tests.compare import rows_of
from tests.questionnaire import FORM, SETTINGS, make_webhook, make_reply

P1, P2, P3, P4, P5, P6, P7 = (f"{number:09}" for number in range(1, 8))
A, B = "source_a", "source_b"
RESPONDENT_EMAIL = "owner@firm.example"


def write_one_day(folder: Path) -> None:
    """Write deliveries with product inventory values of 80, 15, 0, 2.20, 0.60 and 2.20 (total 100)."""
    builder = DeliveryBuilder(folder)
    feed_a = [
        make_feed_row(1, 10, 8, ean="11", vat_rate=22),
        make_feed_row(2, 5, 3),
        make_feed_row(3, 20, 0),
    ]
    feed_a += [
        make_feed_row(4, 1, 2),
        make_feed_row(5, 3, 4),
        make_feed_row(6, 2, 1),
        make_feed_row(None, 1, 1),
        make_feed_row(None, 1, 1),
    ]
    builder.deliver(A, 0, feed_a)
    feed_b = [
        make_feed_row(1, 10, 8, ean="011", vat_rate=10, aic=" ab "),
        *(make_feed_row(2, 4, 9), make_feed_row(3, 21, 5), make_feed_row(4, 1.1, 2)),
        *(
            make_feed_row(6, None, 1),
            make_feed_row(6, None, 2),
            make_feed_row("6.0", None, 2),
        ),
    ]
    builder.deliver(B, 0, [row | {"supplier": "X"} for row in feed_b])
    catalog_records = [
        make_catalog_record(1, 10, 8, aic="AB"),
        make_catalog_record(2, None, 7),
        make_catalog_record(3, 21, 0),
    ]
    builder.deliver(
        "catalog",
        0,
        [
            [
                *catalog_records,
                make_catalog_record(5, 0.6, 1),
                make_catalog_record(7, 1.1, 2, supplier="X"),
            ]
        ],
    )


def write_five_deliveries(folder: Path) -> None:
    """Write five hourly feed A deliveries. Refresh cycles pick up only the first two."""
    builder = DeliveryBuilder(folder)
    builder.deliver(A, 0, [make_feed_row(1, 10, 9), make_feed_row(2, 5, 3)])
    builder.deliver(A, 1, [make_feed_row(1, 12, 0), make_feed_row(3, 5, 9)])
    builder.deliver(A, 2, [make_feed_row(1, 14, 0), make_feed_row(3, "5,00", 9.5)])
    builder.deliver(
        A,
        3,
        [
            make_feed_row(1, 0, "1,5", vat_rate="b"),
            make_feed_row(3, "x", 9, vat_rate="a", list_price="N/A"),
        ],
    )
    builder.deliver(A, 4, [make_feed_row(1, 65, 0), make_feed_row(3, "y", 9)])
    builder.deliver(
        B, 0, [make_feed_row(1, 10, 9), make_feed_row(2, 5, 3), make_feed_row(3, 5, 9)]
    )
    builder.deliver("catalog", 0, [[make_catalog_record(1), make_catalog_record(2)]])
    builder.deliver("catalog", 9, [[{"aic": 1}, {"aic": None, "Aic": [1]}, 7]])
    builder.schedule(range(2))


def write_four_submissions(folder: Path) -> None:
    """Write four submissions from one respondent, with a duplicate row for the first."""
    defaults = {
        "respondent_id": "r",
        "submitted_at": "2025-01-01 00:00:00",
        "company_name": "Uno",
        "respondent_email": RESPONDENT_EMAIL,
        "sector": "T",
        "challenges": "Spend less",
        "score_2": "12",
    }
    answers = {
        "a": {
            "blockers": "Cash",
            "blockers_for_cost": "Cash, Few people with training, Cash",
            "blockers_for_speed": "Habit",
            "areas": "Shop & yard, Selling",
            "shop_criticality": " Slow ",
            "shop_owner_email": "Zoe@firm.example",
            "sales_owner_name": "Al",
            "sales_owner_email": "al@firm.example",
            "score_1": "20",
        },
        "b": {
            "blockers": "Habit, Few people",
            "blockers_for_cost": "Cash",
            "sales_criticality": "Not selected",
            "score_1": "61",
            "score_2": "0",
        },
        "c": {
            "submitted_at": "2025-01-01T00:01:00Z",
            "sector": " T ",
            "challenges": "Other",
            "areas": "Shop & yard, Selling",
            "shop_owner_email": "bo@firm.example",
            "sales_owner_name": "Bo",
            "sales_owner_email": "BO@firm.example",
            "score_1": "60",
        },
        "d": {
            **dict.fromkeys(["company_name", "sector"]),
            "submitted_at": "soon",
            "respondent_email": "nobody",
            "score_1": "x",
            "score_2": "0",
        },
    }
    rows = [
        {"submission_id": submission_id, **defaults, **answers[submission_id]}
        for submission_id in "abcda"
    ]
    schema = pa.schema({name: pa.string() for row in rows for name in row})
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "survey_export.parquet")
    options = [
        {"question": question, "option_no": number, "points": option.points}
        | {f"option_{name}": getattr(option, name) for name in ("key", "code", "label")}
        for question, question_options in FORM.by_question.items()
        for number, option in enumerate(question_options)
    ]
    add_rows(folder, "survey_options", options)
    add_rows(folder, "feedback_bands", [asdict(band) for band in SETTINGS.bands])
    submission_emails = zip(
        "aabbcA",
        [
            RESPONDENT_EMAIL,
            None,
            None,
            RESPONDENT_EMAIL,
            RESPONDENT_EMAIL,
            RESPONDENT_EMAIL,
        ],
    )
    payloads = (
        {"submission_id": submission_id, "respondent_email": address}
        for submission_id, address in submission_emails
    )
    add_rows(
        folder,
        "survey_webhooks",
        [make_webhook(n, 0, body) for n, body in enumerate(payloads)],
    )
    replies = [("a", "Uno"), ("a", " "), ("c", None), ("z", "Due")]
    add_rows(
        folder,
        "model_replies",
        [make_reply(n, *reply) for n, reply in enumerate(replies)],
    )


def write_empty_inventory(folder: Path) -> None:
    DeliveryBuilder(folder).schedule(range(0))


# Filters that restrict long reports to the rows covered by the hand-calculated examples above.
QUERY_FILTERS = {
    feeds.malformed_number_report: "delivery_id = 4",
    feeds.catalog_attribute_drift: "delivery_id = 8",
    insights.option_shares_by_sector: "question = 'challenges'",
    insights.score_band_cube: "rolled_up IN (3, 5, 7)",
}


@pytest.mark.parametrize("top", [1e25, 1e307, float("inf")])
def test_top_ranked_product_is_class_a_for_extreme_values(spark, top):
    rows = [
        (str(rank), value, "no_action") for rank, value in enumerate([top, 5.0, 1.0])
    ]
    columns = ["product_id", "sellable_inventory_value", "review_priority"]
    inventory_df = spark.createDataFrame(rows, columns)
    classified_df = (
        assign_abc_classes(inventory_df)
        .orderBy("value_rank")
        .select("value_class", "cumulative_share")
    )
    assert classified_df.collect() == [("A", 1.0), ("C", 1.0), ("C", 1.0)]
