"""Tests for reading and hashing catalog responses. The malformed bodies are synthetic."""

import io
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, count, lit, repeat

from feedloom.operators.inventory.catalog_audit import check_required_fields
from feedloom.operators.inventory.changes import payload_hashes
from feedloom.queries import feeds, feeds_sql
from feedloom.sources.catalog_json import (
    select_catalog_pages,
    explode_catalog_records,
    check_payload_shape,
    read_json_catalog,
)
from tests.builders import make_table_df, make_catalog_record, responses
from tests.compare import collect_by_key, rows_of, run_duckdb_query

# Placeholder URL; no network requests are made.
URL_TEMPLATE = "https://shop.example/products?page={page}"


def make_catalog_pages(spark, bodies):
    return select_catalog_pages(
        make_table_df(spark, "catalog_responses", responses(bodies))
    )


def test_body_must_be_a_single_json_value_with_a_product_list(spark):
    expected = {
        '{"products": [1], "page": 2}': "ok",
        " []\n": "ok",
        '{"products": 1, "products": []}': "ok",
        '{"products": [], "products": 1}': "no_product_list",
        '{"Products": []}': "no_product_list",
        '{"products": {"a": 1}}': "no_product_list",
        '{"products": "[]"}': "no_product_list",
        '{"products": [], "products": null}': "no_product_list",
        '{"products": 1e99}': "no_product_list",
        "null": "no_product_list",
        **dict.fromkeys(
            [
                '{"products": [NaN]}',
                '{"products": 1, "x": y}',
                '[]],"lists":[[]',
                "[01e2]",
                "[1e]",
            ],
            "invalid_json",
        ),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "[1",
                "[1]]",
                "[] []",
                "[],[]",
                "[] x",
                "[1,]",
                "[NaN]",
                "{'a': []}",
            ],
            "invalid_json",
        ),
    }
    response_rows = responses(list(expected))
    response_rows += [
        row | {"http_status": s}
        for row, s in zip(responses(["[7]", "[8]"], 2), (None, 300))
    ]
    result_df = check_payload_shape(
        make_table_df(spark, "catalog_responses", response_rows)
    )
    actual = dict(result_df.select("response_body", "verdict").collect())
    assert actual == expected | {"[7]": "http_error", "[8]": "http_error"}


def test_only_strings_and_numbers_are_read_as_text(spark):
    cases = {
        '" x "': " x ",
        '""': "",
        '"true"': "true",
        "1200.0": "1200",
        "12345678.0": "12345678",
        "1.2345678e7": "12345678",
        "25E-9": "0.000000025",
        "0.00000001": "0.00000001",
        "1e40": "1" + "0" * 40,
        "-0.50": "-0.5",
        "-12.5e-1": "-1.25",
        "1e999": "1" + "0" * 999,
        "20e999999": "0.2e1000001",
        "7" * 45 + ".250": "7" * 45 + ".25",
        '"1e2"': "1e2",
        '{"long_number": 1e0, "text": "1"}': None,
        **dict.fromkeys(["null", "true", "[1]", '{"a": 1}']),
    }
    records = [f'{{"aic": {value}}}' for value in cases] + [
        '{"AIC": "x"}',
        "null",
        '"x"',
        '["x"]',
    ]
    rows = collect_by_key(
        read_json_catalog(make_catalog_pages(spark, [f"[{','.join(records)}]"])),
        "record_no",
    )
    assert [rows[n + 1]["aic"] for n in range(len(records))] == [
        *cases.values(),
        *[None] * 4,
    ]


def test_page_is_read_from_first_valid_attempt(spark):
    response_rows = responses(
        ["[", [make_catalog_record("third")], [make_catalog_record("second")]]
    )
    response_rows = [
        row | {"page_no": 1, "attempt": n} for row, n in zip(response_rows, (1, 3, 2))
    ]
    rows = rows_of(
        read_json_catalog(
            select_catalog_pages(
                make_table_df(spark, "catalog_responses", response_rows)
            )
        )
    )
    assert [row["product_id"] for row in rows] == ["second"]


def test_required_field_passes_if_present_in_any_record_even_when_null(spark):
    response_rows = responses(
        [[{"ean": 1}], [dict.fromkeys(make_catalog_record(1)), None]], 1
    )
    response_rows += responses([[]], 2) + responses(
        [[make_catalog_record(1) | {"AIC": 1}]], 3
    )
    response_rows[-1]["response_body"] = response_rows[-1]["response_body"].replace(
        '"aic"', '"x"'
    )
    deliveries = [{"delivery_id": n, "source_name": "catalog"} for n in (1, 2, 3, 4)]
    records_df = explode_catalog_records(
        select_catalog_pages(make_table_df(spark, "catalog_responses", response_rows))
    )
    result_df = check_required_fields(
        records_df, make_table_df(spark, "feed_deliveries", deliveries)
    )
    all_fields = ",".join(sorted(make_catalog_record(1)))
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 3, "", True),
        (2, 0, all_fields, False),
        (3, 1, "aic", False),
        (4, 0, all_fields, False),
    ]


def test_hashes_match_iff_product_lists_are_equal(spark):
    equivalence_groups = [
        [
            '[{"a":1,"b":{"x":"é","y":[2]}}]',
            '{"products": [ {"b":{"y":[2.0],"x":"\\u00e9"}, "a":1e0} ]}',
        ],
        ["[12000000]", "[1.2e7]", "[12000000.00]"],
        ["[0]", "[-0.0]", "[-0e0]"],
        ["[12345678901234567891e0]", "[12345678901234567891]"],
        *([f"[-1e{n}]", f"[-1{'0' * n}]", f"[-1{'0' * n}.0]"] for n in range(34, 41)),
        *([f"[1e-{n}]", f"[0.{'1':0>{n}}]"] for n in range(34, 41)),
        *([f"[{'1' * 39}{last_digit}]"] for last_digit in "12"),
        *(
            [f'[{{"a":{value}}}]']
            for value in ("1", '"1"', '"null"', "true", '"true"', '"[]"', "[]")
        ),
        ['["1.0,", 1e0]', '["1.0,", 1]'],
        *(
            [body]
            for body in [
                '["1,", 1]',
                "[1]",
                '["1"]',
                "[1,2]",
                "[2,1]",
                "[[1,2]]",
                '["1,2"]',
            ]
        ),
        *([body] for body in ["[]", "[null]", "[{}]", '[{"a":null}]', "[null,null]"]),
    ]
    bodies = [body for group in equivalence_groups for body in group]
    rows = collect_by_key(payload_hashes(make_catalog_pages(spark, bodies)), "page_no")
    hashes = {body: rows[n]["payload_hash"] for n, body in enumerate(bodies, start=1)}
    assert [len({hashes[body] for body in group}) for group in equivalence_groups] == [
        1
    ] * len(equivalence_groups)
    assert len(set(hashes.values())) == len(equivalence_groups)


def test_landed_page_hashes_identify_duplicate_content(spark, tables):
    products_by_page = {}
    valid_responses_sql = f"FROM ({feeds_sql.CHECKED_RESPONSES}) WHERE verdict = 'ok' ORDER BY attempt DESC"
    for response in run_duckdb_query(tables, valid_responses_sql):
        products_by_page[response["delivery_id"], response["page_no"]] = json.loads(
            response["products"], parse_float=Decimal
        )
    rows = {
        (r["delivery_id"], r["page_no"]): r
        for r in rows_of(feeds.catalog_payload_hashes(spark, tables))
    }
    assert rows.keys() == products_by_page.keys()
    for page_key, row in rows.items():
        matching_pages = {
            other
            for other in products_by_page
            if products_by_page[other] == products_by_page[page_key]
        }
        assert matching_pages == {
            other
            for other in rows
            if rows[other]["payload_hash"] == row["payload_hash"]
        }
        assert row["same_as_delivery_id"] == min(
            delivery_id
            for delivery_id, page_no in matching_pages
            if page_no == page_key[1]
        )
        assert row["record_count"] == len(products_by_page[page_key])
        assert re.fullmatch("[0-9a-f]{64}", row["payload_hash"])


def test_reads_all_records_from_body_exceeding_variant_size_limit(spark):
    record = json.dumps({"aic": "x", "picture": "p" * 10_000})
    body = concat(
        lit('{"products":['), repeat(concat("record", lit(",")), 14_000), "end"
    )
    responses_df = make_table_df(
        spark, "catalog_responses", responses([record])
    ).repartition(1)
    responses_df = responses_df.withColumns(
        {"record": col("response_body"), "end": lit("null]}")}
    )
    records_df = read_json_catalog(
        select_catalog_pages(responses_df.withColumn("response_body", body), True)
    )
    assert records_df.agg(count("*"), count("aic")).first() == (14_001, 14_000)
