"""Tests for reading zipped XML catalogs. The corrupt archives and documents are synthetic."""

import hashlib
import io
import random
import zipfile
from collections import defaultdict

import pytest

from feedloom.queries import feeds_sql, files
from feedloom.sources.archives import CATALOG_MEMBER, read_zip_members
from feedloom.sources.catalog_xml import (
    _split_archive,
    check_xml_catalogs,
    parse_xml_catalogs,
    read_xml_catalog,
)
from feedloom.sources.files import list_files
from feedloom.sources.layouts import CATALOG_FIELDS
from tests import plain_python
from tests.builders import (
    make_catalog_xml,
    make_landed_files,
    make_catalog_record,
    make_zip,
)
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    rows_of,
    run_duckdb_query,
    read_table_rows,
)


def read_products(archives_df):
    return read_xml_catalog(parse_xml_catalogs(archives_df))


def test_landed_archive_members_match_python_reference(spark, tables):
    expected, unusable_ids = [], set()
    for file in read_table_rows(tables, "landed_files"):
        if file["source_name"] != "catalog":
            continue
        status, member = plain_python.read_zip_member(file["file_bytes"])
        expected.append(
            {
                "file_id": file["file_id"],
                "file_path": file["file_path"],
                "status": status,
                "member_size": member and len(member),
                "member_sha256": member and hashlib.sha256(member).hexdigest(),
            }
        )
        if not (member or b"").rstrip().endswith(b"</Catalog>"):
            unusable_ids.add(file["file_id"])
    assert_same_rows(files.read_zip_members(spark, tables), expected)
    assert (
        collect_by_key(files.unusable_catalog_files(spark, tables), "file_id").keys()
        == unusable_ids
    )


def test_landed_catalogs_match_python_reference(spark, tables):
    expected = plain_python.standardize_records(
        read_table_rows(tables, "landed_files"), "catalog"
    )
    assert_same_rows(files.read_xml_catalog(spark, tables), expected)


def test_unusable_archives_are_reported_and_produce_no_rows(spark, tmp_path):
    document = make_catalog_xml([make_catalog_record(1), make_catalog_record(2)])
    statuses = {
        b"": "bad_archive",
        make_zip(document)[:-10]: "bad_archive",
        make_zip(document)[20:]: "bad_archive",
        make_zip(document).replace(b"7.00", b"8.00"): "bad_archive",
        make_zip(document, method=zipfile.ZIP_BZIP2).replace(
            b"BZh", b"BZ?"
        ): "bad_archive",
        make_zip(document, "old/product_catalog.xml"): "no_member",
        make_zip(document, "Product_Catalog.xml"): "no_member",
        make_zip(document[:-3]): "malformed_xml",
        make_zip(b""): "malformed_xml",
        make_zip(
            b'<?xml version="1.0" encoding="unheard-of"?>' + document
        ): "malformed_xml",
        None: "absent",
    }
    paths = [tmp_path / f"{i:02}.zip" for i in range(len(statuses))]
    for path, content in zip(paths[:-1], statuses):
        path.write_bytes(content)
    for archives_df in (
        make_landed_files(spark, "catalog", list(statuses)),
        list_files(spark, map(str, paths)),
    ):
        chunks_df = parse_xml_catalogs(archives_df)
        results = check_xml_catalogs(chunks_df).orderBy("file_id").collect()
        assert [row.status for row in results] == list(statuses.values())
        assert not rows_of(read_xml_catalog(chunks_df))


def test_duplicate_member_name_resolves_to_last_entry(spark):
    buffer = io.BytesIO(make_zip(b"old"))
    with zipfile.ZipFile(buffer, "a") as archive, pytest.warns(
        UserWarning, match="Duplicate"
    ):
        archive.writestr("product_catalog.xml", b"new")
    members = rows_of(
        read_zip_members(make_landed_files(spark, "catalog", [buffer.getvalue()]))
    )
    assert [(row["file_path"], row["member_bytes"]) for row in members] == [
        ("f0", b"new")
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16", "ISO-8859-1", "GB18030"])
def test_parses_only_direct_children_in_any_declared_encoding(spark, encoding):
    document = f"""<?xml version="1.0" encoding="{encoding}"?>
        <Catalog>
          <Group><Product><ProductID>nested</ProductID></Product></Group>
          <Product id="x"><ProductID>007</ProductID><ProductID>second</ProductID><AIC/>
            <ean>lower case</ean><Name>tè &amp; <![CDATA[<miele>]]></Name>
            <Related><Product><Supplier>inner</Supplier></Product></Related>
          </Product>
        </Catalog>"""
    [row] = rows_of(
        read_products(
            make_landed_files(spark, "catalog", [make_zip(document.encode(encoding))])
        )
    )
    assert [row[name] for name in CATALOG_FIELDS] == [
        "007",
        "",
        None,
        "tè & <miele>",
        *[None] * 3,
    ]


def test_external_entities_are_never_loaded(spark, tmp_path):
    (tmp_path / "private").write_text("not for the catalog")
    doctype = f'<!DOCTYPE Catalog [<!ENTITY leak SYSTEM "file://{tmp_path}/private">]>'.encode()
    archive = make_zip(
        doctype + make_catalog_xml([make_catalog_record(1, description="&leak;")])
    )
    assert "not for" not in str(
        rows_of(read_products(make_landed_files(spark, "catalog", [archive])))
    )


def test_document_larger_than_read_buffer_is_read_fully_and_in_order(spark, tmp_path):
    (tmp_path / "big.zip").write_bytes(
        make_zip(make_catalog_xml([make_catalog_record(n) for n in range(1, 30_001)]))
    )
    products_df = read_products(list_files(spark, [str(tmp_path)]))
    matching_df = products_df.where(
        "product_id = record_no AND catalog_unit_price = '7.00'"
    )
    assert matching_df.count() == 30_000


@pytest.mark.parametrize("piece_bytes", [16, 200])
def test_chunking_preserves_products_and_parse_errors(spark, piece_bytes):
    rng = random.Random(piece_bytes)
    prolog = """<!-- <Catalog> --><!DOCTYPE Catalog [<!ENTITY firm "Sole ]><b/>"><!-- it's -->]>"""
    children = [
        "<Product><Name>perché &firm;</Name><AIC/></Product>",
        "<Product note='a/>' other=\">\"><Name>1/>2</Name><EAN x='1' /></Product>",
        "<Product><Name><![CDATA[</Name></Product><Product>]]></Name></Product>",
        "<Product><Product><Name>inner</Name></Product></Product>",
        "<Group><Product/><Product><Name>grouped</Name></Product></Group>",
        *("<Product/>", "<!-- </Product> <Product> -->", "<?mark <Product> ?>", "\r\n"),
    ]
    injected_errors = [
        "",
        "",
        "",
        "",
        "<Product>",
        "</Product>",
        "</Catalog><Catalog>",
        "<!--",
        "&",
        "<a></b>",
    ]
    contents = []
    for error in injected_errors * 3:
        body = rng.choices(children, k=30)
        body.insert(rng.randrange(30), error)
        contents.append(
            make_zip(f"{prolog}<Catalog a='>'>{''.join(body)}</Catalog>\n".encode())
        )

    chunks_df = parse_xml_catalogs(
        make_landed_files(spark, "catalog", contents), piece_bytes=piece_bytes
    )
    assert chunks_df.count() > 4 * len(contents)
    expected = [
        (file_id, record_no, 1, *values)
        for file_id, content in enumerate(contents)
        for record_no, values in enumerate(
            plain_python.parse_products(content), start=1
        )
    ]
    assert len({row[0] for row in expected}) == 12
    assert sorted(read_xml_catalog(chunks_df).collect()) == expected


def test_reconciles_api_and_export_by_product_id(spark, tables):
    landed_rows = plain_python.standardize_records(
        read_table_rows(tables, "landed_files"), "catalog"
    )
    latest_listing_no = max(row["listing_no"] for row in landed_rows)
    current_rows_sql = f"""SELECT *, qty AS catalog_qty, unit_price AS catalog_unit_price
        FROM ({feeds_sql.CURRENT_ROWS}) WHERE source_name = 'catalog'"""
    rows_by_product = defaultdict(lambda: ([], []))
    for row in run_duckdb_query(tables, current_rows_sql) + [
        r for r in landed_rows if r["listing_no"] == latest_listing_no
    ]:
        rows_by_product[row["product_id"]]["file_id" in row].append(row)

    expected = []
    for product_id, (api_rows, export_rows) in rows_by_product.items():
        counts = len(api_rows), len(export_rows)
        finding = {(1, 0): "api_only", (0, 1): "export_only", (1, 1): "differs"}.get(
            counts, "repeated"
        )
        mismatched_fields = None
        if finding == "differs":
            mismatched_fields = ",".join(
                n for n in CATALOG_FIELDS if api_rows[0][n] != export_rows[0][n]
            )
        if product_id and mismatched_fields != "":
            expected.append((product_id, finding, *counts, mismatched_fields))
    assert sorted(files.catalog_api_vs_export(spark, tables).collect()) == sorted(
        expected
    )


def test_oversized_non_product_element_does_not_drop_products(spark):
    product = b"<Product><Name>a<b/>c</Name><Name>d</Name></Product>"
    media = b"<i>x</i>" * 100_000
    document = b"<Catalog>%b<Media>%b</Media>%b</Catalog>" % (product, media, product)
    archives_df = make_landed_files(
        spark,
        "catalog",
        [make_zip(document), make_zip(document.replace(b"</Media>", b""))],
    )
    chunks_df = parse_xml_catalogs(archives_df, piece_bytes=1000)
    products_df = read_xml_catalog(chunks_df).select(
        "file_id", "record_no", "description"
    )
    assert sorted(products_df.collect()) == [(0, 1, "a"), (0, 2, "a")]


def test_chunking_resumes_after_each_oversized_child_node(spark):
    padding = "è" * 50_000
    oversized_children = [
        f"<Media>{'<Media><Product/></Media>' * 4000}</Media>",
        f"<Media note='{padding}'/>",
        f"<Media><![CDATA[</Media><Product>{padding}]]></Media>&listed;",
        f"<Product><Name>{padding}</Name></Product>",
        f"<!-- <Product> {padding} -->",
    ]
    prolog = (
        '<!DOCTYPE Catalog [<!ENTITY listed "<Product><Name>tè</Name></Product>">]>'
    )
    products_xml = "".join(
        f"<Product><Name>caffè {i}</Name></Product>" for i in range(300)
    )
    contents = [
        make_zip(
            f"{prolog}<Catalog>{child}{products_xml}{child}{child}{products_xml}{child}</Catalog>".encode()
        )
        for child in oversized_children
    ]
    for content in contents:
        documents = [
            chunk[3] or "" for chunk in _split_archive(CATALOG_MEMBER, 1000, content)
        ]
        counts = [document.count("caffè") for document in documents]
        assert sum(counts) == 600
        assert max(counts) < 100

    chunks_df = parse_xml_catalogs(
        make_landed_files(spark, "catalog", contents), piece_bytes=1000
    )
    assert sorted(read_xml_catalog(chunks_df).collect()) == [
        (file_id, record_no, 1, *values)
        for file_id, content in enumerate(contents)
        for record_no, values in enumerate(
            plain_python.parse_products(content), start=1
        )
    ]
