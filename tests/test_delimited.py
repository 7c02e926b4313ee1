"""Tests for decoding and parsing delimited supplier files. The corrupted bytes are synthetic."""

import csv
import hashlib
import io
import os
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from feedloom.plans.transcoding import (
    TranscodedFileStore,
    feed_files_in,
    transcode_files,
)
from feedloom.queries import files
from feedloom.sources.delimited import read_delimited
from feedloom.sources.encodings import detect_feed_encodings
from feedloom.sources.feed_folder import (
    read_feed_files,
    read_pipe_feed,
    read_semicolon_feed,
)
from feedloom.sources.files import fingerprint_paths, list_files
from feedloom.sources.layouts import FeedLayout
from tests import plain_python
from tests.builders import make_landed_files
from tests.compare import assert_same_rows, collect_by_key, rows_of, read_table_rows

THREE_FIELDS = FeedLayout("|", ("a", "b", "c"))


def collect_records_by_file(records_df, file_ids) -> list[list[list]]:
    """Return each file's records in order, asserting that record numbers are consecutive."""
    by_file = {file_id: [] for file_id in file_ids}
    for row in sorted(rows_of(records_df), key=lambda row: row["record_no"]):
        by_file[row["file_id"]].append([row[name] for name in THREE_FIELDS.fields])
        assert row["record_no"] == len(by_file[row["file_id"]])
    return list(by_file.values())


def read(spark, *contents, block=2):
    records_df = read_delimited(
        make_landed_files(spark, "source_b", list(contents)), THREE_FIELDS, block
    )
    return collect_records_by_file(records_df, range(len(contents)))


def make_edge_case_files(seed: int) -> tuple[list[bytes], list[list[list[str]]]]:
    """Generate one file per encoding with quotes, delimiters and line breaks in its fields."""
    rng = random.Random(seed)
    contents, records = [], []
    for encoding in ("utf-8", "utf-8-sig", "utf-16-le", "utf-16-be", "latin-1"):
        tokens = ['"', "|", "\n", "\r\n", "\\", "é", "x", " "]
        tokens += [] if encoding == "latin-1" else ["🙂", "\u0a00", "\u220a"]
        rows = [
            ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3)]
            for _ in range(40)
        ]
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n\n"])
        csv.writer(buffer, delimiter="|", lineterminator=line_end).writerows(rows)
        contents.append(
            (("\ufeff" if "16" in encoding else "") + buffer.getvalue()).encode(
                encoding
            )
        )
        records.append(rows)
    return contents, records


@pytest.mark.parametrize(
    ("query", "source"),
    [(files.read_semicolon_feed, "source_a"), (files.read_pipe_feed, "source_b")],
)
def test_landed_feeds_match_python_reference(spark, tables, query, source):
    expected = plain_python.standardize_records(
        read_table_rows(tables, "landed_files"), source
    )
    assert_same_rows(query(spark, tables), expected)


def test_detects_encodings_of_landed_files(spark, tables):
    actual = collect_by_key(files.detect_feed_encodings(spark, tables), "file_id")
    for file in read_table_rows(tables, "landed_files"):
        if (
            file["source_name"] != "catalog"
            and (content := file["file_bytes"]) is not None
        ):
            encoding, bom_length = plain_python.detect_encoding(content)
            expected = [
                file["file_path"],
                encoding,
                bom_length > 0,
                min(len(content), 100_000),
            ]
            assert list(actual.pop(file["file_id"]).values())[1:] == expected
    assert not actual


def test_encoding_detection_uses_only_sample_and_allows_truncated_character(spark):
    expected = {
        b"": "UTF-8",
        b"abcdef\xff": "UTF-8",
        "abcdeé".encode(): "UTF-8",
        "abcd€".encode(): "UTF-8",
        "abc🙂".encode(): "UTF-8",
        b"abcde\xc3": "ISO-8859-1",
        b"abcde\xffx": "ISO-8859-1",
        b"abcd\xe0\x80x": "ISO-8859-1",
        b"a\xe9cde\xc3\xa9": "ISO-8859-1",
    }
    detected_df = detect_feed_encodings(
        make_landed_files(spark, "source_a", list(expected)), sample_bytes=6
    )
    assert {
        row["file_bytes"]: row["encoding"] for row in rows_of(detected_df)
    } == expected


def test_parses_records_fields_and_quotes(spark):
    content = (
        b'\n5" wide|"a|b"|"say ""hi"""|extra\r\n\r\nshort\n \n"two\r\n\nlines"|\\"|a\rb'
    )
    assert read(spark, content, b"", None, b"\r\n\n") == [
        [
            ['5" wide', "a|b", 'say "hi"'],
            ["short", None, None],
            [" ", None, None],
            ["two\r\n\nlines", '\\"', "a\rb"],
        ],
        [],
        [],
        [],
    ]


def test_undecodable_bytes_are_replaced(spark):
    utf8_with_bom = b"\xef\xbb\xbfa\xff|b"
    lone_surrogate = b"\xff\xfea\x00\x00\xd8|\x00b\x00"
    odd_length = b"\xfe\xff\x00a\xdc\x00\x00|\x00"
    assert read(spark, utf8_with_bom, lone_surrogate, odd_length) == [
        [["a\ufffd", "b", None]],
        [["a\ufffd", "b", None]],
        [["a\ufffd", "\ufffd", None]],
    ]


def test_large_fields_and_unclosed_quotes_do_not_affect_other_files(spark):
    large_field = 'line "one"\n' * 50_000
    quoted = '"' + large_field.replace('"', '""') + '"|b|c'
    results = read(spark, quoted.encode("utf-16"), b'a|"never closed\n' * 3, b"a|b|c")
    assert results[0] == [[large_field, "b", "c"]]
    assert results[2] == [["a", "b", "c"]]


def test_records_round_trip(spark):
    contents, records = make_edge_case_files(seed=1)
    assert read(spark, *contents, block=7) == records


@pytest.mark.parametrize("range_bytes", [4, 50, 2**20])
def test_folder_read_is_independent_of_split_size(spark, tmp_path, range_bytes):
    contents, records = make_edge_case_files(seed=range_bytes)
    contents += [b"", b'1" x|"\n"\n"\n"|2"\nend']
    records += [[], [['1" x', "\n", None], ["\n", '2"', None], ["end", None, None]]]
    for index, content in enumerate(contents):
        (tmp_path / f"_part {index}.txt").write_bytes(content)
    actual_df = read_feed_files(
        list_files(spark, [str(tmp_path)]), THREE_FIELDS, None, range_bytes
    )
    assert collect_records_by_file(actual_df, range(1, len(contents) + 1)) == records


def test_reads_both_layouts_from_path_with_optional_encoding(spark, tmp_path):
    path = tmp_path / "stock list.txt"
    path.write_bytes("7;é|x|8".encode())
    assert read_semicolon_feed(spark, str(path)).first().description == "é|x|8"
    first_row = read_pipe_feed(spark, f"file://{path}", encoding="ISO-8859-1").first()
    assert (first_row.aic, first_row.product_id) == ("7;Ã©", "8")
    path.write_bytes("7;“5 €”".encode("cp1252"))
    assert (
        read_semicolon_feed(spark, str(path), "windows-1252").first().description
        == "“5 €”"
    )


def test_nested_and_overlapping_folders_are_listed_once_in_name_order(
    spark, tmp_path, monkeypatch
):
    names = [
        "Z",
        "_first",
        "é",
        *(f"day {day}/in/{n}.csv" for day in range(12) for n in range(3)),
    ]
    for name in [*names, "day 1/_SUCCESS", "day 2/in/.0.csv.crc"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "empty").mkdir()
    monkeypatch.chdir(tmp_path)
    listing_df = list_files(spark, [f"{tmp_path}/", "day 3"])
    (tmp_path / "late").touch()
    actual = (
        listing_df.orderBy("file_id")
        .select("file_id", "file_path", "size_bytes")
        .collect()
    )
    assert actual == [
        (file_id, f"{tmp_path}/{name}", len(name.encode()))
        for file_id, name in enumerate(sorted(names), start=1)
    ]
    assert list_files(spark, ["empty"]).isEmpty()


def test_fingerprints_include_missing_and_empty_files(spark, tmp_path):
    contents = {"_hidden file": b"abc", "empty": b""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, 1_700_000_000.9))
    paths = [str(tmp_path / name) for name in (*contents, "missing")]
    actual = collect_by_key(fingerprint_paths(spark, paths), "file_path")
    assert [list(actual[path].values())[3:] for path in paths] == [
        *(
            [True, len(c), 1_700_000_000, hashlib.sha256(c).hexdigest()]
            for c in contents.values()
        ),
        [False, None, None, None],
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_large_landed_file_is_decoded_in_parallel(
    spark, with_settings, capsys, encoding
):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    content = "".join(
        f'{record_no}|"é\n{record_no}"\n' for record_no in range(1, 40_001)
    ).encode(encoding)
    records_df = read_delimited(
        make_landed_files(spark, "source_b", [content]), THREE_FIELDS, 10_001
    )
    assert records_df.where("a = record_no AND b = 'é\\n' || a").count() == 40_000
    assert records_df.select(spark_partition_id()).distinct().count() == 8
    records_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "makeValid" not in pre_shuffle_plan and "FDFF" not in pre_shuffle_plan


def test_transcodes_landed_files_to_utf8(spark, tables):
    actual = collect_by_key(files.transcode_feed_files(spark, tables), "file_id")
    for file in read_table_rows(tables, "landed_files"):
        if (
            file["source_name"] != "catalog"
            and (content := file["file_bytes"]) is not None
        ):
            encoding, bom_length = plain_python.detect_encoding(content)
            encoding = encoding.replace("ISO-8859-1", "windows-1252")
            utf8_bytes = content[bom_length:].decode(encoding, "replace").encode()
            lossy = (
                utf8_bytes != content[bom_length:].decode(encoding, "ignore").encode()
            )
            expected = [
                encoding,
                lossy,
                len(utf8_bytes),
                hashlib.sha256(utf8_bytes).hexdigest(),
            ]
            assert list(actual.pop(file["file_id"]).values())[3:] == expected
    assert not actual


def test_folder_transcoding_distinguishes_data_loss_from_literal_replacement_char(
    spark, tmp_path
):
    cases = {
        "source_a/legacy": (b"\x80 \x93x\x94\r\n", "€ “x”\r\n", False),
        "source_a/hole": (b"\x81", "\ufffd", True),
        "source_a/marked": ("\ufeff\ufffd".encode("utf-16-be"), "\ufffd", False),
        "source_a/cut": (b"\xff\xfea\x00b", "a\ufffd", True),
        "source_a/empty": (b"", "", False),
        "source_b/named": ("é".encode(), "Ã©", False),
    }
    for name, (content, *_) in cases.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    source_df = feed_files_in(spark, str(tmp_path))
    store = TranscodedFileStore(spark, f"{tmp_path}/out")
    store.store(transcode_files(source_df, by_source={"source_b": "iso-8859-1"}))
    for name, (_, text, lossy) in cases.items():
        [transcoded] = store.find(1, str(tmp_path / name)).collect()
        assert (transcoded.utf8_bytes.decode(), transcoded.lossy) == (text, lossy)
