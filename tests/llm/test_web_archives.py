"""Test WACZ package round trips and standard library compatibility. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from rostrum.llm import web_archives
from rostrum.llm.jobs import archive_pages
from rostrum.llm.warc_records import build_page_record, parse_record, payload_digest
from rostrum.llm.web_archives import locate_records, read_records, write_packages
from rostrum.llm.zip_directory import list_members, read_lines
from rostrum.operators.reshaping import create_small_dataframe
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    write_input_tables,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import settings

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2020-01-01T00:00:00Z"


@pytest.mark.parametrize("changes", [{}, NO_BROADCAST_CONF])
def test_job_deduplicates_payloads(spark, tmp_path, changes):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(1, 900_000),
        "one",
    ]
    urls = [
        None,
        "",
        "http://a.example/é x\r\nWARC-Type: revisit",
        *["http://a.example/"] * 11,
    ]
    pages_df = create_small_dataframe(spark, zip(range(14), urls, htmls), PAGE_SCHEMA)
    payloads = [(html or "").encode() for html in htmls]
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )
        for page_id, (payload, original_id) in enumerate(
            zip(payloads, map(payloads.index, payloads))
        )
    ]
    with settings(spark, changes):
        assert (
            collect_sorted_rows(
                archive_pages(spark, write_input_tables(tmp_path, pages=pages_df))
            )
            == expected
        )


def test_packages_roll_over_and_are_valid_for_other_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(web_archives, "PACKAGE_RECORDS", 4)
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id))
        for page_id in range(10)
    ]
    pages_df = create_small_dataframe(spark, rows, PAGE_SCHEMA).coalesce(1)
    pages_df = with_conflicting_columns(pages_df, "payload content first")
    packages_df = write_packages(pages_df, str(tmp_path / "with space"))
    assert collect_sorted_rows(packages_df, "records") == [(2,), (4,), (4,)]
    warc_bytes = b""
    for path in tmp_path.glob("*/*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                checksum = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{checksum}"
            _, *page_entries = package.read("pages/pages.jsonl").splitlines()
            assert len(page_entries) == len(
                package.read("indexes/index.cdxj").splitlines()
            )
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert all(html.encode() in warc_bytes for *_, html in rows)
    locations_df = locate_records(packages_df.union(packages_df)).filter(
        "url RLIKE '[0269]$'"
    )
    expected = [
        (url, html.encode()) for page_id, url, html in rows if page_id in (0, 2, 6, 9)
    ]
    assert collect_sorted_rows(read_records(locations_df), "url", "payload") == expected


def test_handles_small_payloads_ties_null_ids_and_empty_tables(spark, tmp_path):
    rows = [(1, "ab"), (2, "ab"), (3, "abc"), (3, "abc"), (None, "abc"), (4, "abc")]
    pages_df = create_small_dataframe(
        spark, [(page_id, None, html) for page_id, html in rows], PAGE_SCHEMA
    )
    packages_df = write_packages(pages_df, str(tmp_path / "some"), min_revisit_bytes=3)
    records = read_records(locate_records(packages_df)).collect()
    (revisit,) = [record for record in records if record.record_type == "revisit"]
    original = next(record for record in records if record.url == "urn:page:3")
    assert len(records) == 6 and revisit.url == "urn:page:4"
    assert revisit.headers["warc-refers-to"] == original.headers["warc-record-id"]
    empty_packages_df = write_packages(pages_df.limit(0), str(tmp_path / "none"))
    assert read_records(locate_records(empty_packages_df)).count() == 0


@pytest.mark.parametrize("zip64", [False, True])
def test_parses_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    lines = [f"line {i}".encode() for i in range(1000)]
    chunks = b"\n".join(lines[:500]) + b"\n", b"\n".join(lines[500:])
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("plain é", b"".join(chunks))
        package.writestr("deflated", b"".join(chunks), zipfile.ZIP_DEFLATED)
        package.writestr("two parts.gz", b"".join(map(gzip.compress, chunks)))
        package.comment = b"PK\x05\x06 is not the end of this file yet"
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    reader = pa.BufferReader(buffer.getvalue())
    members = list(list_members(reader))
    assert [member.name for member in members] == [
        "plain é",
        "deflated",
        "two parts.gz",
    ]
    assert all(list(read_lines(reader, member)) == lines for member in members)
    with pytest.raises(ValueError, match="not a complete ZIP"):
        list(list_members(pa.BufferReader(buffer.getvalue()[:-50])))


def test_corruption_raises_error_naming_the_package(spark, tmp_path):
    # The record and its index are deliberately corrupted.
    digest = payload_digest(b"whole")
    record = gzip.decompress(
        build_page_record(1, "http://a.example/", b"whole", digest, DATE, None)
    )
    with pytest.raises(ValueError, match="stated digest"):
        parse_record(record.replace(b"whole", b"wrong"))
    with pytest.raises(ValueError, match="not a complete"):
        parse_record(record[:-8])
    index_entry = {
        "url": "http://a.example/",
        "filename": "a.warc",
        "offset": "0",
        "length": "9999",
    }
    with zipfile.ZipFile(tmp_path / "short.wacz", "w") as package:
        package.writestr("archive/a.warc", record)
        package.writestr(
            "indexes/index.cdx", f"example,a)/ 20200101000000 {json.dumps(index_entry)}"
        )
    packages_df = create_small_dataframe(
        spark, [(str(tmp_path / "short.wacz"),), (None,)], "package string"
    )
    with pytest.raises(Exception, match="cannot read .*short.wacz"):
        locate_records(packages_df).collect()
