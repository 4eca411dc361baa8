"""Tests for ZIP directory parsing against ``zipfile``, and for web archive round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.sql_support import run_corpus_sql
from tests.support import assert_tables_equal, records, to_sorted_tuples, utc
from tickstrata.llm import queries, sql, zip_directory
from tickstrata.llm.archive_reader import (
    list_members,
    locate_records,
    read_archives,
    read_records,
    resolve_revisits,
)
from tickstrata.llm.archive_writer import write_archives
from tickstrata.llm.warc_records import format_record, parse_record, scan_entries

SCHEMA = "page_id long, url string, html string"
EDGE_CASE_URLS = [
    None,
    "",
    "http://example.org/a b\r\nWARC-Type: revisit",
    'https://例え.example/é?q={"a": 1}#top',
    "!x",
]


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (content, method) in members.items():
            archive.writestr(name, content, method)
    return buffer.getvalue()


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    bodies = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(1, 300_000),
        "tiny",
        "tiny",
    ]
    bodies += ["<p>the same error page</p>"] * 30 + [
        generate_text(seed, 80) for seed in range(20)
    ]
    rows = [
        (page_id, EDGE_CASE_URLS[page_id % 5], html)
        for page_id, html in enumerate(bodies)
    ]
    return [
        *rows,
        rows[20],
        rows[-1],
        (None, None, "tiny"),
        (None, None, "no id"),
        (3, None, "another third"),
    ]


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_via_central_directory(zip64):
    members = {
        "empty": (b"", zipfile.ZIP_STORED),
        "folder/stored é": (
            b"PK\x05\x06" + random.Random(1).randbytes(5000),
            zipfile.ZIP_STORED,
        ),
        "deflated": (b"again and again " * 300_000, zipfile.ZIP_DEFLATED),
    }
    with mock.patch.object(
        zipfile, "ZIP64_LIMIT", 10 if zip64 else zipfile.ZIP64_LIMIT
    ):
        content = build_zip(
            members, comment=b"PK\x05\x06 looks like an end record but is a comment"
        )
    assert (b"PK\x06\x06" in content) == zip64
    archive = pa.BufferReader(content)
    assert {
        member.name: (
            b"".join(zip_directory.read_member(archive, member)),
            member.method,
        )
        for member in zip_directory.members(archive)
    } == members
    assert [member.size for member in zip_directory.members(archive)] == [
        len(data) for data, _ in members.values()
    ]


def test_locates_members_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as archive:
        (member,) = zip_directory.members(archive)
        assert member.data_offset > 5 << 30 and list(
            zip_directory.read_member(archive, member)
        ) == [b"away"]
    (tmp_path / "sparse.zip").write_bytes(b"")


def test_rejects_corrupt_archives_and_records():
    content = build_zip({"a": (b"text", zipfile.ZIP_STORED)})
    record = format_record({"WARC-Type": "resource"}, b"block")
    assert list(zip_directory.members(pa.BufferReader(build_zip({})))) == []
    for corrupt in (
        content[:-1],
        content[1:],
        b"PK",
        content.replace(b"PK\x01\x02", b"PK\x01\x03"),
    ):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.members(pa.BufferReader(corrupt)))
    assert (
        parse_record(record).payload
        == parse_record(gzip.compress(record)).payload
        == b"block"
    )
    for corrupt in (record[1:], record[:-6], gzip.compress(record)[:-9]):
        with pytest.raises((ValueError, EOFError)):
            parse_record(corrupt)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip_and_duplicates_refer_to_max_id(
    spark, pages, tmp_path, as_if_huge, min_bytes
):
    packages_df = write_archives(
        documents(spark, pages, SCHEMA), str(tmp_path), min_bytes, package_bytes=3000
    )
    assert packages_df.count() > 5 and sum(
        row["records"] for row in records(packages_df)
    ) == len(pages)
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        refers_to = (
            max(matching_ids)
            if matching_ids
            and max(matching_ids) != page_id
            and len(payload) >= min_bytes
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected[
            page_id, payload, len(payload), sha1(payload), record_type, refers_to, 200
        ] += 1
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "http_status",
    ]
    assert Counter(to_sorted_tuples(resolved_df.select(*columns))) == expected
    urls = {url for (url,) in to_sorted_tuples(resolved_df.select("url"))}
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"} < urls


def test_packages_are_valid_and_reproducible_zip_files(spark, pages, tmp_path):
    for run in ("first", "second"):
        write_archives(
            documents(spark, pages, SCHEMA),
            str(tmp_path / run),
            captured_at=utc(2026, 1, 1),
        )
    record_count = 0
    for file in (tmp_path / "first").glob("*.wacz"):
        assert file.read_bytes() == (tmp_path / "second" / file.name).read_bytes()
        with zipfile.ZipFile(file) as archive:
            assert archive.testzip() is None
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )
            index = archive.read("indexes/index.cdxj").splitlines()
            assert index == sorted(index)
            record_count += gzip.decompress(archive.read("archive/data.warc.gz")).count(
                b"\r\nWARC-Record-ID: "
            )
    assert record_count == len(pages)


def write_third_party_package(folder, warc_method=zipfile.ZIP_STORED, indexed=True):
    """Write a third-party WACZ layout: two WARC members (one uncompressed) and a gzipped index with quoted numbers."""
    headers = {"Content-Type": "application/http", "X-Folded": "one\r\n  two"}
    plain = [
        format_record({"WARC-Type": "warcinfo"}, b"about"),
        format_record(headers, b"HTTP/1.0 404 No\n\nmissing"),
    ]
    gzipped = [
        gzip.compress(format_record({"WARC-Type": "resource"}, body))
        for body in (b"one", b"two")
    ]
    locations = [("a.warc", len(plain[0]), plain[1])]
    locations += [
        ("b.warc.gz", 0, gzipped[0]),
        ("b.warc.gz", len(gzipped[0]), gzipped[1]),
    ]
    lines = ['!meta 0 {"format": "cdxj-gzip-1.0"}'] + [
        f"key 2026 {json.dumps(dict(url=f'u{i}', filename=name, offset=str(offset), length=str(len(record))))}"
        for i, (name, offset, record) in enumerate(locations)
    ]
    members = {
        "archive/a.warc": (b"".join(plain), warc_method),
        "archive/b.warc.gz": (b"".join(gzipped), warc_method),
    }
    if indexed:
        gzipped_index = b"".join(gzip.compress(f"{line}\n".encode()) for line in lines)
        members["indexes/all.cdx.gz"] = gzipped_index, zipfile.ZIP_STORED
        members["indexes/again.cdxj"] = lines[-1].encode(), zipfile.ZIP_DEFLATED
    (folder / "foreign.wacz").write_bytes(build_zip(members))
    return str(folder)


def test_third_party_package_supports_full_and_filtered_reads(spark, tmp_path):
    locations_df = locate_records(
        list_members(spark, write_third_party_package(tmp_path))
    )
    records_df = read_records(locations_df).selectExpr(
        "payload", "http_status", "headers['x-folded']", "page_id"
    )
    assert to_sorted_tuples(records_df) == [
        (b"missing", 404, "one two", None),
        (b"one", None, None, None),
        (b"two", None, None, None),
    ]
    assert to_sorted_tuples(
        read_records(locations_df.filter("url = 'u2'")).select("payload")
    ) == [(b"two",)]


@pytest.mark.parametrize(
    ("layout", "complaint"),
    [({"indexed": False}, "has no index"), ({"warc_method": 8}, "no stored member")],
)
def test_inaccessible_records_raise_instead_of_being_skipped(
    spark, tmp_path, layout, complaint
):
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, write_third_party_package(tmp_path, **layout)).collect()


def test_scan_finds_plain_and_compressed_records_of_any_size():
    rng = random.Random(2)
    blocks = [
        b"",
        b"\r\n",
        format_record({}, b"a record within a record"),
        bytes(900_000),
        rng.randbytes(300_000),
    ]
    blocks = [*blocks, *map(rng.randbytes, range(65_440, 65_540))]
    plain = [
        format_record({"WARC-Target-URI": f"u{i}"}, block)
        for i, block in enumerate(blocks)
    ]
    content = b"".join(
        encoded for record in plain for encoded in (record, gzip.compress(record))
    )
    entries = list(
        scan_entries(
            io.BytesIO(b"before" + content + b"after"), len(b"before"), len(content)
        )
    )
    actual = [
        (
            entry.url,
            parse_record(content[entry.offset : entry.offset + entry.length]).payload,
        )
        for entry in entries
    ]
    assert actual == [
        (f"u{i}", block) for i, block in enumerate(blocks) for _ in range(2)
    ]


def test_scan_rejects_content_it_cannot_fully_index():
    record = format_record({}, b"block")
    # These inputs are intentionally malformed.
    for content in (
        record[:-6],
        gzip.compress(record)[:-3],
        record + b"junk",
        gzip.compress(record * 2),
    ):
        with pytest.raises((ValueError, EOFError)):
            list(scan_entries(io.BytesIO(content + record), 0, len(content)))


def test_scan_of_unindexed_packages_matches_original_index(spark, pages, tmp_path):
    write_archives(documents(spark, pages, SCHEMA), str(tmp_path))
    for file in list(tmp_path.glob("*.wacz")):
        with zipfile.ZipFile(file) as archive:
            unindexed_zip = build_zip(
                {
                    "bare.warc.gz": (
                        archive.read("archive/data.warc.gz"),
                        zipfile.ZIP_STORED,
                    )
                }
            )
        file.with_stem(f"bare-{file.stem}").write_bytes(unindexed_zip)
    locations_df = locate_records(
        list_members(spark, str(tmp_path)), scan_unindexed=True
    )
    records_df = read_records(locations_df).select(
        "file", "position", "record_id", "payload_digest"
    )
    rows = to_sorted_tuples(
        locations_df.join(records_df, ["file", "position"]).drop("file", "position")
    )
    indexed = Counter(row[1:] for row in rows if row[0] == "archive/data.warc.gz")
    assert Counter(
        row[1:] for row in rows if row[0] == "bare.warc.gz"
    ) == indexed and indexed.total() == len(pages)


def test_corrupt_record_raises_with_location_unless_keep_damaged(spark, tmp_path):
    locations_df = locate_records(
        list_members(spark, write_third_party_package(tmp_path))
    )
    ((position,),) = to_sorted_tuples(
        locations_df.filter("url = 'u1'").select("position")
    )
    # Intentionally corrupt the record by overwriting part of its compressed data.
    with (tmp_path / "foreign.wacz").open("r+b") as file:
        file.seek(position + 20)
        file.write(bytes(8))
    records_df = read_records(locations_df, keep_damaged=True).selectExpr(
        "payload", "damage IS NOT NULL"
    )
    assert set(to_sorted_tuples(records_df)) == {
        (b"missing", False),
        (None, True),
        (b"two", False),
    }
    with pytest.raises(Exception, match=f"foreign.wacz, byte {position}"):
        read_records(locations_df).collect()


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert write_archives(documents(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_sample_pages_match_sql_reference_and_digests(spark, sample_dir):
    actual_df = queries.web_archive_round_trip(spark, sample_dir)
    expected = run_corpus_sql(sql.RESPONSES_AND_REVISITS, sample_dir)
    assert_tables_equal(actual_df.select(*expected.column_names), expected)
    bodies = to_sorted_tuples(
        queries.read_table(spark, sample_dir, "pages").select("page_id", "html")
    )
    digests = [(page_id, sha1((html or "").encode())) for page_id, html in bodies]
    assert to_sorted_tuples(actual_df.select("page_id", "payload_digest")) == digests
