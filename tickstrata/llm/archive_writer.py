"""Write web pages as WARC records in indexed ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.llm import storage
from tickstrata.llm.arrays import slice_by_bytes
from tickstrata.llm.warc_records import PAGE_ID_HEADER, format_record
from tickstrata.llm.zip_directory import GZIP_WINDOW
from tickstrata.operators.skew import salted_join
from tickstrata.sources.scratch import materialize

PACKAGE_BYTES = 1 << 30
# Each package's index is sorted in memory, so limit the record count as well as the size.
PACKAGE_RECORDS = 100_000

_WARC_MEMBER = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder; return ``file`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest id is written as a
    response and the rest as revisits. Null ids sort lowest, and rows tied for the highest id are all responses.
    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URL characters
    are percent-encoded. Extra columns are ignored, and empty input produces no packages. Task retries are
    idempotent: they write the same packages under the same names.
    """
    folder = storage.create_output_folder(pages.sparkSession, path)
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
        F.xxhash64(payload).alias("checksum"),
    ).withColumn("record_id", _record_id("page_id"))
    revisits = _find_revisits(
        captures.drop("payload").filter(F.col("size") >= min_revisit_bytes)
    )
    responses = captures.join(revisits, "record_id", "left_anti")
    records = responses.unionByName(
        revisits, allowMissingColumns=True
    ).sortWithinPartitions("record_id", "url")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_packages, folder=folder, when=capture_time, package_bytes=package_bytes
    )
    return materialize(records.mapInArrow(write_partition, "file string, records long"))


def _record_id(page_id_column: str) -> Column:
    """Derive a deterministic UUID from the page id and payload hashes, so revisits can reference unwritten records."""
    hex_digest = F.md5(F.concat_ws(":", page_id_column, F.hex("sha1"), "checksum"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return duplicate captures with the ``original_id`` of their response record, without shuffling payloads."""
    captures = materialize(captures)
    hash_columns = ["sha1", "checksum"]
    duplicate_groups = (
        captures.groupBy(*hash_columns)
        .agg(F.max("page_id").alias("original_page"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*hash_columns, _record_id("original_page").alias("original_id"))
    )
    with_original = salted_join(captures, duplicate_groups, hash_columns, "page_id")
    return materialize(with_original.filter(F.col("record_id") != F.col("original_id")))


def _write_packages(
    batches: Iterator[pa.RecordBatch], folder: str, when: datetime, package_bytes: int
) -> Iterator[pa.RecordBatch]:
    captures = (
        row
        for batch in batches
        for span in slice_by_bytes(batch["payload"])
        for row in batch[span].to_pylist()
    )
    for package_number, first_capture in enumerate(captures):
        uri = f"{folder}/{storage.get_task_file_name(package_number, 'wacz')}"
        with storage.create_file(uri) as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            record_count = _PackageWriter(archive, when).fill(
                chain([first_capture], captures), package_bytes
            )
        yield pa.record_batch({"file": [uri], "records": [record_count]})


class _PackageWriter:
    """Streams records to a single WACZ package, then writes its index, page list and manifest."""

    def __init__(self, archive: zipfile.ZipFile, when: datetime) -> None:
        self._archive = archive
        self._date = f"{when:%Y-%m-%dT%H:%M:%SZ}"
        self._timestamp = f"{when:%Y%m%d%H%M%S}"
        self._index: list[str] = []
        self._pages = [
            {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
        ]
        self._resources: list[dict] = []

    def fill(self, captures: Iterator[dict], package_bytes: int) -> int:
        """Write captures until the package is full or the iterator is exhausted, and return the record count."""
        self._add(
            f"archive/{_WARC_MEMBER}",
            self._records(captures, package_bytes),
            zipfile.ZIP_STORED,
        )
        self._add("indexes/index.cdxj", ["".join(sorted(self._index)).encode()])
        self._add(
            "pages/pages.jsonl",
            ["".join(f"{json.dumps(page)}\n" for page in self._pages).encode()],
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": self._resources,
        }
        self._add("datapackage.json", [json.dumps(manifest).encode()])
        return len(self._index)

    def _add(
        self,
        path: str,
        chunks: Iterable[bytes],
        compression: int = zipfile.ZIP_DEFLATED,
    ) -> None:
        entry = zipfile.ZipInfo(path)
        checksum = hashlib.sha256()
        entry.compress_type = compression
        with self._archive.open(entry, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                checksum.update(chunk)
        metadata = {
            "path": path,
            "hash": f"sha256:{checksum.hexdigest()}",
            "bytes": entry.file_size,
        }
        self._resources.append({"name": path.rpartition("/")[2], **metadata})

    def _records(self, captures: Iterator[dict], package_bytes: int) -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            url = quote(capture["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;=")
            digest = f"sha1:{base64.b32encode(capture['sha1']).decode()}"
            record = zlib.compress(
                self._format(capture, url, digest), _GZIP_LEVEL, GZIP_WINDOW
            )
            entry = {
                "url": url,
                "mime": "warc/revisit" if capture["original_id"] else "text/html",
                "status": 200,
            }
            entry |= {
                "digest": digest,
                "filename": _WARC_MEMBER,
                "offset": offset,
                "length": len(record),
            }
            self._index.append(
                f"{_surt_key(url)} {self._timestamp} {json.dumps(entry)}\n"
            )
            self._pages.append({"url": url, "ts": self._date})
            yield record
            offset += len(record)
            if offset >= package_bytes or len(self._index) >= PACKAGE_RECORDS:
                return

    def _format(self, capture: dict, url: str, digest: str) -> bytes:
        headers = {
            "WARC-Type": "revisit" if capture["original_id"] else "response",
            "WARC-Record-ID": capture["record_id"],
            "WARC-Date": self._date,
            "WARC-Target-URI": url,
            PAGE_ID_HEADER: capture["page_id"],
            "WARC-Payload-Digest": digest,
            "WARC-Profile": capture["original_id"] and _REVISIT_PROFILE,
            "WARC-Refers-To": capture["original_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}\r\n\r\n"
        return format_record(
            headers, http_headers.encode() + (capture["payload"] or b"")
        )


def _surt_key(url: str) -> str:
    """Convert a URL to SURT form (host labels reversed), the sort key used by archive indexes."""
    host, path_and_query = _URL_PARTS.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}".lstrip("!")
