"""Read ZIP-packaged web archives (WACZ) without extracting them.

Each step returns a DataFrame that can be filtered to reduce I/O in the next: list the members from each
package's central directory, locate the records using the CDXJ indexes, then fetch the records with byte-range
reads. A large package is split across as many tasks as needed. A ZIP file that has WARC members but no index
can be indexed by scanning each member.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.llm import storage, zip_directory
from tickstrata.llm.arrays import slice_by_size
from tickstrata.llm.warc_records import (
    CORRUPT_RECORD_ERRORS,
    PAGE_ID_HEADER,
    IndexEntry,
    Record,
    digest,
    parse_record,
    scan_entries,
)
from tickstrata.llm.zip_directory import Member
from tickstrata.operators.skew import salted_join
from tickstrata.sources.scratch import materialize

_WARC_NAME = r"\.warc(\.gz)?$"
_INDEX_NAME = r"\.cdxj?(\.gz)?$"
_INDEX_FIELDS = "url string, mime string, filename string, offset string, length string"
_READ_CHUNK_BYTES = 2 << 20
_ENTRIES_PER_BATCH = 4096
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())


def list_members(spark: SparkSession, path: str, pattern: str = "*.wacz") -> DataFrame:
    """Return one row per member of each package under ``path``, with ``file`` and the :class:`Member` fields."""
    schema = "file string, name string, method long, data_offset long, stored_bytes long, size long"
    return storage.list_files(spark, path, pattern).mapInArrow(_list_members, schema)


def locate_records(members: DataFrame, scan_unindexed: bool = False) -> DataFrame:
    """Return each record's ``url``, ``mime``, ``file``, ``member``, and ``position`` and ``length`` in the file.

    Records listed in multiple indexes are deduplicated. To avoid silent data loss, an entry that falls outside
    a stored (no ZIP compression) WARC member raises an error. A package with WARC members but no index also
    raises, unless ``scan_unindexed`` is set, in which case those members are fully scanned, one task each.
    """
    members = materialize(members)
    name = F.col("name")
    unindexed = (
        members.groupBy("file")
        .agg(
            (
                F.bool_or(name.rlike(_WARC_NAME)) & ~F.bool_or(name.rlike(_INDEX_NAME))
            ).alias("unindexed")
        )
        .filter("unindexed")
    )
    if not scan_unindexed and (first_unindexed := unindexed.first()):
        raise ValueError(f"{first_unindexed.file} has no index")
    indexes = members.filter(name.rlike(_INDEX_NAME))
    entries = materialize(
        storage.repartition_by_read_size(
            indexes, "data_offset", "size", _READ_CHUNK_BYTES
        )
        .mapInArrow(_read_index_lines, "file string, line string")
        .filter(F.col("line").rlike(r"^[^!\s]"))
        .select(
            "file",
            F.from_json(
                F.regexp_extract("line", r"(?s) (\{.*\})", 1), _INDEX_FIELDS
            ).alias("entry"),
        )
        .select("file", "entry.*")
        .withColumns(
            {column: F.col(column).try_cast("long") for column in ("offset", "length")}
        )
        .withColumn("filename", F.substring_index("filename", "/", -1))
    )
    stored_warcs = members.filter(
        name.rlike(_WARC_NAME) & (F.col("method") == zip_directory.STORED)
    )
    stored_warcs = stored_warcs.withColumn("filename", F.substring_index(name, "/", -1))
    in_bounds = F.col("offset").between(0, F.col("size") - F.col("length"))
    error_message = F.format_string(
        "%s: no stored member holds byte %s of %s", "file", "offset", "filename"
    )
    position = F.when(in_bounds, F.col("data_offset") + F.col("offset")).otherwise(
        F.raise_error(error_message)
    )
    locations = (
        salted_join(entries, stored_warcs, ["file", "filename"], "offset", "left")
        .groupBy("file", name.alias("member"), position.alias("position"))
        .agg(*[F.max(column).alias(column) for column in ("length", "url", "mime")])
    )
    if scan_unindexed:
        locations = locations.unionByName(
            _scan_warcs(
                members.filter(name.rlike(_WARC_NAME)).join(unindexed, "file", "semi")
            )
        )
    return materialize(locations)


def read_records(locations: DataFrame, keep_damaged: bool = False) -> DataFrame:
    """Read record headers and payloads for some or all of the rows returned by :func:`locate_records`.

    ``payload_digest`` is computed from the bytes read. Revisit records have no payload of their own; see
    :func:`resolve_revisits`. ``page_id`` is null if its header is missing. Empty input returns no rows.

    Corrupt records raise an error by default. With ``keep_damaged``, they are returned with only their location
    and an error message in ``damage`` (null for valid records), so one bad record does not fail the whole read.
    """
    ranges = locations.select("file", "member", "position", "length")
    record_schema = "headers map<string,string>, http_status int, http_headers map<string,string>, payload binary"
    records = storage.repartition_by_read_size(
        ranges, "position", "length", _READ_CHUNK_BYTES
    ).mapInArrow(
        partial(_read_records, keep_damaged=keep_damaged),
        f"{ranges.schema.toDDL()}, {record_schema}, payload_digest string, damage string",
    )
    get_header = F.col("headers").getItem
    return records.select(
        get_header(PAGE_ID_HEADER.lower()).try_cast("long").alias("page_id"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-refers-to").alias("original_id"),
        get_header("warc-target-uri").alias("url"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "*",
    )


def read_archives(spark: SparkSession, path: str, pattern: str = "*.wacz") -> DataFrame:
    """Read all indexed records from the packages under ``path``."""
    return read_records(locate_records(list_members(spark, path, pattern)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their originals, adding the original page id as ``refers_to`` and copying any payload columns.

    These columns are null if the original is not in ``records``. Drop ``payload`` first if you only need its
    size and digest.
    """
    records, is_revisit = materialize(records), F.col("record_type").eqNullSafe(
        "revisit"
    )
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    originals = (
        records.filter(~is_revisit)
        .groupBy("record_id")
        .agg(F.max(F.struct("page_id", *payload_columns)).alias("original"))
        .withColumnRenamed("record_id", "original_id")
    )
    revisits = salted_join(
        records.filter(is_revisit), originals, ["original_id"], "record_id", "left"
    )
    resolved = revisits.withColumns(
        {name: F.col("original")[name] for name in payload_columns}
    )
    resolved = resolved.withColumn("refers_to", F.col("original.page_id")).drop(
        "original"
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, batch in storage.iter_file_batches(batches):
        uri = batch["file"][0].as_py()
        try:
            rows = [
                {"file": uri, **member._asdict()}
                for member in zip_directory.members(archive)
            ]
        except (ValueError, EOFError) as error:
            raise ValueError(f"{uri}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, indexes in storage.iter_file_batches(batches):
        for index in indexes.to_pylist():
            uri, partial_line = index.pop("file"), b""
            chunks = zip_directory.read_member(archive, Member(**index))
            if index["name"].endswith(".gz"):
                chunks = zip_directory.inflate(chunks, zip_directory.GZIP_WINDOW)
            for chunk in chain(chunks, [b"\n"]):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                decoded = pa.array(
                    [line.decode(errors="replace") for line in lines], pa.string()
                )
                yield pa.record_batch(
                    {"file": pa.repeat(uri, len(lines)), "line": decoded}
                )


def _scan_warcs(warcs: DataFrame) -> DataFrame:
    partitioned = storage.repartition_by_read_size(
        warcs, "data_offset", "size", _READ_CHUNK_BYTES
    )
    schema = "file string, member string, data_offset long, url string, mime string, offset long, length long"
    entries = partitioned.mapInArrow(_scan_members, schema)
    return entries.withColumn("position", F.col("data_offset") + F.col("offset")).drop(
        "data_offset", "offset"
    )


def _scan_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    for warc in (row for batch in batches for row in batch.to_pylist()):
        uri, member = warc.pop("file"), Member(**warc)
        location, entries = {
            "file": uri,
            "member": member.name,
            "data_offset": member.data_offset,
        }, _entries(uri, member)
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            columns = {
                name: pa.repeat(value, len(chunk)) for name, value in location.items()
            }
            yield pa.record_batch(
                columns
                | dict(zip(IndexEntry._fields, map(pa.array, zip(*chunk), arrow_types)))
            )


def _entries(uri: str, member: Member) -> Iterator[IndexEntry]:
    if member.method != zip_directory.STORED:
        raise ValueError(f"{uri}: {member.name} is no stored member")
    with io.BufferedReader(storage.open_file(uri), _READ_CHUNK_BYTES) as stream:
        try:
            yield from scan_entries(stream, member.data_offset, member.size)
        except CORRUPT_RECORD_ERRORS as error:
            raise ValueError(f"{uri}: {member.name}: {error}") from error


def _read_records(
    batches: Iterator[pa.RecordBatch], keep_damaged: bool
) -> Iterator[pa.RecordBatch]:
    column_names = [*Record._fields, "payload_digest", "damage"]
    arrow_types = [
        _HEADERS_TYPE,
        pa.int32(),
        _HEADERS_TYPE,
        pa.binary(),
        pa.string(),
        pa.string(),
    ]
    for archive, ranges in storage.iter_file_batches(batches):
        positions = ranges["position"].to_numpy()
        lengths = ranges["length"].to_numpy()
        for span in slice_by_size(lengths, _READ_CHUNK_BYTES):
            batch = ranges[span]
            records = map(
                _parse_record,
                storage.read_ranges(archive, positions[span], lengths[span]),
            )
            for name, values, arrow_type in zip(
                column_names, zip(*records), arrow_types
            ):
                batch = batch.append_column(name, pa.array(values, arrow_type))
            if not keep_damaged and (
                corrupt_rows := batch.select(["file", "position", "damage"])
                .drop_null()
                .to_pylist()
            ):
                raise ValueError(
                    "{file}, byte {position}: {damage}".format(**corrupt_rows[0])
                )
            yield batch


def _parse_record(stored: bytes) -> tuple:
    """Return a record's fields, payload digest and error message. Only the message is set for a corrupt record."""
    try:
        record = parse_record(stored)
    except CORRUPT_RECORD_ERRORS as error:
        return *[None] * len(Record._fields), None, str(error)
    return *record, digest(record.payload), None
