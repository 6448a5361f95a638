"""Read and write WACZ web archives: ZIP packages of stored WARC members and CDXJ indexes.

Reading takes two steps. `locate_records` loads each package's central directory and indexes into a
DataFrame of byte ranges, which callers can filter. `read_records` repartitions those ranges by
stripe, so that a large package is read in parallel, and fetches only the requested bytes.

Executors open packages through `pyarrow.fs`, which supports HDFS, S3, GCS and mounted directories.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from rostrum.llm.batches import map_rows
from rostrum.llm.warc_records import (
    RECORD_SCHEMA,
    build_page_record,
    parse_record,
    payload_digest,
    target_uri,
)
from rostrum.llm.zip_directory import STORED, list_members, read_lines
from rostrum.operators.lookups import lookup_join
from rostrum.operators.sizing import get_shuffle_partitions
from rostrum.sources import filesystem
from rostrum.sources.scratch import scratch_scope, stage

ARCHIVE_NAME = "data.warc.gz"
PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
INDEX_MEMBER_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
# Roll over to a new package at either limit. The record limit bounds the in-memory index.
PACKAGE_BYTES, PACKAGE_RECORDS = 2**30, 200_000
# Records in the same stripe go to one task, which fetches adjacent records in a single read.
STRIPE_BYTES = 2**22


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"(?:file:/*)?(/.*)", uri):
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(f"cannot read {package}: {error}") from error


def _format_cdxj_line(uri: str, date: str, **fields: object) -> bytes:
    """Format a CDXJ line. The key reverses the host labels so that a site's pages sort together."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    reversed_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    entry_json = json.dumps(
        {"url": uri, "status": 200, "filename": ARCHIVE_NAME, **fields}
    )
    return (
        f"{reversed_host})/{path} {re.sub('[^0-9]', '', date)} {entry_json}\n".encode()
    )


def _add_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write a ZIP member and return its resource descriptor for `datapackage.json`."""
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": checksum,
        "bytes": size,
    }


def _write_package(uri: str, pages: Iterator[tuple], date: str) -> int:
    """Write pages until the package is full or `pages` is exhausted. Return the record count."""
    index_lines: list[bytes] = []
    page_lines = [json.dumps(PAGES_HEADER)]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page_id, url, payload, original in pages:
            page_uri = target_uri(page_id, url)
            digest = payload_digest(payload)
            record = build_page_record(
                page_id, page_uri, payload, digest, date, original
            )
            mime = "warc/revisit" if original else "text/html"
            byte_range = {"offset": offset, "length": len(record)}
            index_lines.append(
                _format_cdxj_line(
                    page_uri, date, mime=mime, digest=f"sha1:{digest}", **byte_range
                )
            )
            page_lines.append(json.dumps({"url": page_uri, "ts": date}))
            offset += len(record)
            yield record
            if offset >= PACKAGE_BYTES or len(index_lines) >= PACKAGE_RECORDS:
                return

    fs, path = _resolve_filesystem(uri)
    with fs.open_output_stream(path) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _add_member(package, f"archive/{ARCHIVE_NAME}", iter_records()),
            _add_member(package, "indexes/index.cdxj", sorted(index_lines)),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{line}\n".encode() for line in page_lines),
            ),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each duplicate page to its `original`. The lookup holds only duplicated hashes."""
    hashed_df = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.filter(
        isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    content_keys_df = stage(eligible_df.drop("payload"), "contents")
    originals_df = content_keys_df.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("first"), count("*").alias("pages")
    )
    duplicate_keys_df = stage(
        originals_df.filter("pages > 1").drop("pages"), "repeated-contents"
    )
    original = when(col("page_id") != col("first.page_id"), col("first"))
    joined_df = lookup_join(
        hashed_df, duplicate_keys_df, ["content"], "left", profile=content_keys_df
    )
    return joined_df.select("page_id", "url", "payload", original.alias("original"))


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` rows in a new directory and return the package manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID is stored as a response record and the others as revisit records. The manifest has one row
    per `package` and is also saved as Parquet under `<output_dir>/manifest`. Each task attempt
    writes uniquely named packages and only successful attempts appear in the manifest, so executor
    failures neither lose nor duplicate records.

    Each row produces one record, without truncation, and empty input produces no packages. Null
    `html` becomes an empty payload, and a null URL becomes `urn:page:<id>`. Rows with a null ID or
    tied for the smallest ID are stored as responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    fs, path = filesystem.locate(spark, output_dir)
    fs.mkdirs(path)
    output_dir = fs.makeQualified(path).toString()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
        for first_row in rows:
            package = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            yield package, _write_package(package, chain([first_row], rows), date)

    with scratch_scope(spark):
        linked_df = _with_originals(pages, min_revisit_bytes)
        manifest_df = map_rows(
            linked_df, write_partition, "package string, records long"
        )
        manifest_df.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest_df.schema).parquet(f"{output_dir}/manifest")


def _iter_record_locations(
    packages: Iterator[tuple[str]],
) -> Iterator[tuple[str, int, int, str]]:
    for (package,) in packages:
        with _open_package(package) as file:
            members = {member.name: member for member in list_members(file)}
            indexes = [
                member
                for name, member in members.items()
                if INDEX_MEMBER_PATTERN.fullmatch(name)
            ]
            if not indexes:
                raise ValueError("it has no index")
            for line in chain.from_iterable(
                read_lines(file, index) for index in indexes
            ):
                if line.startswith(b"!meta "):
                    continue
                _, _, entry_json = line.split(b" ", 2)
                entry = json.loads(entry_json)
                archive = members[f"archive/{entry['filename']}"]
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    archive.method != STORED
                    or not 0 <= offset < offset + length <= archive.size
                ):
                    raise ValueError(
                        f"{archive.name} is compressed, or lacks an indexed range"
                    )
                yield package, archive.start + offset, length, entry["url"]


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the `start`, `length` and `url` of every indexed record in each distinct `package`.

    Null paths are skipped. A corrupt or unindexed package fails the job with its path in the error.
    """
    num_partitions = get_shuffle_partitions(packages.sparkSession)
    paths_df = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    return map_rows(
        paths_df,
        _iter_record_locations,
        "package string, start long, length long, url string",
    )


def _read_byte_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of sorted ranges, coalescing adjacent ranges in a stripe into one read."""
    for _, stripe in groupby(ranges, lambda byte_range: byte_range[0] // STRIPE_BYTES):
        contiguous_runs: list[list[int]] = []
        for start, length in stripe:
            if not contiguous_runs or contiguous_runs[-1][-1] != start:
                contiguous_runs.append([start])
            contiguous_runs[-1].append(start + length)
        for offsets in contiguous_runs:
            base_offset = offsets[0]
            data = file.read_at(offsets[-1] - base_offset, base_offset)
            yield from (
                data[start - base_offset : end - base_offset]
                for start, end in pairwise(offsets)
            )


def read_records(locations: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read and parse the record at each byte range returned by `locate_records`.

    Returns `record_type`, `url`, `payload_bytes`, the base32 SHA-1 `payload_digest`, the WARC
    `headers` keyed by lowercase name, and `payload` (null unless `with_payload` is set). A record
    that fails validation fails the job.
    """

    def read_partition(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple]:
        for package, package_rows in groupby(rows, itemgetter(0)):
            with _open_package(package) as file:
                for data in _read_byte_ranges(
                    file, map(itemgetter(1, 2), package_rows)
                ):
                    record = parse_record(data)
                    yield record if with_payload else record._replace(payload=None)

    num_partitions = get_shuffle_partitions(locations.sparkSession)
    ranges_df = locations.select("package", "start", "length")
    partitioned_df = ranges_df.repartition(
        num_partitions, "package", floor(col("start") / STRIPE_BYTES)
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("package", "start"),
        read_partition,
        RECORD_SCHEMA,
    )
