"""Read and write folders of WARC files (ISO 28500), streaming one record at a time.

Tasks open the files through ``pyarrow.fs``, so the folder must be a URI that both Spark and Arrow
can access, such as a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from truthlag.llm.text import coalesce_text
from truthlag.session import ship_package, materialize_as_parquet
from truthlag.sources.files import SharedPath

SPLIT_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 22
_HEADER_BYTES = 1 << 16
_RECORDS_PER_BATCH = 256

# A split is the byte range [low, high) of a file. An entry belongs to the split it starts in.
_SPLIT_KEYS = ["file", "low"]
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "low": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "header": pa.string(),
        "content": pa.binary(),
    }
)


def write_archive(pages: DataFrame, folder: str, captured_at: datetime) -> None:
    """Write each row (``page_id``, ``url``, ``html``) as a gzipped WARC record in a new folder.

    Each partition becomes one file, which a retried task overwrites in full, and the folder is
    committed only when all files are complete. Null HTML is written as empty content and a null
    URL as "about:blank"; whitespace in a URL is percent-encoded. Rows are not deduplicated, other
    columns are ignored, and empty input produces an empty archive.
    """
    content = coalesce_text("html").cast("binary")
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    record_hash = F.md5(F.concat_ws(" ", "page_id", target_uri, F.sha2(content, 256)))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(content, 256)),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(content),
        "WARC-Target-URI": target_uri,
    }
    lines = (F.concat_ws(": ", F.lit(field), value) for field, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    record = F.concat(header, F.lit(_BLANK_LINE), content, F.lit(_BLANK_LINE))
    records = pages.select(record.alias("record"))

    def write_partitions(staging_folder: str) -> None:
        SharedPath(pages.sparkSession, staging_folder).make_folder()
        records.mapInArrow(
            partial(_write_file, folder=staging_folder), "unused int"
        ).count()

    ship_package(pages.sparkSession)
    SharedPath(pages.sparkSession, folder).create_atomically(write_partitions)


def read_archive(
    spark: SparkSession,
    folder: str,
    contents: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, returning one row per record.

    Each row has the ``file`` path relative to the folder, the ``offset``, ``length`` and ``sha256``
    of the stored bytes, and the ``header``, ``record_id``, ``url`` and, if requested, ``content``.
    A corrupt byte range produces a row with those last four columns null, and reading resumes at
    the next record. The rows of a file therefore cover each of its bytes exactly once.

    A file larger than ``split_bytes`` is read by several tasks. The resulting rows are the same,
    but are materialized in the shared folder.
    """
    if split_bytes < 1:
        raise ValueError("a split needs at least one byte")
    ship_package(spark)
    folder_uri = SharedPath(spark, folder).uri
    files = spark.read.load(
        folder_uri,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    size, low = F.col("length"), F.col("low")
    offsets = F.explode(
        F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(split_bytes))
    )
    splits = files.select(
        "_metadata.file_path", "path", size, offsets.alias("low")
    ).select(
        "file_path",
        F.substr("path", F.lit(len(folder_uri) + 2)).alias("file"),
        low,
        F.least(low + split_bytes, size).alias("high"),
        F.when(low == 0, low).alias("begin"),
        (size <= split_bytes).alias("whole"),
    )

    def scan(splits_df: DataFrame) -> DataFrame:
        return splits_df.mapInArrow(
            partial(_read_splits, contents=contents), from_arrow_schema(_ENTRY_SCHEMA)
        )

    entries = scan(splits.where("whole")).union(
        _reconcile_splits(splits.where("not whole"), scan)
    )
    return entries.drop("low").withColumns(
        {
            column: F.nullif(
                F.regexp_extract("header", rf"(?im)^{field}:[ \t]*(.*)", 1), F.lit("")
            )
            for column, field in {
                "record_id": "WARC-Record-ID",
                "url": "WARC-Target-URI",
            }.items()
        }
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark URI."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for batch in batches:
            for record in batch.column(0):
                stream.write(gzip.compress(record.as_py(), compresslevel=4, mtime=0))
    filesystem.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
    )
    return iter(())


def _reconcile_splits(
    splits: DataFrame, scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read multi-split files, returning exactly the entries a sequential reader would find.

    Each task assumes that its split starts at the first valid record in it. That is wrong after
    corrupt data or inside a record that embeds another, so a split that does not start where the
    previous one ends is rescanned from there. Each pass finalizes at least one split per file.
    """
    preceding = (
        Window.partitionBy("file")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = F.zeroifnull(F.last("end", ignorenulls=True).over(preceding))
    bounds = F.expr("min(offset) as first"), F.expr("max(offset + length) as end")
    pending, entries = splits, scan(splits).limit(0)
    while num_pending := pending.count():
        scanned = materialize_as_parquet(scan(pending.repartition(num_pending)))
        entries = entries.join(pending, _SPLIT_KEYS, "left_anti").union(scanned)
        pending = materialize_as_parquet(
            splits.join(entries.groupBy(*_SPLIT_KEYS).agg(*bounds), _SPLIT_KEYS, "left")
            .withColumn("begin", previous_end)
            .where("begin >= low and not first <=> if(begin < high, begin, null)")
            .select(*splits.columns)
        )
    return entries


def _read_splits(
    batches: Iterable[pa.RecordBatch], contents: bool
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(split["file_path"])
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            scanner = _RecordScanner(stream, split["file"].endswith(".gz"), contents)
            begin = split["begin"]
            if begin is None:
                begin = scanner.next_record(split["low"], split["high"])
            for entries in batched(
                scanner.entries(begin, split["high"]), _RECORDS_PER_BATCH
            ):
                key_columns = ([split[name]] * len(entries) for name in _SPLIT_KEYS)
                yield pa.record_batch([*key_columns, *zip(*entries)], _ENTRY_SCHEMA)


class _RecordScanner:
    """Parses one file into records and the corrupt byte ranges between them."""

    def __init__(self, stream: BinaryIO, compressed: bool, contents: bool) -> None:
        self._stream, self._contents = stream, contents
        self._size = stream.seek(0, io.SEEK_END)
        self._magic = _GZIP_MAGIC if compressed else _PLAIN_MAGIC
        self._record_at = self._member_at if compressed else self._plain_at

    def entries(self, offset: int, high: int) -> Iterator[tuple]:
        """Yield consecutive entries from ``offset``, as long as they start before ``high``."""
        while offset < high:
            record = self._record_at(offset)
            end, header, content = record or (
                self.next_record(offset + 1, self._size),
                None,
                None,
            )
            digest = hashlib.sha256()
            for start in range(offset, end, _BUFFER_BYTES):
                digest.update(self._read(start, min(_BUFFER_BYTES, end - start)))
            header_text = header and header.decode(errors="replace")
            yield offset, end - offset, digest.hexdigest(), header_text, content
            offset = end

    def next_record(self, low: int, high: int) -> int:
        """Return the offset of the first valid record at or after ``low``.

        If none starts before ``high``, the result is at least ``high``.
        """
        for start in range(low, high, _CHUNK_BYTES):
            chunk = self._read(start, _CHUNK_BYTES + len(self._magic) - 1)
            for match in re.finditer(re.escape(self._magic), chunk):
                if self._record_at(start + match.start()):
                    return start + match.start()
        return high

    def _read(self, offset: int, length: int) -> bytes:
        self._stream.seek(min(offset, self._size))
        return self._stream.read(length)

    def _member_at(self, offset: int) -> tuple[int, bytes, bytes | None] | None:
        decompressor = zlib.decompressobj(wbits=31)
        record = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk:
                return None
            if self._contents or len(record) < _HEADER_BYTES:
                record += decompressed
            offset += len(chunk) - len(decompressor.unused_data)
        header, _, block = bytes(record).partition(_BLANK_LINE)
        content = block.removesuffix(_BLANK_LINE) if self._contents else None
        return (offset, header, content) if _VERSION_LINE.match(header) else None

    def _plain_at(self, offset: int) -> tuple[int, bytes, bytes | None] | None:
        header, separator, _ = self._read(offset, _HEADER_BYTES).partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(header + separator)
        if not (length_match and _VERSION_LINE.match(header)):
            return None
        start = offset + len(header + separator)
        length = int(length_match[1])
        if self._read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        content = self._read(start, length) if self._contents else None
        return start + length + len(_BLANK_LINE), header, content
