"""WARC archives as a Spark data source, and archiving pages without repeated payloads.

``spark.dataSource.register(WarcDataSource)`` makes ``warc`` a format for ``spark.read``
and ``df.write``. Reading plans one partition per run of archive files. Per record, the
headers are parsed first; a record that the pushed filters rule out is skipped before its
payload is touched. Each record is a gzip member of its own, as is usual for archives.

Files go through pyarrow's file systems (local, S3, GCS, HDFS), so the path must be one that
every executor reaches. A finished write leaves a list of its files; files of failed or
repeated attempts are not on it and are never read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from signup_analytics.operators.skew import lookup_join
from signup_analytics.sources.workspace import fresh_location

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Archives are undated unless the rows carry a date, so that equal input gives equal files.
UNDATED = "1970-01-01T00:00:00Z"
_LIST = ".files.json"
_READ = 1 << 20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def _clean(value: str) -> str:
    """A header value; line breaks and other control characters would end it early."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in value)


def encode_record(row) -> bytes:
    """One record with its HTTP headers; the payload itself only if ``row.payload`` is not null."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    block = http.encode() + bytes(row.payload or b"")
    headers = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": f"<{row.record_id}>",
        "WARC-Date": UNDATED,
        "WARC-Target-URI": row.target_uri,
        "WARC-Refers-To": f"<{row.refers_to}>" if row.refers_to else None,
        "WARC-Profile": REVISIT_PROFILE if row.record_type == "revisit" else None,
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {_clean(value)}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _header_fields(data: bytes) -> dict[str, str]:
    """Header names in lower case with their values; the first line is left out."""
    fields = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class _Stream:
    """Bytes of a plain or gzipped archive, gzip members one after the other."""

    def __init__(self, source):
        self._source, self._raw, self._data = source, source.read(_READ), bytearray()
        self._zipped = self._raw[:2] == b"\x1f\x8b"
        self._inflate = zlib.decompressobj(31)

    def _more(self) -> bool:
        if not self._raw:
            self._raw = self._source.read(_READ)
        if not self._raw:
            return False
        if not self._zipped:
            self._data += self._raw
            self._raw = b""
            return True
        self._data += self._inflate.decompress(self._raw, _READ)
        self._raw = self._inflate.unconsumed_tail or self._inflate.unused_data
        if self._inflate.eof:
            self._inflate = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to ``mark``, which is dropped; None at the end of the archive."""
        seen = 0
        while (at := self._data.find(mark, seen)) < 0:
            seen = max(0, len(self._data) - len(mark))
            if not self._more():
                if self._data.strip():
                    raise ValueError("the archive ends inside a record")
                return None
        found = bytes(self._data[:at])
        del self._data[: at + len(mark)]
        return found

    def take(self, size: int, keep: bool) -> bytes:
        """The next ``size`` bytes, or nothing if they are only to be skipped."""
        parts = []
        while size:
            if not self._data and not self._more():
                raise ValueError("the archive ends inside a record")
            part = self._data[:size]
            del self._data[:size]
            size -= len(part)
            if keep:
                parts.append(bytes(part))
        return b"".join(parts)


def read_records(source, wanted, payloads: bool = True) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from an open archive, for records whose headers pass ``wanted``.

    ``wanted`` gets the columns known from the WARC headers as a dictionary.
    """
    stream = _Stream(source)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        warc = _header_fields(head)
        size = int(warc["content-length"])
        known = {
            "record_id": warc.get("warc-record-id", "").strip("<>"),
            "record_type": warc.get("warc-type"),
            "target_uri": warc.get("warc-target-uri"),
            "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
            "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        }
        use = wanted(known)
        is_http = warc.get("content-type", "").startswith("application/http")
        block = stream.take(size, keep=use and (payloads or is_http))
        stream.take(4, keep=False)  # two line ends close a record
        if not use:
            continue
        payload = block
        length = size
        if is_http:
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(_header_fields(http).get("content-length", len(payload)))
        has_payload = payloads and known["record_type"] != "revisit"
        yield (*known.values(), length, payload if has_payload else None)


@dataclass
class ArchiveFiles(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


@dataclass
class WrittenFile(WriterCommitMessage):
    """The archive that a task has written, if it had rows."""

    name: str | None


class WarcReader(DataSourceReader):
    """Reads the archives of a folder."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._group_bytes = int(options.get("groupbytes", 64 << 20))
        self._allowed: list[tuple[str, set]] = []
        if "recordtype" in options:
            self._allowed.append(("record_type", set(options["recordtype"].split(","))))

    def partitions(self):
        system, root = _file_system(self._path)
        entries = {e.base_name: e for e in system.get_file_info(fs.FileSelector(root)) if e.is_file}
        lists = [e for name, e in entries.items() if name.endswith(_LIST)]
        names = {name for name in entries if name.endswith((".warc", ".warc.gz"))}
        if lists:
            written = set()
            for entry in lists:
                with system.open_input_stream(entry.path) as file:
                    written.update(json.loads(file.read()))
            names &= written
        groups, size = [ArchiveFiles([])], 0
        for name in sorted(names):
            if size and size + entries[name].size > self._group_bytes:
                groups.append(ArchiveFiles([]))
                size = 0
            groups[-1].paths.append(entries[name].path)
            size += entries[name].size
        return groups

    def read(self, partition: ArchiveFiles):
        def wanted(known: dict) -> bool:
            return all(known[name] in values for name, values in self._allowed)

        system, _ = _file_system(self._path)
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as source:
                yield from read_records(source, wanted, self._payloads)


class FilteringWarcReader(WarcReader):
    """A reader that takes over comparisons of header columns with values."""

    def pushFilters(self, filters):
        for pushed in filters:
            known = isinstance(pushed, (EqualTo, In)) and pushed.attribute[0] in COLUMNS[:5]
            if known:
                values = pushed.value if isinstance(pushed, In) else [pushed.value]
                self._allowed.append((pushed.attribute[0], set(values) - {None}))
            else:
                yield pushed


class WarcWriter(DataSourceWriter):
    """Writes one archive per task, and the list of finished archives at the end."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]

    def write(self, iterator):
        system, root = _file_system(self._path)
        name = None
        out = None
        for row in iterator:
            if out is None:
                system.create_dir(root, recursive=True)
                name = f"part-{uuid.uuid4().hex}.warc.gz"
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            member = zlib.compressobj(4, zlib.DEFLATED, 31)
            out.write(member.compress(encode_record(row)) + member.flush())
        if out is not None:
            out.close()
        return WrittenFile(name)

    def commit(self, messages):
        system, root = _file_system(self._path)
        system.create_dir(root, recursive=True)
        names = [message.name for message in messages if message and message.name]
        with system.open_output_stream(f"{root}/{uuid.uuid4().hex}{_LIST}") as file:
            file.write(json.dumps(names).encode())


class WarcDataSource(DataSource):
    """The format ``warc``, with the option ``path``.

    For reading, ``recordType`` selects types, ``payloads`` can be false, ``groupBytes`` is
    the size of archives per task, and ``pushFilters`` takes filters over from Spark where
    ``spark.sql.python.filterPushdown.enabled`` is set.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def _options(self) -> dict[str, str]:
        return {key.lower(): value for key, value in self.options.items()}

    def reader(self, schema):
        options = self._options()
        # Spark refuses readers that take filters unless the session allows them.
        return (FilteringWarcReader if options.get("pushfilters") == "true" else WarcReader)(options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self._options())


def page_records(
    pages: DataFrame, *, least_bytes: int = 100, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One WARC record per page, in the columns of ``SCHEMA``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is
    a response and the others are revisits that refer to it and carry no payload; smaller
    payloads are always responses. A null html is an empty payload. Repeated rows with the
    smallest id are all responses. A null id counts as larger than all others.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    named = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("bigint").alias("payload_bytes"),
    )
    repeated = (
        named.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
    )
    joined = lookup_join(named, repeated, "payload_digest", rows_column="rows", salt_columns=["id"])
    again = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())

    def record_id(name: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")))

    return joined.select(
        record_id("id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(again, record_id("first")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def page_id(record_id: F.Column) -> F.Column:
    """The page id in a record id written by ``page_records``; null for a page without one."""
    return F.substring_index(record_id, ":", -1).try_cast("bigint")


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (see ``SCHEMA``) as archives below ``path``, one per partition."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select(*COLUMNS).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True, record_type: str | None = None) -> DataFrame:
    """Records of the archives below ``path``, with null payloads if ``payloads`` is false.

    Filters on header columns reach the archives if the session enables
    ``spark.sql.python.filterPushdown.enabled``; ``record_type`` does in any case.
    """
    spark.dataSource.register(WarcDataSource)
    pushed = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    reader = spark.read.format("warc").option("payloads", str(payloads).lower()).option("pushFilters", pushed)
    if record_type:
        reader = reader.option("recordType", record_type)
    return reader.load(path)


def archive_and_reread(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder below the checkpoint folder and read all records back."""
    path = fresh_location(pages.sparkSession, "archives")
    write_archives(page_records(pages), path)
    return read_archives(pages.sparkSession, path)
