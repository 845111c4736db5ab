"""Web pages in WARC archives, found again through a two-level capture index.

Archives hold one gzip member a record. Captures are sorted by URL with the host
reversed ("org,example)/path"), so a site's pages lie together, and written as
compressed blocks of lines. Each index file ends in a sparse directory with the
first key of each block. A lookup searches the directory, then reads one
block and the records' byte ranges, never a whole archive."""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import Workspace, read

BLOCK_LINES = 3000
READ_BYTES = 1 << 26  # of archives, per task
READ_SPAN = 1 << 18  # of an archive, read by the same task
RECORD_ID = "urn:capture:"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, named by a path or by a URI such as file:, hdfs: or s3:."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", folder)
    return fs.FileSystem.from_uri(folder)


def url_key(url: Column) -> Column:
    """``url`` without blanks, tabs, line breaks, scheme, user, port and fragment, its host in lower case and reversed; a null is empty.

    Index lines are split at tabs and line breaks, so no key may hold any."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    url = F.translate(F.coalesce(url, F.lit("")), "\n\r\t ", "")
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2))


def _record(page_id: int | None, url: str, html: str, response: int | None, date: str) -> bytes:
    """A response record, or a revisit record that refers to the capture ``response``."""
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if response is not None else http + payload
    head = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
            "WARC-Target-URI": re.sub(r"\s", "", url or ""), "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if response is not None:
        head |= {"WARC-Refers-To": f"<{RECORD_ID}{response}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """What a record says of its page."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])

    def number(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").removeprefix(RECORD_ID)
        return int(value) if value else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload[:size] if fields["WARC-Type"] == "response" else None}


CAPTURE = "key string, archive string, at long, length long"
PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _write_archive(folder: str, date: str):
    """Writes a partition's pages to an archive and returns their captures. The name is new for
    each attempt of a task, so captures never point into the file of a lost one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for key, *page in zip(*batch.to_pydict().values(), strict=True):
                    record = gzip.compress(_record(*page, date), 6, mtime=0)
                    out.write(record)
                    rows.append((key, name, at, len(record)))
                    at += len(record)
                if rows:
                    yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["key", "archive", "at", "length"])
    return run


def _write_index(folder: str):
    """Writes a partition's sorted captures as compressed blocks and their directory; returns the file and its range of keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, at, directory, lines, last = f"{uuid.uuid4().hex}.index", 0, [], [], ""
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            def flush() -> None:
                nonlocal at
                block = zlib.compress("\n".join(lines).encode())
                directory.append((lines[0].split("\t")[0], at, len(block)))
                out.write(block)
                at += len(block)
                lines.clear()
            for batch in batches:
                for row in zip(*batch.to_pydict().values(), strict=True):
                    last = row[0]
                    lines.append("\t".join(map(str, row)))
                    if len(lines) == BLOCK_LINES:
                        flush()
            if lines:
                flush()
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + len(tail).to_bytes(8, "little"))
        if directory:
            yield pa.record_batch([[directory[0][0]], [last], [name]], ["first", "last", "index"])
    return run


def _look_up(folder: str):
    """Captures of (index, key) rows sorted by both: a search in the file's directory, then in the blocks that may hold the key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, held, lines, keys = None, None, [], []
        for batch in batches:
            found = []
            for index, key in zip(*batch.to_pydict().values(), strict=True):
                if index != name:
                    name, held, file = index, None, store.open_input_file(f"{root}/{index}")
                    size = file.size()
                    tail = int.from_bytes(file.read_at(8, size - 8), "little")
                    directory = json.loads(zlib.decompress(file.read_at(tail, size - 8 - tail)))
                    firsts = [x[0] for x in directory]
                for block in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if block != held:
                        lines = zlib.decompress(file.read_at(directory[block][2], directory[block][1])).decode().split("\n")
                        held, keys = block, [line.split("\t", 1)[0] for line in lines]
                    found += [line.split("\t") for line in lines[bisect_left(keys, key): bisect_right(keys, key)]]
                if len(found) >= BLOCK_LINES:
                    yield captures(found)
                    found = []
            if found:
                yield captures(found)

    def captures(found: list[list[str]]) -> pa.RecordBatch:
        key, archive, at, length = zip(*found, strict=True)
        return pa.record_batch([pa.array(key), pa.array(archive), pa.array(map(int, at), pa.int64()), pa.array(map(int, length), pa.int64())],
                               ["key", "archive", "at", "length"])
    return run


def _read_records(folder: str):
    """The records at (archive, at, length), read by range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name = None
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for archive, at, length in zip(*batch.slice(low, 500).to_pydict().values(), strict=True):
                    if archive != name:
                        name, file = archive, store.open_input_file(f"{root}/{archive}")
                    rows.append(_parse(gzip.decompress(file.read_at(length, at))))
                yield pa.RecordBatch.from_pylist(rows, schema=PAGE_ARROW)
    return run


PAGE_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


class Archive:
    """WARC files and their index in one shared folder."""

    def __init__(self, work: Workspace):
        self.work, self.folder = work, f"{work.root}/archive"
        self.files: list[tuple[str, str, str]] = []
        self.bytes = 0

    def write(self, pages: DataFrame, least_bytes: int = 0, date: str | None = None) -> None:
        """Stores a record for each row of ``pages`` (page_id, url, html, ...); null html is an empty payload.

        Of pages with the same payload of at least ``least_bytes``, the one with the
        largest page_id is stored whole and the others as revisits that refer to it. Of
        several rows with that page_id all are stored whole."""
        date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = pages.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"), "url", "html",
                            F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
        kept = (rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
        rows = rows.join(kept, "digest", "left").select("key", "page_id", "url", "html", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")).alias("response"))
        captures = self.work.keep(rows.mapInArrow(_write_archive(self.folder, date), CAPTURE))
        self.bytes = captures.agg(F.sum("length")).first()[0] or 0
        index = captures.repartitionByRange("key", "archive", "at").sortWithinPartitions("key", "archive", "at")
        # One row for each index file, so as many as there are partitions.
        self.files = sorted(map(tuple, index.mapInArrow(_write_index(self.folder), "first string, last string, index string").collect()))

    def find(self, urls: DataFrame) -> DataFrame:
        """All stored pages of the URLs in ``urls`` (url): PAGE columns, payload null for revisits."""
        files = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("first", "last", "index"), f, strict=True)]) for f in self.files])
        if not self.files:
            return urls.sparkSession.createDataFrame([], PAGE)
        keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
        asked = keys.select("key", F.explode(F.filter(files, lambda f: (f["first"] <= F.col("key")) & (F.col("key") <= f["last"]))).alias("file"))
        captures = (asked.select("file.index", "key").repartition("index").sortWithinPartitions("index", "key")
                    .mapInArrow(_look_up(self.folder), CAPTURE))
        # Captures are small beside the records they stand for, so the number of tasks follows those.
        tasks = max(int(self.work.spark.conf.get("spark.sql.shuffle.partitions")), self.bytes // READ_BYTES)
        return (captures.select("archive", "at", "length").repartition(tasks, "archive", F.floor(F.col("at") / READ_SPAN)).sortWithinPartitions("archive", "at")
                .mapInArrow(_read_records(self.folder), PAGE))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, finds each again by its URL and reports what its record holds."""
    pages = read(spark, data_dir, "pages")
    archive = Archive(Workspace(spark, "warc"))
    archive.write(pages)
    return archive.find(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
