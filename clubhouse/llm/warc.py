"""Web archives (WARC) with a two-level capture index.

Pages are sorted by capture key: the address with its host reversed, then the page id. Each
task writes one archive file in that order, an index of compressed blocks with one line per
record, and a sparse directory with one line per block. To find a capture, a binary search in
the directory names the block, a second one in the block the record, and both are read as byte
ranges of their files.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.session import new_output_dir
from clubhouse.sources.tables import settled

_HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_LINES_PER_BLOCK = 3000
_BYTES_PER_READ = 8 << 20
_PAGE_NAME = "urn:x-page:"


def capture_key(url: Column, page_id: Column) -> Column:
    """``org,example,www)/path 00000000000000000042``: pages of one host and domain sort together."""
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.")), ",")
    rest = F.regexp_replace(url, _HOST + r"(:\d*)?", "")
    return F.concat(host, F.lit(")"), rest, F.lit(" "), F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("")))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with its HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_PAGE_NAME}{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{_PAGE_NAME}{refers_to}>",
        ]
    content = http if refers_to is not None else http + payload
    lines.append(f"Content-Length: {len(content)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n") + packer.flush()


@dataclass(frozen=True)
class Record:
    page_id: int | None
    payload_bytes: int
    digest: str
    kind: str
    refers_to: int | None
    payload: bytes | None


def parse(member: bytes) -> Record:
    """Read one record back. The digest and size of a response are those of the payload found."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda field: int(text) if (text := fields.get(field, "").strip("<>").removeprefix(_PAGE_NAME)) else None
    kind = fields["WARC-Type"]
    if kind == "response":
        return Record(page("WARC-Record-ID"), len(payload), payload_digest(payload), kind, None, payload)
    size = int(http.decode().rpartition("Content-Length: ")[2])
    return Record(page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, page("WARC-Refers-To"), None)


class _Part:
    """The three files of one task: ``.warc.gz``, ``.idx.gz`` (blocks) and ``.dir`` (directory)."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.path = path
        self.archive, self.index = store.open_output_stream(f"{path}.warc.gz", compression=None), store.open_output_stream(f"{path}.idx.gz", compression=None)
        self.store, self.lines, self.directory, self.first_key = store, [], [], None

    def add(self, key: str, member: bytes) -> None:
        self.first_key = key if self.first_key is None else self.first_key
        self.lines.append([key, self.archive.tell(), len(member)])
        self.archive.write(member)
        if len(self.lines) == _LINES_PER_BLOCK:
            self._end_block()

    def _end_block(self) -> None:
        if self.lines:
            block = zlib.compress(json.dumps(self.lines).encode())
            self.directory.append([self.lines[0][0], self.index.tell(), len(block)])
            self.index.write(block)
            self.lines = []

    def close(self) -> None:
        self._end_block()
        self.archive.close()
        self.index.close()
        with self.store.open_output_stream(f"{self.path}.dir", compression=None) as file:
            file.write(json.dumps(self.directory).encode())


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``.

    Returns ``first_key``, ``path`` of every part. Of pages with equal payloads of at least
    ``least_bytes`` the one with the largest id becomes a response and the others revisits of
    it. A null html is an empty payload. Rows that repeat an id and payload are alike in kind;
    a page without an id is a revisit if a page with one has its payload.

    File names hold the task attempt, so a repeated task never writes into a file that another
    one has left; only the parts returned count. ``folder`` can be on any storage that pyarrow
    and all executors reach.
    """
    whole = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keyed = whole.withColumn("key", capture_key(F.col("url"), F.col("page_id")))
    seen = keyed.select("key", "page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("bytes")).where(F.col("bytes") >= least_bytes)
    kept = seen.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1 and refers_to is not null")
    revisits = seen.join(kept, "digest").where("page_id is null or page_id < refers_to").select("key", "digest", "refers_to")
    # A revisit's target travels as a row of its own that sorts before the page's row, so that
    # the pages themselves are shuffled once.
    rows = keyed.withColumn("digest", F.sha1("payload")).unionByName(revisits, allowMissingColumns=True)
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "digest", F.col("refers_to").desc_nulls_last())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        part, target, target_of = None, None, None
        for batch in batches:
            for page_id, url, payload, key, digest, refers_to in batch[["page_id", "url", "payload", "key", "digest", "refers_to"]].astype(object).itertuples(index=False):
                if payload is None:
                    target, target_of = int(refers_to), (key, digest)
                    continue
                part = part or _Part(store, f"{path}/part-{task.partitionId():06d}-{task.taskAttemptId()}")
                page_id = None if pd.isna(page_id) else int(page_id)
                part.add(key, record(page_id, url, payload, target if target_of == (key, digest) else None, date))
        if part:
            part.close()
            yield pd.DataFrame({"first_key": [part.first_key], "path": [part.path]})

    return settled(ordered.mapInPandas(write, "first_key string, path string"), "archive-parts")


def _ranges(entries: list[list]) -> Iterator[list[list]]:
    """Runs of entries that lie next to each other in their file, up to a few megabytes."""
    run: list[list] = []
    for entry in sorted(entries, key=lambda e: e[1]):
        if run and (run[-1][1] + run[-1][2] != entry[1] or entry[1] + entry[2] - run[0][1] > _BYTES_PER_READ):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def _find(keys: list[str], directory: list[list], index) -> Iterator[list]:
    """The index entries of sorted ``keys``; every block is read once at most."""
    firsts = [line[0] for line in directory]
    held, entries, names = None, [], []
    for key in keys:
        # Entries of one key can begin at the end of the block before.
        for block in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
            if block != held:
                entries = json.loads(zlib.decompress(index.read_at(directory[block][2], directory[block][1])))
                held, names = block, [entry[0] for entry in entries]
            yield from entries[bisect_left(names, key) : bisect_right(names, key)]


def read_captures(keys: DataFrame, parts: DataFrame, folder: str) -> DataFrame:
    """The records of the capture keys in ``keys`` (one column ``key``), looked up in the index.

    Returns ``key``, ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits). A key is looked up once however often it
    is given; unknown ones give no row. The list of parts, one per writing task, is sent to all
    tasks.
    """
    known = sorted((row.first_key, row.path) for row in parts.collect())
    firsts = [first for first, _ in known]

    @F.pandas_udf("int")
    def part_of(names: pd.Series) -> pd.Series:
        return names.map(lambda name: bisect_right(firsts, name) - 1).astype("int32")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, rows in groupby(batch.itertuples(index=False), key=lambda row: row.part):
                path = known[part][1]
                with store.open_input_stream(f"{path}.dir", compression=None) as file:
                    directory = json.loads(file.read())
                with store.open_input_file(f"{path}.idx.gz") as index:
                    entries = list(_find([row.key for row in rows], directory, index))
                with store.open_input_file(f"{path}.warc.gz") as archive:
                    for run in _ranges(entries):
                        first = run[0][1]
                        data = archive.read_at(run[-1][1] + run[-1][2] - first, first)
                        found = [parse(data[at - first : at - first + size]) for _, at, size in run]
                        yield pd.DataFrame({
                            "key": [entry[0] for entry in run],
                            "page_id": pd.array([r.page_id for r in found], "Int64"),
                            "payload_bytes": [r.payload_bytes for r in found],
                            "payload_digest": [r.digest for r in found],
                            "record_type": [r.kind for r in found],
                            "refers_to": pd.array([r.refers_to for r in found], "Int64"),
                            "payload": [r.payload for r in found],
                        })

    asked = keys.select("key").distinct().withColumn("part", part_of("key")).where("part >= 0")
    # Keys are small and pages are not: as many tasks read as wrote, however few bytes the keys have.
    ordered = asked.repartitionByRange(max(len(known), 1), "part", "key").sortWithinPartitions("part", "key")
    return ordered.mapInPandas(
        read, "key string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` in a new folder below ``spark.checkpoint.dir`` and read them back."""
    folder = new_output_dir(pages.sparkSession, "warc")
    parts = write_archive(pages, folder)
    return read_captures(pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key")), parts, folder).drop("key")
