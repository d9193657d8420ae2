"""Web archives with an index: write records, then read selected ones back by byte ranges.

Each task writes its pages to archives of its own, every record as a gzip
member that can be read alone.  The index has one row per record: file,
offset, length, address and payload digest.  A reader sorts the selected index
rows by file and offset and joins neighbouring ranges into one read.

Archive names are new for each attempt of a task and only the index of a
finished attempt is kept, so a lost executor leaves at most unused files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.textscan import text_slices
from quillstat.session import materialize, ship_package, work_dir
from quillstat.sources.tables import read_table

#: Shorter payloads are always stored whole.
MIN_REVISIT_BYTES = 100
#: Ranges closer than this are fetched together, up to the size of one read.
MAX_GAP_BYTES, MAX_READ_BYTES = 64 << 10, 8 << 20
ARCHIVE_BYTES = 1 << 30
#: Compressed records read by one task.
TASK_BYTES = 4 << 20

INDEX_TYPE = ("page_id long, url string, file string, offset long, length long, "
              "payload_digest string, payload_bytes long, record_type string, refers_to long")


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a folder given as a plain path or an address."""
    if "://" in path or path.startswith("file:"):
        return pafs.FileSystem.from_uri(
            "file://" + path[5:].replace("//", "") if path.startswith("file:") else path)
    return pafs.LocalFileSystem(), path


def record_bytes(kind: str, url: str | None, page_id: int | None, refers_to: int | None, digest: str,
                 size: int, payload: bytes) -> bytes:
    """One compressed WARC/1.1 record; a revisit names the page that holds its payload."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
             f"X-Payload-Length: {size}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + payload + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _page_number(record_id: str | None) -> int | None:
    """The page in ``<urn:page:N>``; none if the record or its number is missing."""
    number = (record_id or "<urn:page:>")[10:-1]
    return int(number) if number else None


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes = [], []
        for _, data, bounds in text_slices(batch.column("html")):
            for a, b in zip(bounds[:-1], bounds[1:]):
                digests.append(hashlib.sha256(data[a:b]).hexdigest())
                sizes.append(int(b - a))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(digests, pa.string()), pa.array(sizes, pa.int64())],
            names=[*batch.schema.names, "payload_digest", "payload_bytes"])


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        stream, name, offset = None, None, 0
        try:
            for batch in batches:
                rows = []
                for r in batch.to_pylist():
                    if stream is None or offset >= ARCHIVE_BYTES:
                        if stream is not None:
                            stream.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        stream = store.open_output_stream(f"{base}/{name}", compression=None)
                    payload = (r["html"] or "").encode() if r["refers_to"] is None else b""
                    kind = "response" if r["refers_to"] is None else "revisit"
                    member = record_bytes(kind, r["url"], r["page_id"], r["refers_to"],
                                          r["payload_digest"], r["payload_bytes"], payload)
                    stream.write(member)
                    rows.append({"page_id": r["page_id"], "url": r["url"], "file": name,
                                 "offset": offset, "length": len(member),
                                 "payload_digest": r["payload_digest"],
                                 "payload_bytes": r["payload_bytes"], "record_type": kind,
                                 "refers_to": r["refers_to"]})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_SCHEMA)
        finally:
            if stream is not None:
                stream.close()

    return write


_INDEX_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
    ("length", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("record_type", pa.string()), ("refers_to", pa.int64())])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and return the written index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the smallest page_id holds the payload and the others refer to it.  Null
    html is an empty payload, a null url or page_id leaves its value out, and rows that
    repeat a page_id with an equal payload are all responses if that id is the
    smallest.  An empty table writes no archive and gives an empty index.
    """
    spark = pages.sparkSession
    ship_package(spark)
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _digest, "page_id long, url string, html string, payload_digest string, payload_bytes long")
    # Written first, so the join below has a plain exchange on both sides and a
    # payload shared by many pages can be split over several tasks.
    first = materialize(
        digested.select("payload_digest", "payload_bytes", "page_id")
        .where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page"))
        .where("first_page < last_page").drop("last_page"), "first-pages")
    decided = digested.join(first, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", "payload_bytes",
        F.when(F.col("first_page") < F.col("page_id"), F.col("first_page")).alias("refers_to"))
    return materialize(decided.mapInArrow(_writer(folder), INDEX_TYPE), "archive-index")


def coalesced(ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Join sorted (offset, length) ranges: start, end and number of ranges of each read."""
    reads = []
    for offset, length in ranges:
        if reads and offset - reads[-1][1] <= MAX_GAP_BYTES and offset + length - reads[-1][0] <= MAX_READ_BYTES:
            start, end, count = reads[-1]
            reads[-1] = (start, max(end, offset + length), count + 1)
        else:
            reads.append((offset, offset + length, 1))
    return reads


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        source, name = None, None
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                if rows[at]["file"] != name:
                    name = rows[at]["file"]
                    source = store.open_input_file(f"{base}/{name}")
                until = at
                while until < len(rows) and rows[until]["file"] == name:
                    until += 1
                for start, end, count in coalesced([(r["offset"], r["length"]) for r in rows[at:until]]):
                    chunk = source.read_at(end - start, start)
                    out = []
                    for r in rows[at:at + count]:
                        begin = r["offset"] - start
                        fields, payload = parse_record(chunk[begin:begin + r["length"]])
                        refers = fields.get("WARC-Refers-To")
                        out.append({
                            "page_id": _page_number(fields["WARC-Record-ID"]),
                            "url": fields.get("WARC-Target-URI"),
                            "payload_bytes": int(fields["X-Payload-Length"]),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page_number(refers),
                            "intact": refers is not None or hashlib.sha256(payload).hexdigest()
                            == fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "html": payload.decode() if refers is None else None})
                    at += count
                    yield pa.RecordBatch.from_pylist(out, schema=_RECORD_SCHEMA)

    return read


_RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("intact", pa.bool_()), ("html", pa.string())])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of the given index rows: fields, ``html`` and ``intact``.

    ``html`` is null for revisits; ``intact`` tells whether the payload read
    has the digest that its record states.  An empty selection reads nothing.
    """
    # Index rows are small, but the tasks read what they point at.
    size = index.agg(F.sum("length")).first()[0] or 0
    spread = (index.select("file", "offset", "length")
              .repartitionByRange(1 + size // TASK_BYTES, "file", "offset")
              .sortWithinPartitions("file", "offset"))
    return spread.mapInArrow(
        _reader(folder), "page_id long, url string, payload_bytes long, payload_digest string, "
                         "record_type string, refers_to long, intact boolean, html string")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read all records back, and report what each record holds."""
    target = f"{work_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex[:12]}"
    index = write_archives(read_table(spark, folder, "pages"), target)
    return read_records(index, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
