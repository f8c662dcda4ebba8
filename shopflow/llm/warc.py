"""Web archives (WARC 1.1, one gzip member for each record) with an index.

Writing yields the index: archive file, offset, length, URL and payload digest of each
record. Reading starts from any selection of index rows: neighbouring byte ranges of a
file are joined into few large reads, and records are cut out of those. Records whose
payload another page already holds are written as short revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import settled

INDEX = ("page_id long, url string, file string, offset long, length long, "
         "payload_digest string, record_type string")
READ = ("page_id long, url string, payload string, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long")
#: Bytes of an archive that one task reads as a whole, and the largest gap read over.
REGION, GAP = 16 << 20, 64 << 10
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}')}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool) -> tuple[bytes, str]:
    """A compressed record, and its payload digest. A revisit record holds the HTTP header
    only, whose Content-Length still tells the full size."""
    sha1 = digest(payload)
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload)) + (b"" if revisit else payload)
    uri = UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else "about:blank"
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": record_id(page_id, sha1), "WARC-Target-URI": uri,
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{sha1}",
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block)), "Page-ID": "" if page_id is None else str(page_id)}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": record_id(refers_to, sha1), "Refers-To-Page-ID": str(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush(), sha1


def parse_record(packed: bytes) -> tuple:
    """The columns READ of one compressed record."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return (number("Page-ID"), fields["WARC-Target-URI"], None, size,
                fields["WARC-Payload-Digest"][5:], "revisit", number("Refers-To-Page-ID"))
    return (number("Page-ID"), fields["WARC-Target-URI"], payload.decode(), len(payload),
            digest(payload), "response", None)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``, a URI
    or path that all executors share, and return the index.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    largest page_id is the response, the others revisit it; rows that repeat that page_id
    are responses too. Null html is an empty payload; a null page_id counts as smallest.
    A file name is never used twice, so a task that runs again leaves no torn archive:
    the index names only files of tasks that ended well.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    shared = (pages.where(F.octet_length("html") >= least_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    plan = pages.join(shared, "sha1", "left").select(
        "page_id", "url", "html", F.when(revisit, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                revisits = row["refers_to"] is not None
                packed, sha1 = write_record(row["page_id"], row["url"], row["html"].encode(),
                                            row["refers_to"], revisits)
                out.write(packed)
                rows.append((row["page_id"], row["url"], name, at, len(packed), sha1,
                             "revisit" if revisits else "response"))
                at += len(packed)
            yield table(rows, INDEX)
        if out:
            out.close()

    return settled(plan.mapInArrow(write, INDEX))


def table(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of long and string columns."""
    names, kinds = zip(*(part.split() for part in ddl.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names=list(names))


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, as columns READ. Each region of a file
    is read by one task, in order, by as few reads as its gaps allow."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            ranges = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            first = 0
            while first < len(ranges):
                name, start, length = ranges[first]
                end, last = start + length, first + 1
                while (last < len(ranges) and ranges[last][0] == name
                       and ranges[last][1] - end <= GAP and ranges[last][1] - start < REGION):
                    end = max(end, ranges[last][1] + ranges[last][2])
                    last += 1
                with files.open_input_file(f"{root}/{name}") as source:
                    data = source.read_at(end - start, start)
                for at in range(first, last, 500):
                    rows = [parse_record(data[o - start:o - start + n])
                            for _, o, n in ranges[at:min(last, at + 500)]]
                    if not with_payload:
                        rows = [(*row[:2], None, *row[3:]) for row in rows]
                    yield table(rows, READ)
                first = last

    region = F.floor(F.col("offset") / REGION)
    return (index.select("file", "offset", "length").repartition("file", region)
            .sortWithinPartitions("file", "offset").mapInArrow(read, READ))
