"""Web archives in Zstandard-compressed WARC files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by one
frame per record. Tasks write and read archives record by record, through the file
system that the folder's URI names.
"""

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.shared import stored

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


class DamagedArchive(ValueError):
    """An archive that does not hold what its headers say."""


def train(pages: DataFrame, samples: int = 500, size: int = 32_768) -> bytes:
    """A dictionary from the first 16 KB of about `samples` pages (at most twice as many), chosen by hash.

    Too few or too uniform pages give none: b"".
    """
    every = max(1, pages.count() // samples)
    chosen = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select(F.substring("html", 1, 16_384))
    texts = [row[0].encode() for row in chosen.limit(2 * samples).collect() if row[0]]
    try:
        return zstandard.train_dictionary(size, texts, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, html: str | None, first: int | None, digest: str, date: str) -> bytes:
    """The WARC record of one page: a response, or a revisit of the page `first`."""
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    address = (url or f"urn:page:{page_id}").replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({} if first is None else {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": SAME_PAYLOAD}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def fields_of(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line, and the header fields by lower-case name."""
    first, *lines = head.decode("utf-8").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(data: bytes) -> dict:
    """The columns of RECORDS from one record, after checking its headers, lengths and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, fields = fields_of(head)
    size = int(fields.get("content-length", -1))
    if not found or not version.startswith("WARC/1.") or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise DamagedArchive(f"a record's version, header or length is wrong: {data[:200]!r}")
    http, found, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(fields_of(http)[1].get("content-length", -1))
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha256:")
    whole = kind == "response" and len(payload) == length and hashlib.sha256(payload).hexdigest() == digest
    if not found or not (whole or (kind == "revisit" and not payload and "warc-refers-to" in fields)):
        raise DamagedArchive(f"the payload of {fields.get('warc-record-id')} is not what its header says")
    number = {name: fields[name].strip("<>").rpartition(":")[2] for name in ("warc-record-id", "warc-refers-to") if name in fields}
    return {
        "page_id": int(number["warc-record-id"]) if number["warc-record-id"] else None,
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": int(number["warc-refers-to"]) if kind == "revisit" else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }


def records(stream: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one frame each, read in chunks."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<I", data[4:])[0])
        if content.startswith(ZSTD_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(chunk):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(chunk)):
                raise DamagedArchive("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write(
    pages: DataFrame, folder: str, archive_bytes: int = 64 << 20, least: int = 100, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per page to new archives in `folder`; returns their paths (archive, records).

    Of pages with the same payload of at least `least` bytes, the one with the smallest
    page_id is stored and the others refer to it. pages needs page_id, url and html; a
    null html is an empty payload. A task closes an archive after archive_bytes of
    records. It writes under a name of its own and renames when done, so a task that
    is run again replaces its archives by equal ones.
    """
    dictionary = train(pages)
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    large = stored(digests.filter(F.col("size") >= least).select("page_id", F.unhex("digest").alias("digest")), "payloads")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = large.join(firsts, "digest").filter("page_id > first").select(F.col("page_id").alias("again"), "first").distinct()

    def archives(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        made, out, size, count = [], None, 0, 0

        def close() -> None:
            out.close()
            system.move(unfinished, path)
            made.append((path, count))

        for batch in rows:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{base}/part-{task.partitionId():05d}-{len(made):05d}.warc.zst"
                    unfinished = f"{path}.{task.taskAttemptId()}"
                    out, size, count = system.open_output_stream(unfinished, compression=None), 0, 0
                    if dictionary:
                        content = zstandard.ZstdCompressor().compress(dictionary)
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                data = record(row["page_id"], row["url"], row["html"], row["first"], row["digest"], date)
                out.write(packer.compress(data))
                size, count = size + len(data), count + 1
                if size >= archive_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pydict(
            {"archive": pa.array([p for p, _ in made], pa.string()), "records": pa.array([n for _, n in made], pa.int64())}
        )

    rows = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest")).join(
        again, F.col("page_id") == F.col("again"), "left"
    )
    return stored(rows.drop("again").mapInArrow(archives, "archive string, records long"), "archives")


def read(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that the column `archive` lists, with the columns of RECORDS.

    The payload of a revisit is empty; its length and digest are those of the page it
    refers to. A damaged archive fails the job with DamagedArchive.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in rows:
            for path in batch.column("archive").to_pylist():
                with system.open_input_stream(path, compression=None) as stream:
                    some, size = [], 0
                    for data in records(stream):
                        some.append(parse(data))
                        size += len(data)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(some, schema)
                            some, size = [], 0
                    yield pa.RecordBatch.from_pylist(some, schema)

    parts = max(1, archives.count())
    return archives.select("archive").repartition(parts, "archive").mapInArrow(batches, RECORDS)
