"""Web pages as Zstandard-compressed WARC archives, and a reader for such archives.

An archive starts with a skippable frame that holds a compression dictionary.  Then each
record is one frame of its own, so that a reader decodes one record at a time.

Spark's text sink writes the archives, so that they can go to any storage that Spark knows
and a lost task leaves no half-written file.  It puts a separator after each row; an empty
skippable frame, which every Zstandard reader passes over, serves as one.  The sink names the
files part-*.txt.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.sampling import bounded_sample

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = b"\x50\x2a\x4d\x18" + bytes(4)
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, position long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of pages with page_id, url and html.

    refers_to is the largest page_id with the same payload, null for that page itself and
    for payloads of fewer than least_bytes bytes.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
        .where("n > 1 and largest is not null")
        .drop("n")
    )
    older = F.coalesce(F.col("page_id") < F.col("largest"), F.col("largest").isNotNull())
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(older, F.col("largest")).alias("refers_to")
    )


def trained_dictionary(pages: DataFrame, samples: int = 500, size: int = 1 << 16) -> bytes:
    """A compression dictionary from the beginnings of a few pages; empty if there are too few.

    It changes only how small the archives get.
    """
    drawn = bounded_sample(pages.select("page_id", "html").where("html != ''"), "page_id", samples)
    texts = [x[0].encode() for x in drawn.select(F.substring("html", 1, 1 << 14)).limit(2 * samples).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit with only its HTTP header."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url or name(page_id)[1:-1])
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, records: int = 4096) -> None:
    """Write a record for each row of pages (page_id, url, html) into archives in a new folder.

    A null html is an empty payload.  Of pages with the same payload of at least least_bytes
    bytes, the one with the largest page_id is written in full and the others refer to it.
    Rows that repeat that id are all written in full; rows without an id refer to a page that
    has one.  An archive holds up to `records` records.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = trained_dictionary(pages)
    start = DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary if dictionary else EMPTY_FRAME

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        written, found, size = 0, [], 0
        for batch in batches:
            for row in zip(*(x for x in batch.columns), strict=True):
                # The sink starts a new archive after records + 1 rows, so each begins with `start`.
                if written % records == 0:
                    found.append(start)
                found.append(compressor.compress(record_bytes(*(x.as_py() for x in row), date)))
                written += 1
                size += len(found[-1])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["frame"])
                    found, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["frame"])

    (
        with_revisits(pages, least_bytes)
        .mapInArrow(frames, "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", EMPTY_FRAME.decode())
        .option("maxRecordsPerFile", records + 1)
        .text(folder)
    )


def archive_frames(content: bytes, piece: int = 1 << 13) -> Iterator[tuple[int, bytes, str | None]]:
    """(position, decoded bytes, problem) of each frame but the skippable ones.

    After a damaged or cut-off frame nothing more can be read, as the next one's start is unknown.
    """
    view, at, known = memoryview(content), 0, None
    if content.startswith(DICTIONARY_FRAME):
        data = content[8 : 8 + int.from_bytes(content[4:8], "little")]
        if data.startswith(ZSTD_FRAME):
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        known = zstandard.ZstdCompressionDict(data)
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    while at < len(content):
        if content[at + 1 : at + 4] == EMPTY_FRAME[1:4] and content[at] >> 4 == 5:
            at += 8 + int.from_bytes(content[at + 4 : at + 8], "little")
            continue
        frame, parts, end = decompressor.decompressobj(), [], at
        try:
            while not frame.eof and end < len(content):
                parts.append(frame.decompress(view[end : end + piece]))
                end = min(end + piece, len(content))
        except zstandard.ZstdError:
            yield at, b"".join(parts), "damaged frame"
            return
        if not frame.eof:
            yield at, b"".join(parts), "frame cut off"
            return
        yield at, b"".join(parts), None
        at = end - len(frame.unused_data)


def parsed_record(data: bytes) -> dict:
    """The record's fields as in RECORDS, and its first problem, if any."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = [x.partition(":") for x in lines]
    fields = {k.strip().lower(): v.strip() for k, _, v in pairs}
    found = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
    }
    if not re.fullmatch(r"WARC/1\.\d", version):
        return {"problem": "no WARC version"}
    if not all(colon for _, colon, _ in pairs):
        return found | {"problem": "header line without a colon"}
    missing = [x for x in REQUIRED if x not in fields]
    if missing:
        return found | {"problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not re.fullmatch(r"[0-9]+", length) or rest[int(length) :] != b"\r\n\r\n":
        return found | {"problem": "wrong content-length"}
    payload, size = rest[: int(length)], int(length)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        size = int(stated[1]) if stated else len(payload)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    stated = base64.b32decode(stated).hex() if re.fullmatch(r"[A-Z2-7]{32}", stated) else stated.lower() or None
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": size, "payload_digest": stated}
    digest = hashlib.sha1(payload).hexdigest()
    wrong = "wrong payload length" if size != len(payload) else "wrong payload digest" if stated not in (None, digest) else None
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload, "problem": wrong}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder (see RECORDS), one row each.

    Length and digest (SHA-1, as lower-case hex) are those of the full payload, also for
    revisits, which carry none.  Records whose header or lengths are wrong have a `problem`.
    An archive is held in memory by one task, so it should be well below two gigabytes.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"position": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(x.split()[0], kinds.get(x.split()[0], pa.string())) for x in RECORDS.split(", ")])
        found, size = [], 0
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                for position, data, problem in archive_frames(content.as_py()):
                    record = {"problem": problem} if problem else parsed_record(data)
                    found.append({"archive": path.as_py(), "position": position} | record)
                    size += len(data)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(records, RECORDS)
