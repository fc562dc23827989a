"""Web archives in Zstandard: writing and reading WARC records.

An archive begins with its compression dictionary in a skippable frame, followed by one frame
per record. The writer fills archives of a bounded size in Spark tasks and saves them through
Spark's text writer, so they can lie in any store that Spark reaches. That writer ends each row
with a separator; an empty skippable frame serves as one, which every reader passes over.
"""
from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
END_OF_ARCHIVE = "P*M\x18\x00\x00\x00\x00"  # the skippable frame 0x184D2A50 with no content
_LINE = "\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response with its payload, or a revisit that only has the HTTP header."""
    http = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: {len(payload)}{_LINE}{_LINE}"
    block = http.encode() + (b"" if revisit else payload)
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields[2:2] = [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = f"WARC/1.1{_LINE}" + "".join(f"{k}: {v}{_LINE}" for k, v in fields) + _LINE
    return head.encode() + block + (_LINE * 2).encode()


def make_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on the first records, or none where they are too few or too short."""
    try:
        return zstandard.train_dictionary(1 << 15, [r[: 1 << 15] for r in records])
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 8 << 20, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``page_id``, ``url``, ``html``, ``refers_to``, ``revisit``.

    ``path`` is a new folder. An archive ends once its frames reach ``archive_bytes``; a longer
    record has an archive to itself. Null html is an empty payload.
    """

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[bytes] = []
        archive, packer = bytearray(), None

        def begin() -> None:
            nonlocal packer
            dictionary = make_dictionary(waiting)
            packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            if dictionary:
                raw = dictionary.as_bytes()
                archive.extend(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            for record in waiting:
                archive.extend(packer.compress(record))
            waiting.clear()

        for frame in frames:
            for page_id, url, html, refers_to, revisit in frame.astype(object).itertuples(index=False):
                number = lambda v: None if pd.isna(v) else int(v)
                record = make_record(number(page_id), url, (html or "").encode("utf-8", "replace"), number(refers_to), bool(revisit), date)
                if packer is None:
                    waiting.append(record)
                    if len(waiting) >= 64 or sum(map(len, waiting)) >= archive_bytes:
                        begin()
                else:
                    archive.extend(packer.compress(record))
                if len(archive) >= archive_bytes:
                    yield pd.DataFrame({"archive": [bytes(archive)]})
                    archive.clear()
                    packer = None
        if waiting:
            begin()
        if archive:
            yield pd.DataFrame({"archive": [bytes(archive)]})

    rows = pages.select("page_id", "url", "html", F.col("refers_to").cast("string"), "revisit").withColumn("page_id", F.col("page_id").cast("string"))
    archives = rows.mapInPandas(fill, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("lineSep", END_OF_ARCHIVE).option("maxRecordsPerFile", 1).text(path)


def frames_of(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame, decoded with the dictionary of the leading frame."""
    view, at, dictionary = memoryview(archive), 0, None
    decoder = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError("a skippable frame is cut short")
            if magic == DICTIONARY_FRAME and at == 0:
                raw = bytes(view[8 : 8 + size])
                if raw[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
                decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("a record's frame is cut short")
            piece = view[at : at + (1 << 14)]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def check_digest(payload: bytes, labelled: str) -> None:
    """Raise ValueError if a digest such as ``sha1:...``, in base32 or hex, is not the payload's.

    Digests of an algorithm not known here are passed over.
    """
    name, _, value = labelled.partition(":")
    if (name := name.strip().lower().replace("-", "")) in {"md5", "sha1", "sha256", "sha512"}:
        raw = hashlib.new(name, payload).digest()
        if value.strip().upper().rstrip("=") not in {base64.b32encode(raw).decode().rstrip("="), raw.hex().upper()}:
            raise ValueError("the payload differs from its digest")


def parse_record(record: bytes) -> dict[str, object]:
    """The columns of :func:`read_archives` for a valid record of any type.

    Raises ValueError if the version, a mandatory field, the block's length or the payload's
    digest is wrong. HTTP lengths are not compared: servers state wrong ones, and archives keep
    shortened or decoded pages.
    """
    head, blank, rest = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode()).split(_LINE)
    if not blank or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("not a WARC record")
    fields: dict[str, str] = {}
    for key, _, value in (line.partition(":") for line in lines[1:]):
        key, value = key.strip().lower(), value.strip()
        fields[key] = f"{fields[key]}, {value}" if key in fields else value
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing fields: {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block is not {size} bytes long")
    kind, http, payload = fields["warc-type"].lower(), None, rest[:size]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, *after = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
        http, payload = http.decode("latin-1"), after[0] if after else b""
    # A digest may be that of the page before it was sent in chunks, or of all segments together.
    whole = "warc-segment-number" not in fields and not re.search(r"(?im)^transfer-encoding:.*chunked", http or "")
    if kind in {"response", "resource"} and whole and "warc-payload-digest" in fields:
        check_digest(payload, fields["warc-payload-digest"])
    return {
        "record_id": fields["warc-record-id"], "record_type": kind, "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
        "fields": fields, "http_head": http, "payload": None if kind == "revisit" else payload,
    }


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """One row per record of all archives in a folder. A damaged archive raises an error.

    Columns: ``record_id``, ``record_type``, ``url``, ``date``, ``fields`` (all WARC fields by
    lower-case name; values of a repeated one are joined by commas), ``http_head`` (status line and
    HTTP headers, null if the record has none) and ``payload``, as it was sent. A revisit has a
    null payload; that of the record it refers to is the same.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["content"]:
                rows, size = [], 0
                for record in frames_of(archive):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= batch_bytes:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(
        read, "record_id string, record_type string, url string, date string, fields map<string,string>, http_head string, payload binary"
    )


def with_revisits(pages: DataFrame, least_bytes: int = 0, spread: int = 32) -> DataFrame:
    """Add ``refers_to`` and ``revisit``: of equal payloads of at least ``least_bytes`` bytes the
    smallest ``page_id`` is the response, the others revisit it. Copies of one payload are dealt
    over ``spread`` tasks."""
    body = F.coalesce("html", F.lit("")).cast("binary")
    code = F.sha1(body)
    first = (
        pages.where(F.length(body) >= least_bytes).groupBy(code.alias("f_code"))
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
        .select("f_code", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("f_part"))
    )
    part = F.pmod(F.xxhash64("page_id"), F.lit(spread)).cast("int")
    joined = pages.select("page_id", "url", "html", code.alias("code"), part.alias("part")).join(
        first, (F.col("code") == F.col("f_code")) & (F.col("part") == F.col("f_part")), "left"
    )
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return joined.select("page_id", "url", "html", F.when(revisit, F.col("refers_to")).alias("refers_to"), revisit.alias("revisit"))
