"""Web archives in dictionary-compressed WARC files (.warc.zst).

A file starts with a skippable frame that holds a Zstandard dictionary built
from the file's own first records. Each record is a frame of its own that uses
the dictionary, so a reader can start at any record.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.archive_files import read_file, read_files, write_file, written_files
from tallyspark.llm.tables import read_table

#: Magic number of the skippable frame that carries the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Records that a dictionary is built from, and what a file may hold, in bytes.
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 32 << 20

#: Shorter payloads are stored again instead of being referred to.
LEAST_REVISIT_BYTES = 100
#: WARC 1.1 profile for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Date of all records: the pages carry none, and reruns shall write the same.
RECORD_DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str) -> bytes:
    """One WARC/1.1 record; a revisit, which refers to a page, carries the headers only."""
    # Header values are one line each.
    target = url if url.isprintable() and " " not in url else "".join(
        c if c.isprintable() and c != " " else "%{:02X}".format(ord(c)) for c in url)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {RECORD_DATE}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             f"X-Page-Id: {page_id}", f"X-Payload-Length: {len(payload)}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode()
    if refers_to:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}",
                  f"X-Refers-To-Page-Id: {refers_to}"]
    else:
        block += payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``records``, or their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:].rjust(8, b"\0"),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_archives(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sample: list[bytes] = []
    sampled = 0
    packer, content, n_records = None, bytearray(), 0

    def start() -> None:
        nonlocal packer, content, sampled
        words = build_dictionary(sample)
        data = words.as_bytes()
        content = bytearray(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
        for record in sample:
            content.extend(packer.compress(record))
        sample.clear()
        sampled = 0

    def finish() -> pd.DataFrame:
        nonlocal packer, n_records
        path = write_file(folder, ".warc.zst", bytes(content))
        row = pd.DataFrame({"path": [path], "n_records": [n_records]})
        packer, n_records = None, 0
        return row

    for batch in batches:
        for page_id, url, html, digest, refers_to in zip(
                batch["page_id"], batch["url"], batch["html"], batch["digest"], batch["refers_to"]):
            record = warc_record(page_id, url, html.encode(), digest, refers_to)
            n_records += 1
            if packer is None:
                sample.append(record)
                sampled += len(record)
                if sampled >= SAMPLE_BYTES:
                    start()
            else:
                content.extend(packer.compress(record))
            if packer is not None and len(content) >= FILE_BYTES:
                yield finish()
    if sample:
        start()
    if packer is not None:
        yield finish()


def write_warc(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (page_id, url, html); returns the manifest (path, n_records).

    Of the pages with one payload of at least 100 bytes, that with the smallest
    id is stored as a response and the others as revisits that refer to it.
    Null html and url count as empty. A page without an id is a response. Repeated rows are records of their own: those of
    the smallest id are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                         F.sha2(html, 256).alias("digest"))
    firsts = (sized.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id")))
    # Ids travel as text, empty where there is none: a missing one would turn its batch's numbers into doubles.
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    records = sized.join(firsts, "digest", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html", "digest",
        F.coalesce(refers_to.cast("string"), F.lit("")).alias("refers_to"))
    return written_files(records, "warc", "path string, n_records long", _write_archives)


def archive_records(content: bytes) -> Iterator[bytes]:
    """The records of one .warc.zst file."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    rest = memoryview(content)[8 + size:]
    while len(rest):
        frame = reader.decompressobj()
        record = frame.decompress(rest)
        if not frame.eof:
            raise ValueError("the archive ends inside a record")
        yield record
        rest = rest[len(rest) - len(frame.unused_data):]


def _read_archive(path: str) -> Iterator[pd.DataFrame]:
    rows = []
    size = 0
    for record in archive_records(read_file(path)):
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        kind = fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of page {fields['X-Page-Id']} doesn't match its digest")
        rows.append((fields["X-Page-Id"] or None, fields["WARC-Target-URI"], int(fields["X-Payload-Length"]),
                     digest, kind, fields.get("X-Refers-To-Page-Id"),
                     payload.decode() if kind == "response" else None))
        size += len(payload)
        if size > 8 << 20:
            yield _frame(rows)
            rows, size = [], 0
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                       "refers_to", "html"])


def read_warc(manifest: DataFrame) -> DataFrame:
    """The records of the listed archives, with payloads checked against their digests.

    A revisit has a null ``html``: its payload is that of page ``refers_to``.
    """
    records = read_files(manifest, "page_id string, url string, payload_bytes long, payload_digest string, "
                         "record_type string, refers_to string, html string", _read_archive)
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every row of ``pages`` and lists the records read back."""
    return read_warc(write_warc(read_table(spark, tables_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
