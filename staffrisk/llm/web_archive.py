"""Writing web pages to WARC archives and putting archived segments together again."""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.llm.rows import map_rows
from staffrisk.session import materialize, scratch_path

LEAST_REVISIT_BYTES = 1000  # smaller payloads are stored each time
SEGMENT_CHARS = 16_384  # a longer record goes on in continuation records
CHUNK_CHARS = 4_096
RECORDS_PER_FILE = 5_000  # an archive is read as one value, so it must stay small
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzipped archives in ``folder``.

    The payload is the html in UTF-8, sent in chunks; a null html is empty. Of equal
    payloads of at least 1,000 bytes the page with the largest id holds the response
    and the others are revisits that refer to it. Long records are cut into segments.

    Spark's text writer stores the records, so ``folder`` can be on any file system.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    known = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"),
                         F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
    repeated = materialize(known.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                           .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = known.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "bytes", "digest",
        F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"),
        F.monotonically_increasing_id().alias("serial"))

    def records(source):
        for row in source:
            yield from ((record,) for record in page_records(*row))

    (map_rows(rows, records, "value string").write.option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def page_records(page_id, url, html, size, digest, refers_to, serial) -> Iterator[str]:
    """The record of a page, in segments if it is long, each without its last line feed."""
    record_id = f"<urn:x-page:{'' if page_id is None else page_id}#{serial}>"
    labels = {"WARC-Target-URI": url or "", "WARC-Payload-Digest":
              "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        labels |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": PROFILE}
        yield record("revisit", record_id, labels, f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n")
        return
    chunks = [html[at : at + CHUNK_CHARS] for at in range(0, len(html), CHUNK_CHARS)] + [""]
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + "".join(
        f"{len(chunk.encode()):x}\r\n{chunk}\r\n" for chunk in chunks)
    if len(block) <= SEGMENT_CHARS:
        yield record("response", record_id, labels, block)
        return
    parts = [block[at : at + SEGMENT_CHARS] for at in range(0, len(block), SEGMENT_CHARS)]
    yield record("response", record_id, labels | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        labels = {"WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number}
        if number == len(parts):
            labels["WARC-Segment-Total-Length"] = len(block.encode())
        yield record("continuation", f"{record_id[:-1]}/{number}>", labels, part)


def record(kind: str, record_id: str, labels: dict, block: str) -> str:
    labels = {"WARC-Type": kind, "WARC-Record-ID": record_id, **labels, "Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "".join(f"{k}: {one_line(str(v))}\r\n" for k, v in labels.items()) + f"\r\n{block}\r\n\r"


def one_line(value: str) -> str:
    return " ".join(value.split())


def parse_records(archive: bytes) -> Iterator[tuple[dict, bytes]]:
    """(header fields by lower-case name, block) of each record of a gzipped archive."""
    with gzip.open(io.BytesIO(archive)) as lines:
        while line := lines.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, lines.read(int(fields.get("content-length", 0)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back into one row per page.

    page_id, url, record_type, refers_to, payload_bytes, payload_digest (SHA-1, hex),
    payload and complete. Continuation records are grouped with their origin, put in
    order of their segment numbers and checked against the stated total length; then
    the chunks are joined. If segments are missing or the length is wrong, complete
    is false and the payload null. A revisit has no payload of its own; its length
    and digest are those of the full payload.
    """

    def segments(source):
        for (archive,) in source:
            for fields, block in parse_records(archive):
                kind = fields.get("warc-type")
                if kind in ("response", "revisit", "continuation"):
                    yield (fields.get("warc-segment-origin-id", fields["warc-record-id"]), kind,
                           int(fields.get("warc-segment-number", 0)), int(fields.get("warc-segment-total-length", 0)),
                           fields.get("warc-target-uri"), fields.get("warc-refers-to"), fields.get("warc-payload-digest"), block)

    found = map_rows(spark.read.format("binaryFile").load(folder).select("content"), segments,
                     "origin string, kind string, number int, total long, url string, refers string, digest string, block binary")
    part = F.struct("number", "kind", "total", "url", "refers", "digest", "block")
    grouped = found.groupBy("origin").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def pages(source):
        for origin, parts in source:
            yield assemble(origin, parts)

    return map_rows(grouped, pages, "page_id long, url string, record_type string, refers_to long, "
                    "payload_bytes long, payload_digest string, payload binary, complete boolean")


def assemble(origin: str, parts: list[dict]) -> tuple:
    """One page from the segments of its record, which are in order."""
    first = parts[0]
    block = b"".join(part["block"] for part in parts)
    numbers = [part["number"] for part in parts]
    whole = first["kind"] != "continuation" and (
        numbers == [0] or numbers == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block))
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
    kind = "revisit" if first["kind"] == "revisit" else "response"
    digest = base64.b32decode(first["digest"].removeprefix("sha1:")).hex() if first["digest"] else None
    payload, size = None, None
    if kind == "revisit":
        size = int(fields.get(b"content-length", 0))
    elif whole:
        payload = join_chunks(body) if fields.get(b"transfer-encoding") == b"chunked" else body
        whole = payload is not None
        size = len(payload) if whole else None
    return (page_number(origin), first["url"], kind, page_number(first["refers"]), size, digest, payload, whole)


def page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix("urn:x-page:").partition("#")[0]
    return int(number) if number else None


def join_chunks(body: bytes) -> bytes | None:
    """The content of a body in chunked transfer coding, or null if it breaks off."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            return None
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        if end + 2 + size > len(body):
            return None
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    folder = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    pages = read_archives(spark, folder)
    return pages.select(
        "page_id", "payload_bytes",
        F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "complete")
