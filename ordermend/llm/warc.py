"""Web archives (WARC 1.1) written and read back as Spark jobs.

Every page becomes one record; a page whose payload another page has already brought becomes a
revisit record that refers to it. Files are compressed text whose records are closed by two
line ends, as the format wants.

A reader can't trust the words "WARC/1.1" to begin a record, since a payload may hold them. Tasks
emit every place where they stand as a candidate, with the place where its record would end.
Pointer jumping from the start of each file then keeps only the candidates that the chain of
record ends reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored
from ordermend.llm.common import attach

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100


def record_types(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """For every page ``digest``, ``bytes`` and ``refers_to``: the smallest id with the same payload,
    or NULL if that is the page itself or the payload is small."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = stored(pages.select(F.col(id_col).alias("_id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")))
    large = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES)
    firsts = stored(large.groupBy("digest").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    return attach(large, firsts, "digest", "rows", rows.count()).where("_id <> first").select("_id", F.col("first").alias("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` into compressed archive files in the new ``folder``.

    NULL payloads count as empty. Of equal payloads of at least 100 bytes the page with the smallest
    id holds the payload. Line ends in a URL become spaces. Rows repeated under one id become a
    record each, of one type. An empty table leaves a folder without records.
    """
    text = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("_id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", " ").alias("_url"), text.alias("_text"))
    rows = rows.join(record_types(pages, id_col, payload_col), "_id", "left")
    revisit = F.col("refers_to").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">\r\n"))
    size = F.octet_length("_text").cast("string")
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END),
                     F.when(revisit, "").otherwise(F.col("_text")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("_id")), F.lit("WARC-Date: "), now, F.lit("\r\nWARC-Target-URI: "), F.col("_url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(F.col("_text").cast("binary"), 256), F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), urn(F.col("refers_to")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("_block").cast("string"), F.lit(END))
    rows.withColumn("_block", block).select(F.concat(header, F.col("_block")).alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").text(folder)


# No record or payload is longer; a page may quote any number.
MAX_BYTES = (1 << 62) - 1


def stated_bytes(digits: bytes) -> int | None:
    """A length that a header states, or None if it is no number of bytes."""
    return int(digits) if re.fullmatch(rb"[0-9]{1,19}", digits) and int(digits) <= MAX_BYTES else None


HEADERS = re.compile(rb"([A-Za-z-]+):[ \t]*([^\r\n]*)")
CANDIDATES = ("file string, at bigint, next bigint, record_type string, page_id string, refers_to string, "
              "payload_bytes bigint, payload_digest string")


class Candidate:
    """A possible record, and the digest of its payload as far as it has been read."""

    def __init__(self, file: str, at: int, piece: bytes):
        self.file, self.at = file, at
        head, found, block = piece.partition(END.encode())
        fields = {k.lower(): v for k, v in HEADERS.findall(head)}
        length = stated_bytes(fields.get(b"content-length", b""))
        http, payload_found, _ = block.partition(END.encode())
        self.valid = bool(found and payload_found and length is not None and b"warc-type" in fields)
        if not self.valid:
            return
        begins = at + len(MAGIC) + len(head) + len(END)
        self.next = begins + length + len(END)
        self.payload_at = begins + len(http) + len(END)
        self.kind = fields[b"warc-type"].decode("latin-1")
        name = lambda key: fields.get(key, b"").decode("latin-1").removeprefix("<urn:page:").removesuffix(">") or None
        self.page, self.refers_to = name(b"warc-record-id"), name(b"warc-refers-to")
        self.stated = (fields.get(b"warc-payload-digest", b"").decode("latin-1").removeprefix("sha256:"),
                       stated_bytes(dict(HEADERS.findall(http)).get(b"Content-Length", b"")) or 0)
        self.digest = hashlib.sha256()

    def read(self, at: int, data: bytes) -> None:
        """Take what belongs to the payload from ``data``, which stands at ``at`` in the file."""
        self.digest.update(data[max(0, self.payload_at - at):max(0, self.next - len(END) - at)])

    def row(self) -> tuple:
        digest, size = self.stated if self.kind == "revisit" else (
            self.digest.hexdigest(), self.next - len(END) - self.payload_at)
        return self.file, self.at, self.next, self.kind, self.page, self.refers_to, size, digest


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the archives that looks like the start of a record, with the place of the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, at, open_records, rows = None, 0, [], []
        for batch in batches:
            for name, piece in zip(batch.column("file").to_pylist(), batch.column("piece")):
                piece = piece.as_py()
                if name != file:
                    # What precedes a file's first record mark is no record; it's empty in good files.
                    rows += [c.row() for c in open_records]
                    file, at, open_records = name, len(piece), []
                    continue
                data = MAGIC.encode() + piece
                record = Candidate(file, at, piece)
                if record.valid:
                    open_records.append(record)
                for c in open_records:
                    c.read(at, data)
                at += len(data)
                rows += [c.row() for c in open_records if c.next <= at]
                open_records = [c for c in open_records if c.next > at]
            yield table(rows)
            rows = []
        yield table([c.row() for c in open_records])

    # Compressed files aren't split, so a task reads each from its start, piece by piece.
    pieces = spark.read.option("lineSep", MAGIC).text(f"{folder}/*.gz").select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(run, CANDIDATES)


def table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    names, types = zip(*(c.split() for c in CANDIDATES.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: its page, type, the page it refers to, and the
    size and SHA-256 of the full payload, computed from the payload where the record holds it."""
    if not spark.read.text(folder).select("value").limit(1).count():
        return spark.createDataFrame([], CANDIDATES)
    found = stored(candidates(spark, folder))
    chain = stored(found.select("file", "at", "next", (F.col("at") == 0).alias("reached")))
    while not chain.where("reached AND next IS NOT NULL").isEmpty():
        # Every reached record marks the one its pointer leads to, and all pointers double their reach.
        onward = chain.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        jumped = chain.join(onward, ["file", "next"], "left").select("file", "at", F.col("further").alias("next"), "reached")
        marks = chain.where("reached AND next IS NOT NULL").select("file", F.col("next").alias("at"), F.lit(None).cast("bigint").alias("next"), F.lit(True).alias("reached"))
        chain = stored(jumped.union(marks).groupBy("file", "at").agg(F.max("next").alias("next"), F.max("reached").alias("reached")))
    return found.join(chain.where("reached").select("file", "at"), ["file", "at"])
