"""Web pages as WARC archives in which a payload is stored once.

Records with equal payloads are told by their headers alone: these are shuffled by digest, and every record but the
first of a digest becomes a revisit that refers to it. Then the archives are written with fresh headers. A revisit
keeps the HTTP header of its page but not the page.

Archives are gzipped WARC 1.1 files, written by Spark's text writer, so any file system that Spark knows will do and a
lost executor leaves no half-written file. The blank lines that end a record are the writer's line ends.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import stored

END = "\r\n\r\n"
RECORD_ID = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100  # a shorter payload costs no more than the headers that would refer to it
RECORDS_PER_FILE = 50_000
READ_BYTES = 8 << 20  # payloads handed on together

RECORDS = """page_id long, record_type string, refers_to long, url string, date string, payload_bytes long,
    payload_digest string, intact boolean, payload binary"""


def find_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Records (page_id, payload_digest) whose payload an earlier page has, and that page's id as ``refers_to``.

    ``headers`` have page_id, payload_bytes and payload_digest. The smallest page_id of a digest is the original. A
    missing page_id is the original only if no record of its digest has one; then nothing revisits it.
    """
    alike = headers.filter(F.col("payload_bytes") >= min_bytes)
    originals = alike.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    # Stored, so that the join can deal a digest of any number of records over several tasks.
    originals = stored(originals.filter("copies > 1 and refers_to is not null").drop("copies"), "archive-originals")
    found = alike.join(originals, "payload_digest").filter("not page_id <=> refers_to")
    return found.select("page_id", "payload_digest", "refers_to").distinct()


def _lines(*parts: tuple[str, Column | str]) -> Column:
    """Header lines; one without a value is left out."""
    texts = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in parts]
    return F.concat_ws("\r\n", *texts)


def _block() -> Column:
    """What a record holds: the HTTP header of its page and, unless it is a revisit, the page."""
    http = _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes").cast("string")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), http, F.lit(END))
    return F.when(F.col("refers_to").isNotNull(), http).otherwise(F.concat(http, "payload"))


def _record(date: str) -> Column:
    """A record with its headers. Line breaks in an address are escaped, or they would end the header."""

    def record_id(column: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    headers = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(record_id("page_id"), F.lit(f"<{RECORD_ID}>"))),
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("WARC-Refers-To", record_id("refers_to")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    return F.concat(F.lit("WARC/1.1\r\n"), headers, F.lit(END), "block")


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``, which must be new.

    ``date`` is when the pages were fetched, as in ``2027-01-10T06:00:00Z``. A null html is an empty payload, and a
    null url has no header. Rows that repeat both page_id and html are equal records. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")
    )
    headers = stored(rows.select("page_id", "payload_bytes", "payload_digest"), "archive-headers")
    revisits = stored(find_revisits(headers, min_bytes), "archive-revisits")
    revisits = revisits.select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to")
    found = rows.join(revisits, F.expr("page_id <=> _id and payload_digest = _digest"), "left")
    records = found.withColumn("block", _block()).select(_record(date).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an archive in the order of RECORDS. Lengths alone decide where a record ends, not its text."""

    def page(value: str | None) -> int | None:
        number = (value or "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {version[:80]!r}")
        headers = _headers(stream)
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        stream.read(len(END))
        block.readline()
        size = int(_headers(block)["content-length"])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        revisit = headers["warc-type"] == "revisit"
        payload = None if revisit else block.read()
        intact = None if revisit else len(payload) == size and hashlib.sha256(payload).hexdigest() == digest
        yield (
            page(headers["warc-record-id"]), headers["warc-type"], page(headers.get("warc-refers-to")), headers.get("warc-target-uri"),
            headers["warc-date"], size, digest, intact, payload,
        )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload, for revisits too. ``intact`` says whether
    a response's payload still has them. Revisits have no payload; ``with_payloads`` brings it back. Without
    ``payloads`` the column is null: the payloads are checked but not handed on.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(",")]
        waiting, size = [], 0
        for batch in batches:
            for content in batch["content"]:
                for record in parse_archive(gzip.open(io.BytesIO(content))):
                    waiting.append(record if payloads else (*record[:-1], None))
                    size += 500 + len(waiting[-1][-1] or b"")
                    if size > READ_BYTES:
                        yield _frame(waiting, names)
                        waiting, size = [], 0
        yield _frame(waiting, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(records, RECORDS)


def _frame(records: list[tuple], names: list[str]) -> pd.DataFrame:
    """Columns of plain objects: pandas would turn ids into floats where one is missing."""
    return pd.DataFrame({name: pd.Series([r[k] for r in records], dtype=object) for k, name in enumerate(names)})


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with the payload of each revisit taken from the response that it refers to."""
    responses = records.filter("record_type = 'response'").select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), F.col("payload").alias("_payload"))
    wanted = stored(records.filter("record_type = 'revisit'").select(F.col("refers_to").alias("_id"), F.col("payload_digest").alias("_digest")).distinct(), "archive-wanted")
    responses = stored(responses.join(wanted, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]), "archive-payloads")
    found = records.join(responses, F.expr("refers_to = _id and payload_digest = _digest"), "left")
    return found.withColumn("payload", F.coalesce("payload", "_payload")).select(*records.columns)
