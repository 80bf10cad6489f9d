"""WARC archives of pages: written by Spark, read back by verifying record boundaries.

Payloads may hold anything, a WARC header included. The reader therefore takes
every header line in a file for a candidate and notes where its record would end.
From the start of the file, pointer jumping along these ends marks the records
that are really reached: after k turns those among the first 2**k of the chain.
Headers inside payloads are never reached.

Equal payloads are stored once. Later ones become ``revisit`` records that name
the page with the payload, its digest and its length.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.operators.joins import broadcast_if_small
from trailwin.sources.tables import ensure_checkpoint_dir

#: Records per file, which bounds what a reading task holds.
RECORDS_PER_FILE = 5_000
#: Payloads of fewer bytes are always stored.
MIN_REVISIT_BYTES = 0
#: Repeated payloads whose digests are broadcast (about 100 bytes each).
BROADCAST_PAYLOADS = 1_000_000

_MAGIC = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of a text in upper-case base32: eight digits for each ten hexadecimal ones."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write a record for every page into new files in ``folder``, which must not exist.

    A NULL payload is empty. Of equal payloads that of the smallest id is a
    ``response``; a repeated row of that page is one, too. Line ends in a URL are
    escaped and a NULL URL is left out.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload")), "length": F.octet_length("payload")}
    )
    repeated = (
        rows.where(F.col("length") >= min_revisit_bytes).groupBy("digest", "length")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "length", "first").checkpoint()
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(_MAGIC.decode()),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        field("Payload-Length", F.when(revisit, F.col("length").cast("string"))),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
        F.lit("\r\n\r"),  # the writer adds the last line feed
    )
    joined = rows.join(broadcast_if_small(repeated, BROADCAST_PAYLOADS), ["digest", "length"], "left")
    joined.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def record_chain(content: bytes) -> list[tuple[dict[str, str], int, int]]:
    """Headers, payload start and payload end of the records that a file really holds."""
    starts, heads, ends = [], [], []
    for m in re.finditer(re.escape(_MAGIC), content):
        stop = content.find(_END, m.end() - 2)
        if stop < 0:
            continue
        fields = dict(line.split(": ", 1) for line in content[m.end() : stop].decode("utf-8", "replace").split("\r\n") if ": " in line)
        length = fields.get("Content-Length", "")
        if not re.fullmatch(r"[0-9]{1,15}", length):
            continue
        end = stop + 4 + int(length)
        if content[end : end + 4] == _END:
            starts.append(m.start())
            heads.append((fields, stop + 4, end))
            ends.append(end + 4)
    at, after = np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64)
    none = len(at)  # stands for the end of the file, and for a place where no record starts
    jump = np.searchsorted(at, after)
    jump = np.append(np.where((jump < none) & (np.append(at, -1)[jump] == after), jump, none), none)
    reached = np.zeros(none + 1, dtype=bool)
    reached[0 if none and at[0] == 0 else none] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            return [heads[i] for i in np.flatnonzero(reached[:none])]
        reached, jump = more, jump[jump]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in a folder: ``record_id``, ``uri``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``payload``.

    Length and digest are those of the stored payload, or for a revisit (which
    has a NULL payload) those that it names.
    """
    schema = "record_id string, uri string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                content, rows = content.as_py(), []
                for fields, start, end in record_chain(content):
                    kind, payload = fields.get("WARC-Type"), content[start:end]
                    digest = base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
                    size = len(payload)
                    if kind == "revisit":
                        payload, size, digest = None, int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((fields.get("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, size, digest, fields.get("WARC-Refers-To"), payload))
                kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], [c.split()[0] for c in schema.split(", ")])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, schema)
