"""Converting legacy ARC web archives to WARC, and reading both.

Archives are streamed: a task walks through its files line by line and cuts records
by their declared lengths, so that it holds one record at a time.  Files must be
gzip-compressed, as archives are usually kept; Spark then gives each to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HTTP = "application/http; msgtype=response"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RECORD = "url string, ip string, date string, content_type string, http_headers binary, payload binary"
_WARC = (
    "type string, record_id string, date string, url string, refers_to string, refers_to_date string, "
    "payload_digest string, payload_bytes long, block binary"
)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))


def _records(batches: Iterator[pd.DataFrame], declared: Callable[[list[bytes]], int | None]) -> Iterator[list[tuple[list[bytes], bytes]]]:
    """The records of each batch of lines, as header lines and content.

    ``declared`` gives the content's length once the header is complete, -1 for a
    header that makes no sense, and None while lines are missing.  A record that the
    file ends in is left out.
    """
    file, header, content, length, size = None, [], None, 0, 0
    for batch in batches:
        found = []
        for own, line in zip(batch["file"], batch["line"], strict=True):
            if own != file:
                file, header, content = own, [], None
            if content is None:
                if not header and not line.strip():
                    continue
                header.append(line.rstrip(b"\r"))
                known = declared(header)
                if known is not None and known < 0:
                    header = []
                elif known is not None:
                    content, length, size = [], known, -1
            else:
                content.append(line)
                size += len(line) + 1
                if size >= length:
                    found.append((header, b"\n".join(content)[:length]))
                    header, content = [], None
        yield found


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The HTTP responses in ARC files: ``url``, ``ip``, ``date`` (14 digits), ``content_type``, ``http_headers``, ``payload``.

    Each file opens with a version block that names the fields of its header lines;
    version 1 has five, version 2 ten.  The last is the record's length.  Content
    without an HTTP header is all payload.  Lines that are no header are skipped.
    """
    def declared(header: list[bytes]) -> int:
        last = header[0].rpartition(b" ")[2]
        return int(last) if last.isdigit() and header[0].count(b" ") >= 4 else -1

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields = [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"]
        for found in _records(batches, declared):
            rows = []
            for (line,), content in found:
                if line.startswith(b"filedesc:"):
                    fields = content.split(b"\n")[1].split()
                    continue
                # A url may hold blanks, so the other fields are counted from the end.
                values = dict(zip(fields, line.rsplit(b" ", len(fields) - 1), strict=False))
                head, blank, payload = content.partition(b"\r\n\r\n")
                if not head.startswith(b"HTTP/") or not blank:
                    head, blank, payload = b"", b"", content
                text = (values.get(f, b"").decode("utf-8", "replace") for f in (b"URL", b"IP-address", b"Archive-date", b"Content-type"))
                rows.append((*text, head + blank, payload))
            yield pd.DataFrame(rows, columns=["url", "ip", "date", "content_type", "http_headers", "payload"])

    return _lines(spark, path).mapInPandas(parse, _RECORD)


def as_warc(responses: DataFrame, least_bytes: int = 100) -> DataFrame:
    """The records that ``responses`` (as of ``read_arc``) become in a WARC file, one per row.

    Of equal payloads of at least ``least_bytes`` bytes the earliest capture (by date,
    then url) is kept as a response; the others become revisits that name it and keep
    only their HTTP headers.  Identifiers follow from url and date, so that converting
    an archive again gives the same ones.  Rows equal in url, date and payload are all
    responses.
    """
    digest = F.sha2("payload", 256)
    rows = responses.withColumns({
        "payload_digest": digest,
        "payload_bytes": F.octet_length("payload").cast("long"),
        "date": F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"),
    })
    first = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min(F.struct("date", "url")).alias("first"))
    own = F.struct("date", "url")
    return (
        rows.join(first, "payload_digest", "left")
        .withColumn("revisit", F.coalesce(F.col("first") != own, F.lit(False)))
        .select(
            F.when(F.col("revisit"), "revisit").otherwise("response").alias("type"),
            _identifier(F.col("url"), F.col("date")).alias("record_id"),
            "date", "url", "ip",
            F.when(F.col("revisit"), _identifier(F.col("first.url"), F.col("first.date"))).alias("refers_to"),
            F.when(F.col("revisit"), F.col("first.date")).alias("refers_to_date"),
            "payload_digest", "payload_bytes",
            F.when(F.col("revisit"), F.col("http_headers")).otherwise(F.concat("http_headers", "payload")).alias("block"),
        )
    )


def _identifier(url: Column, date: Column) -> Column:
    """A name-based UUID (version 5) of a capture."""
    digits = F.sha1(F.concat_ws(" ", date, url).cast("binary"))
    part = lambda start, size: F.substring(digits, start, size)
    return F.concat(
        F.lit("urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-5"), part(14, 3), F.lit("-8"), part(18, 3), F.lit("-"), part(21, 12)
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (as of ``as_warc``) as gzip-compressed WARC 1.0 files, one per partition."""
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    bracketed = lambda c: F.concat(F.lit("<"), F.col(c), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.col("type")),
        line("WARC-Record-ID", bracketed("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Profile", F.when(F.col("type") == "revisit", _PROFILE)),
        line("WARC-Refers-To", bracketed("refers_to")),
        line("WARC-Refers-To-Date", F.col("refers_to_date")),
        line("Content-Type", F.lit(_HTTP)),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    # Two line ends close a record, which is what the writer puts behind each row.
    value = F.concat(header.cast("binary"), "block").cast("string").alias("value")
    records.select(value).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, with the columns that ``as_warc`` gives but for ``ip``; missing fields are null."""
    names = {
        "type": b"warc-type", "record_id": b"warc-record-id", "date": b"warc-date", "url": b"warc-target-uri", "refers_to": b"warc-refers-to",
        "refers_to_date": b"warc-refers-to-date", "payload_digest": b"warc-payload-digest", "payload_bytes": b"payload-length",
    }

    def fields(header: list[bytes]) -> dict[bytes, bytes]:
        pairs = (line.partition(b":") for line in header[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    def declared(header: list[bytes]) -> int | None:
        if not header[0].startswith(b"WARC/"):
            return -1
        return None if header[-1] else int(fields(header).get(b"content-length", b"-1"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _records(batches, declared):
            rows = []
            for header, block in found:
                own = fields(header)
                row = {c: own[n].decode("utf-8", "replace").strip("<>") if n in own else None for c, n in names.items()}
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].partition(":")[2]
                row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
                rows.append(row | {"block": block})
            frame = pd.DataFrame(rows, columns=[*names, "block"])
            yield frame.astype({"payload_bytes": "Int64"})

    return _lines(spark, path).mapInPandas(parse, _WARC)
