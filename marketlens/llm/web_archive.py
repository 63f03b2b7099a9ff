"""Web archives (WARC): writing crawled pages, and joining their records into captures.

A capture is one visit to a page. The archive keeps it as several records: the response, the
request that led to it, and metadata. Records of a visit name each other by WARC-Concurrent-To.
A response whose payload is archived already is kept as a revisit, which refers to the record
with the payload. ``read_records`` gives one row per record, ``captures`` one nested row per visit.

Archives are gzip files that Spark's text reader cuts at the version line, so they can lie in any
store. A payload may hold such a line too: a record ends where its Content-Length says. Each file
is read as a stream in one task; records are held one by one, very long ones included.

Empty and NULL pages have an empty payload. Records that repeat an id are one record. Records
without an id get one from their content. A cut-off last record is an error. Archives without
records give no captures.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import stored

LINE, VERSION = "\r\n", "WARC/1."
#: Records that hold or stand for what a server answered.
ANSWERS = ("response", "revisit", "resource")
PARTS = ("request", "metadata")
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, kind string, url string, time string, concurrent_to array<string>, "
          "refers_to string, payload_bytes long, payload_digest string, payload binary")


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32: four digits for every five hexadecimal ones."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_id(visit: Column, kind: str) -> Column:
    """An id made from the visit alone, so a task that runs again writes the same one."""
    digits = F.md5(F.concat(F.lit(f"{kind}:"), visit))
    return F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def record(kind: str | Column, block: Column, **fields: Column) -> Column:
    """The text of a record without its last line break, which ends the line that Spark writes."""
    fields = {"type": F.lit(kind), **fields, "content_length": F.octet_length(block)}
    names = {name: ("" if name.startswith("content") else "WARC-") + name.title().replace("_", "-").replace("Id", "ID")
             for name in fields}
    lines = [F.concat(F.lit(f"{names[name]}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(LINE))
             for name, value in fields.items()]
    return F.concat(F.lit(f"{VERSION}1{LINE}"), *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit(LINE), block, F.lit(LINE + LINE[0]))


def write_archives(visits: DataFrame, folder: str) -> None:
    """Write visits (id, time, url, html, and the texts request and metadata) to new archives.

    Of visits with equal pages, the one with the largest id keeps the payload; the others become
    revisits. Rows that repeat an id and a page are one visit.
    """
    page = F.coalesce(F.col("html"), F.lit(""))
    known = visits.select("id", "time", "url", "html", "request", "metadata", sha1_base32(page.cast("binary")).alias("_digest"))
    firsts = known.groupBy("_digest").agg(F.max("id").alias("_first"), F.count(F.lit(1)).alias("_visits"))
    repeated = stored(firsts.filter("_visits > 1").select(F.col("_digest").alias("_same"), "_first"))
    known = known.join(repeated, F.col("_digest") == F.col("_same"), "left")
    visit_of = lambda name: F.concat_ws(":", F.col(name).cast("string"), "_digest")
    visit, own = visit_of("id"), record_id(visit_of("id"), "response")
    revisited = F.coalesce(F.col("_first") != F.col("id"), F.lit(False))
    http = F.concat(F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length(page).cast("string"), F.lit(LINE * 2))
    common = {"date": F.col("time"), "target_uri": F.col("url")}
    digest = F.concat(F.lit("sha1:"), F.col("_digest"))
    records = F.array(
        record("request", F.col("request"), record_id=record_id(visit, "request"), concurrent_to=own,
               content_type=F.lit("application/http; msgtype=request"), **common),
        record(F.when(revisited, "revisit").otherwise("response"), F.concat(http, F.when(revisited, "").otherwise(page)),
               record_id=own, payload_digest=digest, content_type=F.lit("application/http; msgtype=response"),
               refers_to=F.when(revisited, record_id(visit_of("_first"), "response")),
               profile=F.when(revisited, SAME_PAYLOAD), **common),
        record("metadata", F.col("metadata"), record_id=record_id(visit, "metadata"), concurrent_to=own,
               content_type=F.lit("application/warc-fields"), **common))
    known.select(F.explode(records).alias("value")).write.option("compression", "gzip").text(folder)


def parse_record(head: bytes, block: bytes) -> tuple:
    """A row of ``read_records`` from the header lines and the block of a record."""
    fields: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split(LINE):
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    first = lambda name: fields.get(name, [None])[0]
    kind, payload = first("warc-type"), block
    if kind in ANSWERS and (first("content-type") or "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        digest = (first("warc-payload-digest") or "").removeprefix("sha1:") or None
    own = first("warc-record-id") or f"<urn:sha1:{hashlib.sha1(head + block).hexdigest()}>"
    return (own, kind, first("warc-target-uri"), first("warc-date"), fields.get("warc-concurrent-to", []),
            first("warc-refers-to"), None if kind == "revisit" else len(payload), digest, payload)


def split_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """Records from (file, text between version lines), in the order of the files."""
    file, held, end = None, bytearray(), None
    for name, piece in pieces:
        if name != file:
            if held:
                raise ValueError(f"{file} ends within a record")
            file = name
            if not piece:  # what stands before the first version line
                continue
        # A version line inside a payload has cut the record: put it back.
        held += VERSION.encode() + piece if held else piece
        if end is None and b"\r\n\r\n" in held:
            head = bytes(held[:held.index(b"\r\n\r\n")])
            size = re.search(rb"(?i)\ncontent-length: *(\d+)", head)
            end = len(head) + 4 + int(size[1] if size else 0)
        if end is not None and len(held) >= end:
            yield parse_record(head.partition(b"\r\n")[2], bytes(held[len(head) + 4:end]))
            held, end = bytearray(), None
    if held:
        raise ValueError(f"{file} ends within a record")


def read_records(spark: SparkSession, folder: str, with_pages: bool = True) -> DataFrame:
    """All records of the archives in a folder; the payload of an answer has no HTTP header.

    Without pages, the payload of answers is NULL; its size and digest are kept.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        columns = [part.split()[0] for part in RECORD.split(", ")]
        for row in split_records((name, bytes(value)) for frame in frames
                                 for name, value in zip(frame["file"], frame["value"])):
            if not with_pages and row[1] in ANSWERS:
                row = (*row[:-1], None)
            held.append(row)
            size += len(row[-1] or b"")
            if size > 1 << 24 or len(held) >= 10_000:
                yield pd.DataFrame(held, columns=columns)
                held, size = [], 0
        yield pd.DataFrame(held, columns=columns)

    pieces = spark.read.option("lineSep", VERSION).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    return pieces.mapInPandas(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per visit: the columns of its answer, and its requests and metadata as arrays.

    A record belongs to the answer that it names or that names it, else to the record that it
    names, else it stands alone. Visits without an answer have NULL in the answer's columns.
    Records of other kinds, such as warcinfo, belong to no visit.
    """
    records = stored(records.dropDuplicates(["record_id"]))
    is_answer = F.col("kind").isin(*ANSWERS)
    named = records.select("record_id", is_answer.alias("answers"), F.explode("concurrent_to").alias("other"))
    answers, others = records.filter(is_answer), records.filter(F.col("kind").isin(*PARTS))
    links = named.filter("answers").select(F.col("other").alias("part"), F.col("record_id").alias("answer")).union(
        named.filter("NOT answers").join(answers.select(F.col("record_id").alias("answer")), F.col("other") == F.col("answer"))
        .select("record_id", "answer"))
    links = links.groupBy("part").agg(F.min("answer").alias("answer"))
    visit = F.coalesce("answer", F.array_min("concurrent_to"), "record_id")
    parts = others.join(links, F.col("record_id") == F.col("part"), "left").select(
        visit.alias("visit"), "kind", F.struct("record_id", "payload").alias("record"))
    of_kind = lambda kind: F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("record")))).alias(kind)
    joined = answers.join(parts.groupBy("visit").agg(*map(of_kind, PARTS)),
                          F.col("record_id") == F.col("visit"), "full")
    return joined.select(F.coalesce("record_id", "visit").alias("capture_id"), "kind", "url", "time", "refers_to",
                         "payload_bytes", "payload_digest", "payload",
                         *[F.coalesce(kind, F.array()).alias(kind) for kind in PARTS])
