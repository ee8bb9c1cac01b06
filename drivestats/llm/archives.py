"""Write pages to WARC archives, read them back and merge their capture indexes.

Archives are written by Spark's text writer: the blank lines that end a
record are its line separator, so every part file is a plain WARC file.
Of captures with equal payloads, the one with the smallest ``page_id`` is
stored as response; the others are revisits that refer to it.

Each archive yields a run of captures sorted by URL key and time.  The
runs are dealt out by key range, and each range merges its runs with a
loser tree.  The written index is in global order: captures of one URL
stand together, in the order of their times.

A NULL page is an empty payload, a NULL address an empty URL.  Repeated
rows repeat their records.  An empty table gives an empty index.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import stored, write_settings
from drivestats.session import job_dir

#: Records of one archive file; a file is read as a whole.
RECORDS_PER_ARCHIVE = 1_000
#: Pages are archived in so many turns, so that only a part of them is on its way between tasks at a time.
TURNS = 3
#: Captures that a task passes on together.
CAPTURES_AT_ONCE = 10_000
END_OF_RECORD = "\r\n\r\n"

CAPTURE = (
    "url_key string, captured_at string, page_id bigint, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, archive string, offset bigint")
COLUMNS = [field.split()[0] for field in CAPTURE.split(", ")]


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32: eight letters for every ten digits."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> None:
    """One record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``."""
    def written(time: Column) -> Column:
        return F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")

    # Without times of their own, all pages get the same one, whichever turn archives them.
    now = pages.sparkSession.range(1).select(written(F.current_timestamp())).first()[0] if captured_at is None else None
    when = F.lit(now) if captured_at is None else written(captured_at)
    html = F.coalesce("html", F.lit(""))
    records = pages.select(
        "page_id", html.alias("html"), base32(F.sha1(html)).alias("digest"), when.alias("when"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20").alias("url"))
    digests = records.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stored(digests.where("n > 1").select("digest", "first"), "repeated-pages")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    # The length of a revisited payload stands in the HTTP header, as in the answer to a HEAD request.
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "page_id", F.lit(">\r\nWARC-Date: "), "when",
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit("\r\n\r\n"), block)
    for turn in range(TURNS):
        due = F.pmod(F.xxhash64("digest"), F.lit(TURNS)) == turn
        with write_settings(pages.sparkSession):
            records.where(due).join(repeated, "digest", "left").select(record.alias("value")).write.mode("append").option(
                "lineSep", END_OF_RECORD).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def url_key(url: str) -> str:
    """The address with its host turned round, so that pages of a domain sort together."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    path = f"{parts.path or '/'}?{parts.query}" if parts.query else parts.path or "/"
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){path.lower()}"


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Offset, WARC header, HTTP header and payload of every record, found by the stated lengths."""
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at) + 4
        header = _fields(archive[at:start - 4])
        end = start + int(header["Content-Length"])
        body = archive.index(b"\r\n\r\n", start, end) + 4
        yield at, header, _fields(archive[start:body - 4]), archive[body:end]
        at = end + len(END_OF_RECORD)


def _page(uri: str) -> int:
    return int(uri.removeprefix("<urn:page:").removesuffix(">"))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([(c, pa.int64() if kind == "bigint" else pa.string())
                        for c, kind in (field.split() for field in CAPTURE.split(", "))])
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            run = []
            for offset, header, http, _ in read_records(content.as_py()):
                refers = header.get("WARC-Refers-To")
                run.append((
                    url_key(header.get("WARC-Target-URI", "")), header["WARC-Date"], _page(header["WARC-Record-ID"]),
                    header["WARC-Type"], int(http["Content-Length"]), header["WARC-Payload-Digest"].removeprefix("sha1:"),
                    _page(refers) if refers else None, path.as_py(), offset))
            if run:
                yield _table(sorted(run, key=_order))


def _order(capture: tuple) -> tuple:
    return capture[0].encode(), capture[1], capture[2], capture[7], capture[8]


def merge_runs(runs: list[list], order=_order) -> Iterator:
    """Merge sorted lists with a loser tree: one comparison per level for every item."""
    runs = [iter(run) for run in runs]
    size = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [None if head is None else order(head) for head in heads]

    def before(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and (keys[a], a) < (keys[b], b))

    winners = [0] * size + list(range(size))
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if before(left, right) else (right, left)
    best = winners[1] if size > 1 else 0
    while size and keys[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        keys[best] = None if heads[best] is None else order(heads[best])
        node = (best + size) // 2
        while node:
            if before(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merged_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ascending runs that reach one key range."""
    runs: list[list[tuple]] = []
    last = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            key = _order(row)
            if last is None or key < last:
                runs.append([])
            runs[-1].append(row)
            last = key
    ready: list[tuple] = []
    for row in merge_runs(runs):
        ready.append(row)
        if len(ready) == CAPTURES_AT_ONCE:
            yield _table(ready)
            ready = []
    if ready:
        yield _table(ready)


def capture_index(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Archive ``pages`` and return the merged index of the archives, one row per record.

    Archives, sorted runs and the index stay in a fresh job folder.
    """
    spark = pages.sparkSession
    folder = job_dir(spark, "archives")
    write_archives(pages, f"{folder}/warc", captured_at)
    files = spark.read.format("binaryFile").load(f"{folder}/warc").select("path", "content")
    files.mapInArrow(_sorted_runs, CAPTURE).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(CAPTURE).parquet(f"{folder}/runs")
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id")
    ranges.mapInArrow(_merged_range, CAPTURE).write.parquet(f"{folder}/index")
    return spark.read.schema(CAPTURE).parquet(f"{folder}/index")
