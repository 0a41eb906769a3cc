"""Web archives: WARC files of captured pages, and a globally ordered index of them.

Spark's text sink writes the records, whose last line feed is the sink's own line
end, so archives are committed like any other output.  Pages are written where they are read; only
digests are shuffled to find equal payloads.  Reading an archive back
gives a run of index rows sorted by URL key and time.  Rows are then dealt out by
ranges of those keys, and each range merges its part of every run with a loser
tree; one range after the other, they are the capture history of every page.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.common import map_batches, stored
from waitlens.session import new_run_dir
from waitlens.sources.dims import bounded_broadcast

#: Smallest payload for which equal copies become revisit records.
LEAST_REVISIT = 100
#: Payload bytes that an archive file holds on average.
ARCHIVE_BYTES = 16 << 20
#: Longest span of made-up capture times.
MOST_SECONDS = 5_000_000_000
#: Index rows that one task merges on average.
MERGED_ROWS = 100_000
HEADER_END = b"\r\n\r\n"

#: Date of records without a capture time.
NO_TIME = "1970-01-01T00:00:00Z"

INDEX = ("archive string, position long, url_key string, captured_at timestamp, url string, page_id long, "
         "record_type string, refers_to long, payload_bytes long, payload_digest string")
INDEX_SCHEMA = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.timestamp("us", tz="UTC")),
    ("url", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``original``: for a large payload found more than once, the smallest page_id that has it."""
    pages = pages.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    copies = pages.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Few payloads repeat as a rule; if many do, the pages themselves are shuffled once.
    return pages.join(bounded_broadcast(stored(copies, "repeated-payloads")), "digest", "left")


def warc_record(url: Column, original: Column) -> Column:
    """The text of one record, without its last line feed."""
    line = "\r\n"
    revisit = original.isNotNull() & (original != F.col("page_id"))
    # A revisit repeats the answer's header and leaves out the payload.
    size = F.octet_length("payload")
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "), size, F.lit(line * 2),
                      F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    # Control characters in an address would end its header line.
    address = F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.lit(""))
    refers = F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), original, F.lit(
        f">{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{line}"))).otherwise(F.lit(""))
    return F.concat(
        F.lit("WARC/1.1" + line), F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), F.lit(line),
        F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">" + line),
        F.lit("WARC-Date: "), F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(NO_TIME)), F.lit(line),
        F.lit("WARC-Target-URI: "), address, F.lit(line), refers,
        F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit(line),
        F.lit("Content-Type: application/http; msgtype=response" + line),
        F.lit("Content-Length: "), F.octet_length(answer), F.lit(line * 2), answer, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, page_id: Column, url: Column, payload: Column, captured_at: Column) -> str:
    """Write one record per row and return the folder of the archives.  A null payload is empty."""
    rows = pages.select(page_id.cast("long").alias("page_id"), url.alias("url"), F.coalesce(payload, F.lit("")).alias("payload"),
                        captured_at.alias("captured_at"))
    total, count = rows.agg(F.sum(F.octet_length("payload")), F.count("*")).first()
    records = with_originals(rows).select(warc_record(F.col("url"), F.col("original")).alias("value"))
    path = f"{new_run_dir(pages.sparkSession, 'archives')}/warc"
    records.write.option("maxRecordsPerFile", max(1, count * ARCHIVE_BYTES // max(total or 0, 1))).text(path)
    return path


def times_by_id(pages: DataFrame, page_id: str) -> Column:
    """Capture times for pages that have none: in order of their ids, a second apart, or less if the ids span more than MOST_SECONDS."""
    first, last = pages.agg(F.min(page_id), F.max(page_id)).first()
    seconds = (F.col(page_id).cast("double") - float(first or 0)) * min(1.0, MOST_SECONDS / max((last or 0) - (first or 0), 1))
    return F.timestamp_seconds(F.floor(seconds))


def url_key(url: str) -> str:
    """The address with its host reversed, so that pages of one site and its parts sort together."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\d*\.)?([^/?#:]*)(?::\d+)?(.*)", url.lower(), re.DOTALL)
    return ",".join(reversed(found[1].split("."))) + ")" + found[2] if found else url


def parse_archive(name: str, data: bytes) -> Iterator[dict]:
    """The index row of every record, with the payload's size and digest worked out from its bytes."""
    view, at = memoryview(data), 0
    while at < len(data):
        body = data.index(HEADER_END, at) + 4
        header = dict(h.split(": ", 1) for h in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(header["Content-Length"])
        payload = view[data.index(HEADER_END, body) + 4:end]
        number, first = (re.fullmatch(r"<urn:page:(\d*|-\d+)>", header.get(h, "<urn:page:>"))[1] for h in ("WARC-Record-ID", "WARC-Refers-To"))
        yield {"archive": name, "position": at, "url_key": url_key(header["WARC-Target-URI"]), "captured_at": header["WARC-Date"],
               "url": header["WARC-Target-URI"], "page_id": int(number) if number else None, "record_type": header["WARC-Type"],
               "refers_to": int(first) if first else None, "payload_bytes": len(payload),
               "payload_digest": hashlib.sha256(payload).hexdigest()}
        at = end + 4


def sort_key(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["archive"], row["position"]


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index rows of all archives in the folder, each archive's sorted by URL key and time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = list(parse_archive(name.as_py().rsplit("/", 1)[-1], data.as_py()))
                for row in rows:
                    row["captured_at"] = datetime.strptime(row["captured_at"], "%Y-%m-%dT%H:%M:%S%z")
                yield pa.RecordBatch.from_pylist(sorted(rows, key=sort_key), schema=INDEX_SCHEMA)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return map_batches(files, run, INDEX)


def merge_runs(runs: Iterable[Iterable[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each node keeps the loser of its match, and the winner goes up.

    After a row leaves, only the matches on its run's way to the root are played again.
    """
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    keys = [None if row is None else sort_key(row) for row in rows]
    count = len(heads)
    losers = [-1] * max(count, 1)

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])

    def play(run: int) -> int:
        node = (run + count) // 2
        while node:
            if losers[node] < 0:  # the first to come waits for the other side
                losers[node] = run
                return -1
            if not beats(run, losers[node]):
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = -1
    for run in range(count):
        winner = max(winner, play(run))
    while winner >= 0 and rows[winner] is not None:
        yield rows[winner]
        rows[winner] = next(heads[winner], None)
        keys[winner] = None if rows[winner] is None else sort_key(rows[winner])
        winner = play(winner)


def capture_history(runs: DataFrame) -> DataFrame:
    """All index rows in order of URL key and capture time, over all partitions."""

    def rows_of(blocks: list[pa.RecordBatch]) -> Iterator[dict]:
        """The rows of one run, a few at a time."""
        for block in blocks:
            for first in range(0, block.num_rows, 256):
                yield from block.slice(first, 256).to_pylist()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:  # one run after the other, each in order
            ends = [*(pc.indices_nonzero(pc.not_equal(batch["archive"][1:], batch["archive"][:-1])).to_numpy() + 1), batch.num_rows]
            first = 0
            for end in map(int, ends):
                parts.setdefault(batch["archive"][first].as_py(), []).append(batch.slice(first, end - first))
                first = end
        merged = merge_runs(map(rows_of, parts.values()))
        while block := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_pylist(block, schema=INDEX_SCHEMA)

    ranges = max(runs.sparkSession.sparkContext.defaultParallelism, runs.count() // MERGED_ROWS)
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", "archive", "position")
    # A shuffle mixes the blocks of a run; the sort, which can spill, puts each run's part in order again.
    return dealt.sortWithinPartitions("archive", "url_key", "captured_at", "position").mapInArrow(merge, INDEX)


def resolved(index: DataFrame) -> DataFrame:
    """Index rows whose revisits carry the size and digest of the payload that they refer to."""
    revisits = index.where("record_type = 'revisit'")
    full = index.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    wanted = revisits.select("refers_to").distinct()
    originals = full.join(wanted, "refers_to", "left_semi").dropDuplicates(["refers_to"])
    filled = revisits.join(originals, "refers_to", "left").withColumns({
        "payload_bytes": F.coalesce("full_bytes", "payload_bytes"),
        "payload_digest": F.coalesce("full_digest", "payload_digest")}).select(*index.columns)
    return index.where("record_type <> 'revisit'").union(filled)
