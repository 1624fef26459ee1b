"""Web archives: writing pages as WARC records and merging their index.

Pages with equal payloads are stored once; later ones are revisit records that
refer to the first. Reading an archive yields index rows sorted by URL key and
capture time; these runs are merged into one capture history that is ordered
across all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import arrow_schema_of

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
INDEX = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, file string, position long"
)


def base32(hexadecimal: Column) -> Column:
    """A 40-digit hexadecimal number in upper-case base 32."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column, digest: Column) -> Column:
    dashes = F.regexp_replace(F.md5(F.concat_ws("/", page_id.cast("string"), digest)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.concat(F.lit("<urn:uuid:"), dashes, F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write ``pages`` (page_id, url, html, captured_at) as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the least page_id is a
    response and the others revisit it; repeated rows of that page are responses
    too. A missing html is an empty payload, a missing url is left out, control
    characters in it are percent-encoded. ``captured_at`` is an ISO time string.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.coalesce(F.col("captured_at").cast("string"), F.lit("1970-01-01T00:00:00Z")).alias("captured_at"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("sha1"),
    )
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    joined = rows.join(first, "sha1")
    size = F.octet_length("html")
    again = (size >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    digest = base32(F.col("sha1"))
    head = F.concat(F.lit(HTTP), size.cast("string"), F.lit(END))
    body = F.when(again, head).otherwise(F.concat(head, F.col("html")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"), digest)),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        line("WARC-Refers-To", F.when(again, record_id(F.col("first"), digest))),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Page-ID", F.col("page_id")),
        line("Refers-To-Page-ID", F.when(again, F.col("first"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    # Each record ends in two line breaks, which the text writer adds between rows.
    options = {"lineSep": END, "compression": "gzip", "maxRecordsPerFile": records_per_file}
    joined.select(record.alias("value")).write.options(**options).text(path)


def url_key(url: str) -> str:
    """A URL with its host reversed and without scheme, port and letter case, so that sites sort together."""
    found = re.match(r"(?i)(?:[a-z][a-z0-9+.-]*:)?//([^/?#:]*)(?::\d+)?(.*)", url)
    if not found:
        return url.lower()
    host = found[1].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (found[2].lower() or "/")


def records(raw: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of every record of an uncompressed archive."""
    at = 0
    while at < len(raw):
        cut = raw.index(b"\r\n\r\n", at)
        lines = raw[at:cut].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        until = cut + 4 + int(fields["Content-Length"])
        yield at, fields, raw[cut + 4 : until]
        at = until + len(END)


def index_rows(raw: bytes, file: str) -> list[tuple]:
    """Index rows of one archive in capture order; digests and sizes are taken from the payloads."""
    out = []
    for at, fields, block in records(raw):
        head, _, payload = block.partition(b"\r\n\r\n")
        kind = fields["WARC-Type"]
        size = int(re.search(rb"Content-Length: (\d+)", head)[1]) if kind == "revisit" else len(payload)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"{file}: the payload at {at} does not match its digest")
        page, first, url = (fields.get(k) for k in ("Page-ID", "Refers-To-Page-ID", "WARC-Target-URI"))
        out.append((url_key(url or ""), fields["WARC-Date"], int(page) if page else None, url, size, digest, kind, int(first) if first else None, file, at))
    return sorted(out, key=capture_order)


def capture_order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2], row[8], row[9]


def merge_runs(runs: Iterable[Iterable], key: Callable) -> Iterator:
    """Merge sorted runs with a tree of losers.

    Every inner node keeps the run that lost there, so each row that leaves costs
    one comparison for each level on the path of its successor.
    """
    sources = [iter(r) for r in runs]
    size = 1 << max(0, (len(sources) - 1).bit_length())
    heads: list[tuple | None] = [None] * size

    def advance(i: int) -> None:
        row = next(sources[i], None)
        heads[i] = None if row is None else (key(row), i, row)

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a][:2] < heads[b][:2]

    for i in range(len(sources)):
        advance(i)
    losers, level = [0] * size, list(range(size))
    node = size // 2
    while len(level) > 1:
        pairs = [(a, b) if wins(a, b) else (b, a) for a, b in zip(level[::2], level[1::2])]
        losers[node : node + len(pairs)] = [lost for _, lost in pairs]
        level, node = [won for won, _ in pairs], node // 2
    winner = level[0]
    while heads[winner] is not None:
        yield heads[winner][2]
        advance(winner)
        node = (winner + size) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Index of all archives under ``path``, in global order of URL key and capture time.

    Each archive is read by one task and gives one sorted run. The runs are split at
    common URL keys and times into ranges; every range is merged on its own. A folder
    without archives gives no rows.
    """
    arrow = arrow_schema_of(INDEX)

    def as_batch(rows):
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def read(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                name = file.as_py().rsplit("/", 1)[-1]
                if rows := index_rows(gzip.decompress(content.as_buffer()), name):
                    yield as_batch(rows)

    def merge(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[8], []).append(row)
        held = []
        for row in merge_runs(runs.values(), capture_order):
            held.append(row)
            if len(held) == 10_000:
                yield as_batch(held)
                held = []
        if held:
            yield as_batch(held)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = files.mapInArrow(read, INDEX)
    order = ["url_key", "captured_at", "page_id", "file", "position"]
    return runs.repartitionByRange(*order).sortWithinPartitions("file", *order[:3], "position").mapInArrow(merge, INDEX)
