"""WARC archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, so that one record
can be read by its offset and length. The index sorts captures by URL with the
host reversed (``org,example,www)/path``), which keeps the pages of a site
together, and packs them into compressed blocks. Only the first and last key of
each block form the directory. A lookup searches the directory, then one block,
and reads just the byte ranges it found.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicload.llm.storage import filesystem
from civicload.sources.publish import new_folder, written

CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str) -> str:
    """A URL with its host reversed and in lower case, without scheme; as it is if it has no ``://``."""
    scheme, mark, rest = url.partition("://")
    if not mark:
        return url
    cut = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(text: str | None) -> int | None:
    """A page id sent to pandas as text: as a number, pandas rounds it where others are missing."""
    return None if pd.isna(text) else int(text)


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="".join(chr(c) for c in range(33, 127) if c != 37))
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    from urllib.parse import unquote
    return {
        "page_id": page("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; returns the captures.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, that with the
    largest page_id is a full response and the others revisit it, without the
    payload. A NULL html is an empty payload. Rows repeated with that largest id
    are responses each; rows without a page_id are responses unless a numbered
    one has their payload. Every writing task makes one archive per run, under a
    name of its own: if a task is run again, its captures name the new archive.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    last = keyed.where(F.col("bytes") >= revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"))
    # Narrow rows decide, and the texts meet the decision by page, which spreads copies evenly.
    revisits = (
        keyed.where(F.col("bytes") >= revisit_bytes).join(last, "sha1").where(~F.col("page_id").eqNullSafe(F.col("last")))
        .select(F.col("page_id").alias("revisit_id"), F.col("sha1").alias("revisit_sha1"), "last").distinct()
    )
    joined = pages.join(revisits, pages["page_id"].eqNullSafe(revisits["revisit_id"])
                        & (F.sha1(payload) == revisits["revisit_sha1"]), "left")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = filesystem(folder)
        out, name, offset = None, f"{uuid.uuid4().hex}.warc.gz", 0
        try:
            for rows in batches:
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                found = []
                for page, url, data, last in zip(rows["page_id"], rows["url"], rows["payload"], rows["last"]):
                    page, last = _number(page), _number(last)
                    member = gzip.compress(_record(page, url, data, payload_digest(data), last, date), 6, mtime=0)
                    out.write(member)
                    found.append((url_key(url or ""), page, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"], dtype=object)
        finally:
            if out is not None:
                out.close()

    rows = joined.select(F.col("page_id").cast("long").cast("string"), "url", payload.alias("payload"),
                         F.col("last").cast("long").cast("string"))
    return written(rows.mapInPandas(write, CAPTURE), "captures")


def write_index(captures: DataFrame, block_captures: int = 3000, directory_blocks: int = 100_000) -> DataFrame:
    """Sort captures into compressed blocks: block, first_key, last_key, lines.

    A block holds ``block_captures`` captures, or more if the directory would
    otherwise have over ``directory_blocks`` entries: so it always fits in memory.
    """
    size = max(block_captures, -(-captures.count() // directory_blocks))

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = TaskContext.get().partitionId() << 32, []

        def block(lines: list) -> pd.DataFrame:
            packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            return pd.DataFrame({"block": [number], "first_key": [lines[0][0]], "last_key": [lines[-1][0]], "lines": [packed]})

        for rows in batches:
            waiting += [[key, _number(page), *place] for key, page, *place in rows.itertuples(index=False, name=None)]
            while len(waiting) >= size:
                yield block(waiting[:size])
                waiting, number = waiting[size:], number + 1
        if waiting:
            yield block(waiting)

    order = ["key", "page_id", "file", "offset"]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(
        pack, "block long, first_key string, last_key string, lines binary"), "capture_index")


def look_up(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the distinct URLs in the first column of ``urls``; NULL finds pages without a URL."""
    directory = index.select("first_key", "last_key", "block").toPandas().sort_values(["first_key", "last_key", "block"])
    firsts, lasts, blocks = (directory[c].tolist() for c in ("first_key", "last_key", "block"))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = sorted({url_key(u or "") for u in rows["url"]})
            found = [(blocks[i], k) for k in keys for i in range(bisect_left(lasts, k), bisect_right(firsts, k))]
            yield pd.DataFrame(found, columns=["block", "key"])

    def read(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        lines = [json.loads(x) for packed in block["lines"] for x in zlib.decompress(packed).decode().split("\n")]
        keys = [line[0] for line in lines]
        found = [line for k in asked["key"] for line in lines[bisect_left(keys, k):bisect_right(keys, k)]]
        return pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"], dtype=object)

    wanted = urls.select(F.col(urls.columns[0]).alias("url")).distinct().mapInPandas(search, "block long, key string").distinct()
    return wanted.groupBy("block").cogroup(index.groupBy("block")).applyInPandas(read, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the captures' byte ranges, parsed; digests and sizes of responses are taken from their payload."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = filesystem(folder)
        name, source = None, None
        for rows in batches:
            found = []
            for file, offset, length in zip(rows["file"], rows["offset"], rows["length"]):
                if file != name:
                    name, source = file, files.open_input_file(f"{root}/{file}")
                found.append(_parse(gzip.decompress(source.read_at(length, offset))))
                if len(found) == 256:
                    yield pd.DataFrame(found, dtype=object)
                    found = []
            if found:
                yield pd.DataFrame(found, dtype=object)

    places = captures.select("file", "offset", "length")
    # Places are small but their records are not, so a fixed number of tasks reads them.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)


def archive_round_trip(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives, index them, and look every page up again by its URL."""
    folder = new_folder(pages.sparkSession, "warc")
    index = write_index(write_archives(pages, folder, revisit_bytes))
    return read_records(look_up(index, pages.select("url")), folder)
