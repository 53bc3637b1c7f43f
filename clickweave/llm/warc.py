"""Web archives in seekable Zstandard bundles.

Each bundle is a ``.warc.zst`` file of independent frames of whole records, and
ends with a seek table in a skippable frame: any Zstandard reader can read the
file from the start, and ours can read a single record. An index table maps
record ids to bundle, frame and offset in the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.context import stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 0


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def urn(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: object, url: str | None, payload: bytes, refers_to: object) -> bytes:
    """One WARC record; a revisit names the response that holds its payload and keeps only the payload's size and digest."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": urn(page_id),
        "WARC-Target-URI": None if url is None else " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Payload-Length": len(payload), "WARC-Refers-To": None if refers_to is None else urn(refers_to),
        "Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload) if refers_to is None else 0,
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (payload if refers_to is None else b"") + b"\r\n\r\n"


def parse_record(data: memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields and body of the record at an offset, and where the next one starts."""
    end = bytes(data[at:at + 65536]).index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in bytes(data[at:at + end]).decode().split("\r\n")[1:])
    body = at + end + 4
    after = body + int(fields["Content-Length"])
    return fields, bytes(data[body:after]), after + 4


class BundleWriter:
    """Writes one bundle and remembers where its records lie."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = pyarrow.fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0])
        self.file = store.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=False)
        self.frames: list[tuple[int, int]] = []
        self.records: list[tuple[object, int, int]] = []
        self.frame, self.frame_size, self.size = [], 0, 0

    def add(self, page_id: object, data: bytes) -> None:
        self.records.append((page_id, len(self.frames), self.frame_size))
        self.frame.append(data)
        self.frame_size += len(data)
        if self.frame_size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = self.compressor.compress(b"".join(self.frame))
            self.file.write(packed)
            self.frames.append((len(packed), self.frame_size))
            self.size += len(packed)
            self.frame, self.frame_size = [], 0

    def close(self) -> list[tuple[object, str, int, int]]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return [(page_id, self.path, frame, at) for page_id, frame, at in self.records]


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the end of the bundle."""
    size = file.size()
    n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read_at(8 * n, size - 9 - 8 * n)):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(file: pa.NativeFile, frame: tuple[int, int]) -> memoryview:
    return memoryview(zstandard.ZstdDecompressor().decompress(file.read_at(frame[1], frame[0])))


def read_record(path: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record, reading only its frame."""
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        return parse_record(read_frame(file, seek_table(file)[frame]), offset)[:2]


def find_copies(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to``: pages whose payload another page with a larger id holds refer to the largest such."""
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("payload"))
    large = F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_bytes
    holders = keyed.where(large).groupBy("payload").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")), F.col("holder"))
    return keyed.join(holders, "payload", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write every page to bundles in ``folder`` (shared, named by URI) and return the index ``page_id, path, frame, offset``.

    Bundles have new names, and the index lists only those of finished tasks,
    so a repeated task leaves at most an unlisted file. A null html is an empty
    payload; a null id is an empty one. Of rows that repeat the largest id each
    is a response. No pages, no bundles.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for row in batch.slice(at, 500).to_pylist():
                    writer = writer or BundleWriter(folder)
                    writer.add(row["page_id"], record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"]))
                if writer and writer.size >= BUNDLE_BYTES:
                    yield index(writer, batch.schema.field("page_id").type)
                    writer = None
        if writer:
            yield index(writer, batch.schema.field("page_id").type)

    def index(writer: BundleWriter, kind: pa.DataType) -> pa.RecordBatch:
        page_ids, paths, frames, offsets = zip(*writer.close())
        return pa.RecordBatch.from_arrays(
            [pa.array(page_ids, kind), pa.array(paths), pa.array(frames), pa.array(offsets)], ["page_id", "path", "frame", "offset"])

    return stored(find_copies(pages, revisit_bytes).mapInArrow(run, f"page_id {id_type}, path string, frame long, offset long"), "warc-index")


def read_archive(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles: ``page_id, url, html, payload_bytes, payload_digest, record_type, refers_to``.

    A task takes some frames of a bundle. The payload of a response is checked
    against its digest.
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    fields = "page_id string, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame in zip(batch["path"].to_pylist(), batch["frame"].to_pylist()):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data = read_frame(file, seek_table(file)[frame])
                rows, at = [], 0
                while at < len(data):
                    head, body, at = parse_record(data, at)
                    want = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and digest(body) != want:
                        raise ValueError(f"damaged payload in {path}, frame {frame}")
                    rows.append({
                        "page_id": head["WARC-Record-ID"][10:-1] or None, "url": head.get("WARC-Target-URI"), "html": body.decode(),
                        "payload_bytes": int(head["WARC-Payload-Length"]), "payload_digest": want, "record_type": head["WARC-Type"],
                        "refers_to": head.get("WARC-Refers-To", "<urn:page:>")[10:-1] or None})
                kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in rows[0]]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(rows[0], kinds)], list(rows[0]))

    frames = index.groupBy("path", "frame").count().select("path", "frame")
    return frames.mapInArrow(run, fields).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
