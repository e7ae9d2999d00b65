"""Token-id files whose documents can be read one by one.

A file is a row of sections.  A section holds one zstandard frame per document
(its ids as 32-bit little-endian numbers, with zstandard's own checksum), then a
seek table: per document its id, the sizes of its frame and of its ids, and a
CRC-32 of the ids.  The table lies in a skippable frame, so plain zstandard tools
read the file too.  Every section ends with its length and a marker; a reader
starts there, walks the tables, and decompresses only the frames it wants.

Spark writes the files through its own committer, so a lost task leaves no partial
file and any file system that Spark knows will do.  Their number follows the amount of
text.  A small table beside them, ``_ranges``, holds each file's lowest and highest id, so
readers of a few documents open only the files that can hold them.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.llm.tables import read, slices, written
from demandkit.llm.units import UnitEncoder
from demandkit.session import run_path, ship_package

MARKER = "IDFRAMES"
SKIPPABLE = 0x184D2A5E
ENTRY = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("packed", "<i8"), ("n_ids", "<i8"), ("crc", "<u4")])
# After the table: its number of entries, the file part, the section in it, and the section's whole length.
TAIL = struct.Struct("<QQQQ")
SECTION_BYTES = 8_000_000
# Text per file.  Its ids take less room, far from the 2 GB that Spark's binary reader can open.
FILE_TEXT_BYTES = 256_000_000


class LibraryTokenizer:
    """Ids of texts by a tokenizer file of the tokenizers library, each distinct unit encoded once."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Byte-level tokens spell each byte as one character.
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.texts = UnitEncoder(self.encode_units)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Units that neither start nor end in a way that could touch their neighbours go in long strings."""
        texts = [u.decode("utf-8", "replace") for u in units]
        joins = np.fromiter((t[0].isspace() and not t[-1].isspace() for t in texts), np.bool_, len(texts))
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        n = int(joins.sum())
        strings = ["".join(texts[k] for k in order[a:min(a + 1000, n)]) for a in range(0, n, 1000)]
        strings += [texts[k] for k in order[n:]]
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int64) for x in found])
        ends = np.cumsum([len(units[k]) for k in order])
        counts = np.diff(np.searchsorted(np.cumsum(self.size[ids]), ends, "right"), prepend=0)
        # Back to the order in which the units came.
        size = np.zeros(len(units), np.int64)
        size[order] = counts
        at = np.zeros(len(units), np.int64)
        at[order] = np.cumsum(counts) - counts
        ends = np.cumsum(size)
        return ids[np.repeat(at - ends + size, size) + np.arange(ends[-1])], size


@lru_cache(maxsize=2)
def library_tokenizer(content: str) -> LibraryTokenizer:
    return LibraryTokenizer(content)


def section(entries: list[tuple], frames: list[bytes], part: int, number: int) -> bytes:
    """One section without its closing marker, which the writer adds after each row."""
    table = np.array(entries, ENTRY).tobytes()
    body = b"".join(frames)
    payload = len(table) + TAIL.size + len(MARKER)
    return b"".join([body, struct.pack("<II", SKIPPABLE, payload), table,
                     TAIL.pack(len(entries), part, number, len(body) + 8 + payload)])


def sections(content: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Per section of a file, last first: its start, file part, number and seek table."""
    end = len(content)
    while end > 0:
        if content[end - len(MARKER):end] != MARKER.encode():
            raise ValueError("not a token-id file, or a damaged one")
        tail = end - len(MARKER) - TAIL.size
        n, part, number, length = TAIL.unpack_from(content, tail)
        yield end - length, part, number, np.frombuffer(content, ENTRY, n, tail - n * ENTRY.itemsize)
        end -= length


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a tokenizer file.  A null text has only the end
    id; a null ``doc_id`` comes first; rows with equal ids keep any order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, entries, frames, held = TaskContext.get().partitionId(), 0, [], [], 0
        texts = library_tokenizer(content.value).texts
        pack = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True).compress
        last = np.array([end_id], "<u4").tobytes()
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([section(entries, frames, part, number)], pa.binary())], ["content"])
        for batch in slices(batches, "text"):
            ids, at = texts(batch.column("text"))
            raw, at = ids.astype("<u4").tobytes(), (at * 4).tolist()
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at, at[1:]):
                own = raw[a:b] + last
                frames.append(pack(own))
                held += len(frames[-1]) + ENTRY.itemsize
                entries.append((doc_id or 0, doc_id is not None, len(frames[-1]), len(own) // 4, zlib.crc32(own)))
                if held >= SECTION_BYTES:
                    yield row()
                    number, entries, frames, held = number + 1, [], [], 0
        if entries:
            yield row()

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_TEXT_BYTES))
    (docs.select(F.col("doc_id").cast("long"), "text")
         # Equal ids may lie in neighbouring files; so one id with very many rows doesn't fill a single one.
         .repartitionByRange(files, "doc_id", F.xxhash64("text"))
         .sortWithinPartitions("doc_id")
         .mapInArrow(run, "content binary")
         # The text source writes a string's bytes as they are, and the marker after each row.
         .select(F.col("content").cast("string"))
         .write.option("lineSep", MARKER).text(path))

    def id_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, file in zip(batch.column("path").to_pylist(), batch.column("content")):
                ids = [table["doc_id"][table["known"] == 1] for *_, table in sections(file.as_py())]
                ids = [x for x in ids if len(x)]
                if ids:
                    yield pa.RecordBatch.from_pydict({"path": [name], "low": [min(int(x.min()) for x in ids)],
                                                      "high": [max(int(x.max()) for x in ids)]})

    (spark.read.format("binaryFile").load(path).select("path", "content")
     # One short row per file.
     .mapInArrow(id_range, "path string, low long, high long").repartition(1)
     .selectExpr("substring_index(path, '/', -1) AS file", "low", "high").write.parquet(f"{path}/_ranges"))


def files_with(spark: SparkSession, path: str, doc_ids: np.ndarray) -> list[str]:
    """Paths of the files whose range of ids holds one of ``doc_ids``."""
    wanted = spark.createDataFrame(pa.table({"doc_id": pa.array(doc_ids)}))
    ranges = spark.read.parquet(f"{path}/_ranges")
    found = ranges.join(F.broadcast(wanted), F.col("doc_id").between(F.col("low"), F.col("high"))).select("file").distinct()
    return [f"{path}/{r.file}" for r in found.collect()]


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of the files: ``part``, ``section``, ``at`` (ids before it in the section), ``doc_id``, ``ids``.

    With ``doc_ids``, only files that can hold them are opened, and only their frames
    decompressed.  A frame that doesn't match its checksum raises an error.
    """
    ship_package(spark)
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for file in batch.column("content"):
                content = file.as_py()
                for start, part, number, table in sections(content):
                    frame = start + np.cumsum(table["packed"]) - table["packed"]
                    at = np.cumsum(table["n_ids"]) - table["n_ids"]
                    keep = np.arange(len(table)) if wanted is None else np.flatnonzero(
                        np.isin(table["doc_id"], wanted) & (table["known"] == 1))
                    ids = [unpack(content[a:a + n]) for a, n in zip(frame[keep].tolist(), table["packed"][keep].tolist())]
                    if [zlib.crc32(x) for x in ids] != table["crc"][keep].tolist():
                        raise ValueError("a document's ids don't match their checksum")
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(keep), part), pa.int64()), pa.array(np.full(len(keep), number), pa.int64()),
                        pa.array(at[keep]), pa.array(table["doc_id"][keep], mask=table["known"][keep] == 0),
                        pa.array(ids, pa.binary())], ["part", "section", "at", "doc_id", "ids"])

    paths = [path] if wanted is None else files_with(spark, path, wanted)
    files = spark.read.format("binaryFile").load(paths or path).select("content")
    return ((files if paths else files.where("false"))
            .mapInArrow(run, "part long, section long, at long, doc_id long, ids binary"))


def with_starts(found: DataFrame) -> DataFrame:
    """Replace ``part``, ``section`` and ``at`` by ``start``: the number of ids in all files before each document.

    Needs ``n_tokens``.  Sections are few (one per some megabytes), so their running
    total is a small job.
    """
    own = found.groupBy("part", "section").agg(F.sum("n_tokens").alias("n"))
    before = own.select("part", "section",
                        (F.sum("n").over(Window.orderBy("part", "section")) - F.col("n")).alias("base"))
    return (found.join(before, ["part", "section"]).withColumn("start", F.col("base") + F.col("at"))
            .drop("part", "section", "at", "base"))


def token_files_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' ids to files, read the files back, and return each document's place and checksum."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_path(spark, "token_ids")
    write_token_files(read(spark, tables_dir, "documents"), path, tokenizer)
    found = written(read_token_files(spark, path).selectExpr(
        "part", "section", "at", "doc_id", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"), "token_places")
    return with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
