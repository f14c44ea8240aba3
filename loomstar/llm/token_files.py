"""Token ids in seekable compressed files.

Each file holds the documents of one range of doc_id, in ascending order; those without a doc_id
come last:

    frame 1 .. n     zstandard frames of whole documents, ids as little-endian uint32
    document index   skippable frame: compressed doc_id and length in ids of each document;
                     without a doc_id, 0 and the complement of the length
    seek table       skippable frame in the common seekable layout: compressed size, size and
                     checksum (low half of XXH64) of each frame, then a 9-byte footer

Frames are independent, so a reader fetches the two tables at the end of the file and then only
the frames that hold the documents it wants. Standard tools decompress the file to plain ids.
A `files.parquet` table beside the files lists those of successful tasks; leftovers of failed
attempts are never in it.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomstar.sources.snapshots import work_root

FRAME_BYTES = 1 << 20
KNOWN_WORDS = 300_000
# Byte-level vocabularies write each byte as a visible character: bytes without one are numbered
# from 256 on.
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents to one open file; `close` appends the two tables."""

    def __init__(self, sink):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.size = self.ids = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((0, ~(len(ids) // 4)) if doc_id is None else (doc_id, len(ids) // 4))
        self.open.append(ids)
        self.size += len(ids)
        self.ids += len(ids) // 4
        if self.size >= FRAME_BYTES:
            self._flush()

    def _flush(self) -> None:
        raw = b"".join(self.open)
        packed = self.packer.compress(raw)
        self.sink.write(packed)
        self.frames.append((len(packed), len(raw), _checksum(raw)))
        self.open, self.size = [], 0

    def close(self) -> None:
        if self.open:
            self._flush()
        index = self.packer.compress(np.array(self.docs, "<i8").reshape(-1, 2).T.tobytes())
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        self.frames.append((len(index) + 8, 0, _checksum(index)))
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, its ids as bytes) of the wanted documents, or of all.

    Frames without a wanted document are neither read nor decompressed.
    """
    end = source.size()
    n, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    frames = np.frombuffer(source.read_at(12 * n, end - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(frames[:, 0])])
    unpacker = zstandard.ZstdDecompressor()
    index = source.read_at(int(frames[-1, 0]) - 8, int(starts[n - 1]) + 8)
    if _checksum(index) != frames[-1, 2]:
        raise ValueError("damaged document index")
    numbers, lengths = np.frombuffer(unpacker.decompress(index), "<i8").reshape(2, -1)
    doc_ids = [number if length >= 0 else None for number, length in zip(numbers.tolist(), lengths.tolist())]
    lengths = np.where(lengths < 0, ~lengths, lengths)
    before = np.concatenate([[0], np.cumsum(lengths)])
    doc = 0
    first_id = 0
    for k in range(n - 1):
        packed, size, checksum = map(int, frames[k])
        last = int(np.searchsorted(before, first_id + size // 4, side="left"))
        here = range(doc, last)
        if wanted is None or any(doc_ids[d] in wanted for d in here):
            raw = unpacker.decompress(source.read_at(packed, int(starts[k])), max_output_size=size)
            if _checksum(raw) != checksum:
                raise ValueError(f"damaged frame {k}")
            for d in here:
                if wanted is None or doc_ids[d] in wanted:
                    at = 4 * (int(before[d]) - first_id)
                    yield doc_ids[d], int(before[d]), raw[at:at + 4 * int(lengths[d])]
        doc, first_id = last, first_id + size // 4


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """Encode texts with a byte-level tokenizer that drops white space, folds case and keeps runs
    of letters apart from everything else, so that no token reaches across them.

    Each distinct run between spaces or line ends is then encoded once and reused, also by later
    tasks of the same worker process. Plain words go straight to the tokenizer's model, without
    the normalisation and splitting that they don't need.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = tokenizer.model
    known: dict[str, bytes] = {}

    def pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode_chunk(chunk: str) -> bytes:
        word = chunk.rstrip(punctuation)
        mark = chunk[len(word):]
        if word.isascii():
            word = letters = word.lower()
            plain = word.isalpha()
        elif plain := word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        if not plain:
            return pack(tokenizer.encode(chunk, add_special_tokens=False).ids)
        ids = known.get(word)
        if ids is None:
            ids = known[word] = pack([token.id for token in model.tokenize(letters)])
        if not mark:
            return ids
        if mark not in known:
            known[mark] = pack(tokenizer.encode(mark, add_special_tokens=False).ids)
        return ids + known[mark]

    def encode(text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        new = set(chunks).difference(known)
        if new:
            if len(known) > KNOWN_WORDS:
                known.clear()
                new = set(chunks)
            for chunk in new:
                known[chunk] = encode_chunk(chunk)
        return b"".join(map(known.__getitem__, chunks))

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text of `docs` (doc_id, text) and write the files and their list to `folder`.

    `tokenizer_file` must exist on every executor. `end_id` is appended to each document; null
    and empty texts consist of it alone. Repeated rows are written as often as they occur, an
    empty table gives an empty list of files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = chunk_encoder(tokenizer_file), struct.pack("<I", end_id)
        store, base = fs.FileSystem.from_uri(folder)
        name, writer = f"tokens-{uuid.uuid4().hex}.zst", None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    writer, first = FrameWriter(store.open_output_stream(f"{base}/{name}", compression=None)), doc_id
                writer.add(doc_id, encode(text.as_py() or "") + end)
        if writer:
            writer.close()
            writer.sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": pa.array([first], pa.int64()), "docs": [len(writer.docs)], "ids": [writer.ids]})

    # Rows without a doc_id are spread by their text.
    order = [F.asc_nulls_last("doc_id"), F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(write, "file string, first_doc long, docs long, ids long").write.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str, wanted: set[int] | None = None) -> DataFrame:
    """The documents stored in `folder`, or the wanted ones: doc_id, start (ids of all documents
    before it) and ids (little-endian uint32)."""
    earlier = Window.orderBy(F.asc_nulls_last("first_doc"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files.parquet") \
        .select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as source:
                    held, size = [], 0
                    for doc_id, before, ids in read_frames(source, wanted):
                        held.append((doc_id, row["start"] + before, ids))
                        size += len(ids)
                        if size > 8 * FRAME_BYTES:
                            yield _rows(held)
                            held, size = [], 0
                    yield _rows(held)

    # The number is given, since Spark would merge so short a list into one task that reads everything.
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _rows(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*held) if held else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "ids"])


def encode_to_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write `docs` as token files in a new shared folder and describe each document as read back."""
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of every document: position, length and checksum of its ids."""
    return encode_to_files(spark.read.parquet(f"{root}/documents.parquet"))
