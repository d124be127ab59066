"""Token files that can be read document by document.

A file holds documents in ascending id order, those without an id first, as independent Zstandard frames, each with
whole documents. After them come two skippable frames, which any Zstandard reader passes
over: the document index (ids and lengths) and the seek table of the public seekable
format, with each frame's sizes and checksum. A reader thus fetches the end of the file,
then only the frames that hold the documents it wants, and detects damage in each of them.

The corpus is range-partitioned by id and every partition becomes one file, so no task
sees more than its share. A file's name is new for each attempt of a task, and only files
of successful attempts are listed in the manifest.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialtrust.llm.storage import stored

END_ID = 1
FRAME_TOKENS = 1 << 18
INDEX_MAGIC = 0x184D2A5D
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CACHED_WORDS = 400_000
CACHED_LETTERS = 1_000_000
_BATCH_CHARS = 1 << 21
_JOINED_WORDS = 1000

_MANIFEST = "path string, first_id long, last_id long, n_documents long, n_tokens long"


class WordEncoder:
    """Encodes texts word by word through the tokenizer, each distinct word once.

    The tokenizer's pattern never joins characters across ASCII blanks, nor a Latin letter
    and the ASCII marks behind it, and it ignores case. So the ids of a text are those of
    its words in a row, and words that differ in case or final marks share their letters'
    ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters: dict[str, bytes] = {}
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _encode_letters(self, words: list[str]) -> None:
        """Encode many words of letters in one call and cut the ids where words end."""
        for k in range(0, len(words), _JOINED_WORDS):
            part = words[k : k + _JOINED_WORDS]
            ids = self._ids([" ".join(part)])[0]
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(part):
                body, places = ids.tobytes(), [0, *ends.tolist()]
                self.letters.update(zip(part, map(body.__getitem__, map(slice, places, places[1:])), strict=True))
            else:
                self.letters.update(zip(part, (x.tobytes() for x in self._ids(part)), strict=True))

    def _learn(self, words: list[bytes]) -> None:
        cores, rests = [], []
        for text in b" ".join(words).decode().split(" "):
            core = text.rstrip(string.punctuation)
            if core.isalpha() and (core.isascii() or max(core) < "\u0130"):
                cores.append(core.lower())
                rests.append(text[len(core) :])
            else:
                cores.append("")
                rests.append(text)
        self.letters[""] = b""
        self._encode_letters(list(set(cores) - self.letters.keys()))
        others = list(set(rests))
        ids = dict(zip(others, (x.tobytes() for x in self._ids(others)), strict=True))
        both = map(bytes.__add__, map(self.letters.__getitem__, cores), map(ids.__getitem__, rests))
        self.known.update(zip(words, both, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        split = [text.encode().split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if len(self.letters) > CACHED_LETTERS:
            self.letters.clear()
        new = list(set().union(*split) - self.known.keys())
        if new:
            self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > 64:
                del self.known[word]
                self.letters.pop(word.decode().rstrip(string.punctuation).lower(), None)
        return encoded


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return WordEncoder(path)


def encoded(words: WordEncoder, texts: pa.Array) -> Iterator[bytes]:
    """Token ids of each text, a bounded number of characters at a time; a null is empty."""
    texts = texts.fill_null("")
    sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // _BATCH_CHARS)) + 1):
        if len(rows):
            yield from words.encode(texts.slice(rows[0], len(rows)).to_pylist())


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(uri)


def _skippable(magic: int, body: bytes) -> bytes:
    return struct.pack("<II", magic, len(body)) + body


class FileWriter:
    """Writes one token file, frame by frame."""

    def __init__(self, folder: str):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.tokens.zst"
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.frames: list[tuple[int, int, int]] = []
        self.open: list[bytes] = []
        self.held = 0

    def add(self, document: int | None, ids: bytes) -> None:
        self.ids.append(document)
        self.lengths.append(len(ids) // 4)
        self.open.append(ids)
        self.held += len(ids) // 4
        if self.held >= FRAME_TOKENS:
            self.flush()

    def flush(self) -> None:
        if self.open:
            body = b"".join(self.open)
            packed = self.compressor.compress(body)
            self.frames.append((len(packed), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))
            self.out.write(packed)
            self.open, self.held = [], 0

    def close(self) -> None:
        self.flush()
        # The length of a document without an id is stored as its complement, a negative number.
        lengths = [length if k is not None else ~length for k, length in zip(self.ids, self.lengths, strict=True)]
        index = np.array([k or 0 for k in self.ids], "<i8").tobytes() + np.array(lengths, "<i8").tobytes()
        self.out.write(_skippable(INDEX_MAGIC, self.compressor.compress(index)))
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE_MAGIC)
        self.out.write(_skippable(SEEK_TABLE_MAGIC, table + footer))
        self.out.close()


def _write(folder: str, tokenizer: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, out = encoder(tokenizer), None
    end = struct.pack("<I", end_id)
    for batch in batches:
        for document, tokens in zip(batch.column(0).to_pylist(), encoded(words, batch.column(1)), strict=True):
            out = out or FileWriter(folder)
            out.add(document, tokens + end)
    if out:
        out.close()
        yield pa.record_batch(
            [
                [f"{folder}/{out.name}"],
                pa.array([out.ids[0]], pa.int64()),
                pa.array([out.ids[-1]], pa.int64()),
                [len(out.ids)],
                [sum(out.lengths)],
            ],
            names=["path", "first_id", "last_id", "n_documents", "n_tokens"],
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode every text, append `end_id`, and write token files into `folder`.

    Returns the manifest: path, first_id, last_id, n_documents, n_tokens and start, the number of
    tokens in all files before this one. A null text counts as empty and gives just the
    end id. Rows that repeat an id are all kept, next to each other. Rows without an id
    come first, spread over files by their text. An empty table gives no file. Other
    columns are not read.
    """
    rows = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id", F.when(F.col("id").isNull(), F.xxhash64("text")))
        .sortWithinPartitions("id")
    )
    manifest = stored(rows.mapInArrow(partial(_write, folder, tokenizer, end_id), _MANIFEST), "manifest")
    before = Window.orderBy("first_id", "last_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_file(uri: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Documents of a token file: id, tokens before it in the file, its ids as bytes.

    With `wanted`, only frames that hold one of these documents are read and decompressed.
    A frame that doesn't match its checksum raises ValueError.
    """
    system, path = open_folder(uri)
    unpack = zstandard.ZstdDecompressor()
    with system.open_input_file(path) as source:
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        source.seek(size - 9 - 12 * count)
        frames = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        begins, places = np.r_[0, np.cumsum(frames[:, 1] // 4)], np.r_[0, np.cumsum(frames[:, 0])]
        source.seek(int(places[-1]))
        _, packed = struct.unpack("<II", source.read(8))
        index = np.frombuffer(unpack.decompress(source.read(packed)), "<i8").reshape(2, -1)
        ids = [k if length >= 0 else None for k, length in index.T.tolist()]
        starts = np.r_[0, np.cumsum(np.where(index[1] < 0, ~index[1], index[1]))]
        for k, (length, _, checksum) in enumerate(frames):
            rows = range(*np.searchsorted(starts[:-1], begins[k : k + 2]))
            if wanted is not None and wanted.isdisjoint(ids[rows.start : rows.stop]):
                continue
            source.seek(int(places[k]))
            body = unpack.decompress(source.read(int(length)))
            if xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {k} of {uri} is damaged")
            for row in rows:
                if wanted is None or ids[row] in wanted:
                    a, b = starts[row : row + 2] - begins[k]
                    yield ids[row], int(starts[row]), body[4 * a : 4 * b]


def _read(wanted: set[int] | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
            found: list[tuple[int | None, int, bytes]] = []
            held = 0
            for document in read_file(path, wanted):
                found.append(document)
                held += len(document[2])
                if held >= 4 * FRAME_TOKENS:
                    yield _documents(found, before)
                    found, held = [], 0
            yield _documents(found, before)


def _documents(found: list[tuple[int | None, int, bytes]], before: int) -> pa.RecordBatch:
    ids, starts, tokens = zip(*found, strict=True) if found else ((), (), ())
    return pa.record_batch(
        [pa.array(ids, pa.int64()), pa.array([before + x for x in starts], pa.int64()), pa.array(tokens, pa.binary())],
        names=["doc_id", "start", "ids"],
    )


def read_token_files(manifest: DataFrame, wanted: set[int] | None = None) -> DataFrame:
    """Read documents back, each file in its own task: doc_id, start (tokens of all
    documents before it) and ids (little-endian 32-bit integers). `wanted` limits the
    result to these ids and reads only their frames."""
    files = manifest.select("path", "start")
    files = files.repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(partial(_read, wanted), "doc_id long, start long, ids binary")
