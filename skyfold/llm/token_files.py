"""Token files: equal-length sequences and masks in Arrow's file format.

Each file holds record batches of fixed-size lists, so a reader maps the file and
takes any sequence as a view, without copying.  A second small file beside it
says where each document lies.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.words import SPACE, few_rows_a_batch

LENGTH = 2048
#: Sequences in a record batch.
ROWS = 256
#: Words whose ids a Python worker remembers before it forgets those that it met only once.
CACHE = 500_000
#: Bytes of text encoded at once, and the white space between words.
PORTION, GAPS = 1 << 20, [bytes([c]) for c in np.flatnonzero(SPACE).tolist()]
#: Quick encoding takes letters up to LATIN, but for DOTTED, whose small form is two signs, and cuts
#: MARKS off their end.  PROBES show whether a tokenizer allows that.
LATIN, DOTTED, MARKS = "\u024f", "\u0130", ".,;:!?"
PROBES = ["a", "Zz", "The", "nation", "QUEUEING", "Über", "ñandú", "Œuvre", "ǅ"]
MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Right for tokenizers that never join text across ASCII white space and drop
    it, such as lower-casing word-level BPE.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.clear()
        # How the tokenizer spells letters for its model, such as one sign per byte.
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda c: [(c, None)]
        self.spelling = {k: "".join(part for part, _ in cut(chr(k))) for k in range(128, ord(LATIN) + 1) if chr(k).isalpha()}
        probes = PROBES + [w + m * k for w in PROBES for m in MARKS for k in (1, 2)] + [w + MARKS for w in PROBES]
        named = any(t.content.strip().isalpha() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.quick = not named and [self._quick(w) for w in probes] == self._whole(probes)

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.marks: dict[str, list[int]] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)

    def forget(self) -> None:
        """Forget the words that weren't met again since they were learned or last kept."""
        words, kept = list(self.known), np.flatnonzero(self.again)
        sizes = np.diff(self.ends)
        self.ids = self.ids[np.repeat(self.again, sizes)]
        self.ends = np.concatenate(([0], np.cumsum(sizes[kept])))
        self.known = {words[k]: n for n, k in enumerate(kept.tolist())}
        self.again = np.zeros(len(kept), bool)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _quick(self, word: str) -> list[int] | None:
        """Ids of Latin letters with marks behind them, straight from the model; None for other words."""
        letters = word.rstrip(MARKS)
        if not letters.isalpha():
            return None
        small = letters.lower()
        if not small.isascii():
            if max(letters) > LATIN or DOTTED in letters:
                return None
            small = small.translate(self.spelling)
        ids = [t.id for t in self.model.tokenize(small)]
        if len(letters) < len(word):
            marks = word[len(letters) :]
            if marks not in self.marks:
                self.marks[marks] = [t.id for t in self.model.tokenize(marks)]
            ids += self.marks[marks]
        return ids

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        found = [self._quick(t) for t in texts] if self.quick else [None] * len(words)
        slow = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(slow, self._whole([texts[k] for k in slow])):
            found[k] = ids
        sizes = np.array([len(ids) for ids in found], np.int64)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.again = np.concatenate([self.again, np.zeros(len(words), bool)])

    def _encode_slices(self, slices: list[bytes]) -> list[np.ndarray]:
        """Ids of each slice; every different word is looked up once."""
        data = np.frombuffer(b" ".join(slices) + b" ", np.uint8)
        solid = ~SPACE[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False]))))
        starts, offsets = edges[::2], np.concatenate(([0], np.cumsum(edges[1::2] - edges[::2])))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])]).dictionary_encode()
        different = words.dictionary.to_pylist()
        new = [w for w in different if w not in self.known]
        if len(self.known) + len(new) > CACHE:
            self.forget()
            new = [w for w in different if w not in self.known]
            if len(self.known) + len(new) > CACHE:
                self.clear()
                new = different
        before = len(self.known)
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        self.again[at[at < before]] = True
        at = at[words.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        last = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in slices]))
        return np.split(ids, ends[last[:-1]])

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Ids of each text in turn; short texts are encoded together and long ones slice by slice."""
        waiting, size, begun = [], 0, []
        for text, end in chain(((part, end) for text in texts for part, end in word_slices(text)), [(b"", None)]):
            waiting.append((text, end))
            size += len(text)
            if size < PORTION and end is not None:
                continue
            for ids, (_, whole) in zip(self._encode_slices([t for t, _ in waiting]), waiting):
                begun.append(ids)
                if whole:
                    yield np.concatenate(begun)
                    begun = []
            waiting, size = [], 0


def word_slices(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """Cut a text between words into slices of about PORTION bytes; True marks the last."""
    lo = 0
    while len(text) - lo > PORTION:
        hi = max(text.rfind(c, lo, lo + PORTION) for c in GAPS) + 1
        if hi <= lo:
            hi = min((k for c in GAPS if (k := text.find(c, lo + PORTION)) >= 0), default=len(text))
        yield text[lo:hi], False
        lo = hi
    yield text[lo:], True


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process; its memory of words outlives a task."""
    return WordEncoder(tokenizer_json)


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The store and place of a path as Spark writes it; Spark's names for S3 differ from pyarrow's."""
    scheme, colon, rest = path.partition(":")
    if scheme == "file":
        path = "/" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        path = f"s3{colon}{rest}"
    return arrow_fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Packs a stream of ids into one file; the last sequence is padded and masked."""

    def __init__(self, path: str, kind: pa.DataType, length: int):
        self.kind, self.length = kind, length
        self.schema = pa.schema([("input_ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        files, where = _open(path)
        files.create_dir(os.path.dirname(where), recursive=True)
        self.sink = files.open_output_stream(where)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind.to_pandas_dtype()))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= ROWS * self.length:
            self._write(self.n_waiting // (ROWS * self.length) * ROWS)

    def _write(self, rows: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.kind.to_pandas_dtype())
        for lo in range(0, rows, ROWS):
            part = ids[lo * self.length : min(rows, lo + ROWS) * self.length]
            size = -(-len(part) // self.length) * self.length
            mask = np.arange(size) < len(part)
            values = np.concatenate([part, np.zeros(size - len(part), part.dtype)])
            lists = (pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (values, mask))
            self.writer.write_batch(pa.record_batch(list(lists), schema=self.schema))
        self.waiting = [ids[rows * self.length :]]
        self.n_waiting = len(self.waiting[0])

    def close(self) -> None:
        if self.n_waiting:
            self._write(-(-self.n_waiting // self.length))
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to a file's sequences and to its stream of ids."""

    def __init__(self, path: str):
        files, where = _open(path)
        local = isinstance(files, arrow_fs.LocalFileSystem)
        self.source = pa.memory_map(where) if local else files.open_input_file(where)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("input_ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the mapped file) and mask of sequence ``k``."""
        batch = self.reader.get_batch(k // ROWS)
        row = slice(k % ROWS * self.length, (k % ROWS + 1) * self.length)
        ids, mask = (batch.column(i).values for i in (0, 1))
        return ids.to_numpy()[row], mask[row]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        size, parts = ROWS * self.length, []
        for k in range(start // size, -(-stop // size)):
            ids = self.reader.get_batch(k).column(0).values.to_numpy()
            parts.append(ids[max(0, start - k * size) : stop - k * size])
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def _index_path(path: str) -> str:
    return path.removesuffix(".arrow") + ".docs.arrow"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Encode whole texts in ascending doc_id order into token files under ``path``.

    Each text's ids are followed by ``end_id``.  Null texts count as empty and
    repeated rows are written again; other columns are ignored.  An empty table
    gives no files.  Ids take two bytes where the vocabulary allows.

    Returns the manifest (file, first_doc, n_docs, n_tokens), one row per file.
    Every task attempt writes under a name of its own and the manifest names
    those that count, so retried tasks do no harm.  Any store that pyarrow can
    open will do for ``path``.
    """
    from tokenizers import Tokenizer

    small = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16
    kind = pa.uint16() if small else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, index = None, None, []
        name = f"{path}/part-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if out is None and batch.num_rows:
                encoder, out = word_encoder(tokenizer_json), SequenceWriter(name, kind, length)
            for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(t.as_py() or b"" for t in batch.column(1)) if encoder else ()):
                ids = np.append(own, np.uint32(end_id))
                index.append((doc_id, out.n_tokens, len(ids)))
                out.add(ids)
        if out is None:
            return
        out.close()
        columns = [pa.array(c, pa.int64()) for c in zip(*index)]
        files, where = _open(_index_path(name))
        table = pa.table(columns, names=["doc_id", "offset", "n_tokens"])
        with files.open_output_stream(where) as sink, pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table, max_chunksize=1 << 16)
        row = [[name], [index[0][0]], [len(index)], [out.n_tokens]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["file", "first_doc", "n_docs", "n_tokens"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    spark = docs.sparkSession
    with few_rows_a_batch(spark, 1000):
        ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read token files back: per document doc_id, start (ids before it over all files),
    n_tokens and ids_crc32 (CRC-32 of its ids as little-endian 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = SequenceFile(name)
                files, where = _open(_index_path(name))
                with files.open_input_file(where) as source:
                    reader = pa.ipc.open_file(source)
                    for k in range(reader.num_record_batches):
                        part = reader.get_batch(k)
                        offsets, sizes = (part.column(i).to_numpy() for i in (1, 2))
                        sums = [zlib.crc32(tokens.tokens(a, a + n).astype("<u4").tobytes()) for a, n in zip(offsets.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), pa.array(offsets + before), part.column(2), pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    # One row per file: small enough for a single ordered window.
    order = Window.orderBy("first_doc", "file")
    before = F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("file", before.alias("before"))
    spread = files.repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
