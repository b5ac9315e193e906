"""Token ids of a collection in binary files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of 1,024. A block keeps
its smallest id apart and packs the differences to it in as many bits as most of
them need; the few larger ones are patched from a list of exceptions. An index
of where each block starts allows any range of ids to be read by itself.

Layout, all numbers little-endian::

    blocks      base uint32, exceptions uint16, bits uint8, 0; packed differences;
                places (uint16) and high bits (uint32) of the exceptions
    documents   id int64, NULL flag uint8 and end uint64 of each, as three arrays
    index       start of each block, uint64
    footer      ids, documents and start of the documents, uint64; "PFORIDS1"

Documents are written by ascending id, NULL ids first, and equal ids by text.

Defined cases: a NULL text counts as empty; an empty document is its end id
alone; rows that repeat an id are documents of their own. Files of failed tasks
stay unread, as only finished tasks list theirs.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.byte_words import coded, text_bytes, text_slices
from corpuskit.llm.text import stored, text_or_empty
from corpuskit.llm.web_archive import file_system

END_ID = 0
BLOCK = 1024
# Share of a block's ids that fit the packed width; the others are exceptions.
PACKED_SHARE = 0.95
# A task starts a new file once the current one has so many ids.
FILE_IDS = 2**26
# Texts are encoded, and ids read back, in parts of about this size.
PART_BYTES = 2**23
# Distinct words whose ids a worker process keeps at hand.
KEPT_WORDS = 450_000
MAGIC = b"PFORIDS1"


class WordEncoder:
    """Token ids of whole texts by a byte-level tokenizer, with the ids of words kept from one text to the next.

    Such a tokenizer never joins a space to the character before it, unless
    that is white space too. So texts can be cut before those spaces, and each
    distinct piece needs to be encoded only once.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        # The vocabulary writes the space as this letter.
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id behind it, and the number of ids of each text."""
        data, ends = text_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[ends] = True
        is_start[self.cuts(data)] = True
        starts = np.flatnonzero(is_start[:-1])
        codes, pieces = coded(data, starts)
        encoded = self.encoded(pieces.to_pylist())
        size = np.array([len(e) // 4 for e in encoded], "int32")
        at = np.cumsum(size, dtype="int32") - size
        lengths = size[codes]
        flat = np.frombuffer(b"".join(encoded), "<u4")
        # Each text's pieces in turn, with room for the end id.
        before = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, ends)]
        total = before[1:] - before[:-1] + 1
        found = np.full(int(total.sum()), END_ID, "<u4")
        is_end = np.zeros(len(found), bool)
        is_end[np.cumsum(total) - 1] = True
        # The place in flat grows by one within a piece.
        shift = at[codes] - (np.cumsum(lengths, dtype="int32") - lengths)
        found[~is_end] = flat[np.repeat(shift, lengths) + np.arange(len(found) - len(total), dtype="int32")]
        return found, total

    @staticmethod
    def cuts(data: np.ndarray) -> np.ndarray:
        """Spaces behind a character that is surely not white space."""
        at = np.flatnonzero(data == 32)
        at = at[at >= 3]
        last, second, third = data[at - 1], data[at - 2], data[at - 3]
        # All white space outside ASCII begins with one of the bytes C2, E1, E2 and E3.
        wide = (last >= 0x80) & (second != 0xC2) & ~((second >= 0x80) & (second < 0xC0) & (third >= 0xE1) & (third <= 0xE3))
        return at[(last > 32) & (last < 0x7F) | wide]

    def encoded(self, pieces: list[str]) -> list[bytes]:
        new = [p for p in pieces if p not in self.known]
        fresh: dict[str, bytes] = {}
        plain = [p for p in new if p[0] == " " and p.count(" ") == 1 and not p[-1].isspace()]
        odd = [p for p in new if p[0] != " " or p.count(" ") != 1 or p[-1].isspace()]
        for group in (plain[i : i + 100] for i in range(0, len(plain), 100)):
            # One call for many pieces: the ids that begin with a space tell them apart.
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(group)], add_special_tokens=False)[0].ids, "<u4")
            at = np.flatnonzero(self.after_space[ids])
            if len(at) == len(group):
                data, at = ids.tobytes(), [*(4 * at).tolist(), 4 * len(ids)]
                fresh.update((p, data[i:j]) for p, i, j in zip(group, at, at[1:]))
            else:
                odd += group
        encoded = self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)
        fresh.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(odd, encoded))
        found = [self.known[p] if p in self.known else fresh[p] for p in pieces]
        # Frequent words come early, so the first ones stay.
        room = KEPT_WORDS - len(self.known)
        self.known.update(list(fresh.items())[:room] if room > 0 else ())
        return found


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each number below 2**32 needs."""
    return np.frexp(values.astype("float64"))[1]


def packed_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of 1,024 ids each; the last one is filled up with its smallest id."""
    missing = -len(ids) % BLOCK
    if missing:
        ids = np.append(ids, np.full(missing, ids[len(ids) // BLOCK * BLOCK :].min(), ids.dtype))
    rows = ids.reshape(-1, BLOCK).astype("uint64")
    base = rows.min(axis=1)
    rows -= base[:, None]
    rank = int(PACKED_SHARE * (BLOCK - 1))
    widths = _bits(np.partition(rows, rank, axis=1)[:, rank])
    blocks: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        of_width = np.flatnonzero(widths == width)
        mine = rows[of_width]
        high = (mine >> np.uint64(width)).astype("<u4")
        lanes = (mine & np.uint64((1 << int(width)) - 1)).reshape(-1, 64, BLOCK // 64)
        # 64 numbers of w bits fill w words of 64 bits, side by side in 16 lanes.
        words = np.zeros((len(mine), int(width), BLOCK // 64), "<u8")
        for i in range(64 if width else 0):
            word, shift = divmod(i * int(width), 64)
            words[:, word] |= lanes[:, i] << np.uint64(shift)
            if shift + width > 64:
                words[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
        for at, packed, above in zip(of_width, words, high):
            places = np.flatnonzero(above)
            head = struct.pack("<IHBx", int(base[at]), len(places), int(width))
            blocks[at] = head + packed.tobytes() + places.astype("<u2").tobytes() + above[places].tobytes()
    return blocks


def unpacked_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at these places of ``data``."""
    heads = [struct.unpack_from("<IHB", data, at) for at in starts.tolist()]
    base, exceptions, widths = (np.array(column, "int64") for column in zip(*heads))
    rows = np.zeros((len(starts), BLOCK), "uint64")
    for width in np.unique(widths):
        of_width = np.flatnonzero(widths == width)
        packed = [np.frombuffer(data, "<u8", int(width) * BLOCK // 64, int(starts[i]) + 8) for i in of_width]
        words = np.stack(packed).reshape(len(of_width), int(width), BLOCK // 64)
        lanes = np.zeros((len(of_width), 64, BLOCK // 64), "uint64")
        for i in range(64 if width else 0):
            word, shift = divmod(i * int(width), 64)
            lanes[:, i] = words[:, word] >> np.uint64(shift)
            if shift + width > 64:
                lanes[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
        rows[of_width] = lanes.reshape(-1, BLOCK) & np.uint64((1 << int(width)) - 1)
    for i in np.flatnonzero(exceptions):
        n, at = int(exceptions[i]), int(starts[i]) + 8 + int(widths[i]) * BLOCK // 8
        places = np.frombuffer(data, "<u2", n, at)
        rows[i, places] |= np.frombuffer(data, "<u4", n, at + 2 * n).astype("uint64") << np.uint64(widths[i])
    return (rows + base[:, None].astype("uint64")).astype("<u4").ravel()


class TokenFile:
    """A written file: its documents, and any range of its ids."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self.file = file
        footer = self._read(size - 32, size)
        self.n_ids, n_docs, self.blocks_end = struct.unpack_from("<QQQ", footer)
        if footer[24:] != MAGIC:
            raise ValueError("not a file of token ids")
        rest = self._read(self.blocks_end, size - 32)
        self.ids = np.frombuffer(rest, "<i8", n_docs)
        self.is_null = np.frombuffer(rest, "u1", n_docs, 8 * n_docs).astype(bool)
        self.ends = np.frombuffer(rest, "<u8", n_docs, 9 * n_docs).astype("int64")
        self.starts = np.append(np.frombuffer(rest, "<u8", -1, 17 * n_docs), self.blocks_end).astype("int64")

    def _read(self, start: int, stop: int) -> bytes:
        self.file.seek(start)
        return self.file.read(stop - start)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only the blocks that hold them are read."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        places = self.starts[first : last + 1]
        ids = unpacked_blocks(self._read(int(places[0]), int(places[-1])), places[:-1] - places[0])
        return ids[start - first * BLOCK : stop - first * BLOCK]


class _Writer:
    """Writes one file; ids wait until they fill a block."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.at, self.n_ids = file, 0, 0
        self.starts: list[int] = []
        self.waiting = np.zeros(0, "<u4")
        self.docs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, doc_ids: np.ndarray, is_null: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs.append((doc_ids, is_null, self.n_ids + np.cumsum(lengths)))
        self.n_ids += len(ids)
        ids = np.concatenate([self.waiting, ids])
        full = len(ids) // BLOCK * BLOCK
        self._write(ids[:full])
        self.waiting = ids[full:]

    def _write(self, ids: np.ndarray) -> None:
        blocks = packed_blocks(ids) if len(ids) else []
        for block in blocks:
            self.starts.append(self.at)
            self.at += len(block)
        self.file.write(b"".join(blocks))

    def close(self) -> None:
        self._write(self.waiting)
        doc_ids, is_null, ends = (np.concatenate(c) for c in zip(*self.docs))
        self.file.write(doc_ids.astype("<i8").tobytes() + is_null.astype("u1").tobytes() + ends.astype("<u8").tobytes())
        self.file.write(np.array(self.starts, "<u8").tobytes())
        self.file.write(struct.pack("<QQQ", self.n_ids, len(doc_ids), self.at) + MAGIC)


def written(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents into files under ``folder``; returns ``(path, n_docs, n_ids, start)`` for each file.

    ``start`` is the number of ids in all files before. The tokenizer must be a
    byte-level one, in a file that every worker can read at the same path.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, count = word_encoder(tokenizer_file), None, 0
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)

        def finish() -> pa.RecordBatch:
            writer.close()
            writer.file.close()
            n_docs = sum(len(d[0]) for d in writer.docs)
            row = {"part": [TaskContext.get().partitionId()], "nth": [count], "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_ids": [writer.n_ids]}
            return pa.RecordBatch.from_pydict(row)

        for batch in (part for whole in batches for part in text_slices(whole, 1, PART_BYTES)):
            if writer is None:
                name = f"{uuid.uuid4().hex}.ids"
                writer = _Writer(files.open_output_stream(f"{base}/{name}"))
            doc_ids = batch.column(0)
            writer.add(doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(False), *encoder.ids(batch.column(1)))
            if writer.n_ids >= FILE_IDS:
                yield finish()
                writer, count = None, count + 1
        if writer:
            yield finish()

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text"))
    in_order = texts.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
    listed = stored(in_order.mapInArrow(write, "part bigint, nth bigint, path string, n_docs bigint, n_ids bigint"), "token-file-list")
    # One row for each file.
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return listed.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("bigint").alias("start"))


def read_back(files: DataFrame) -> DataFrame:
    """``(id, start, ids)`` for every document in the files that :func:`written` lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for batch in batches for p, s in zip(*(c.to_pylist() for c in batch.columns))):
            system, name = file_system(path)
            with system.open_input_file(name) as opened:
                file = TokenFile(opened, opened.size())
                firsts = np.concatenate([[0], file.ends[:-1]])
                at = 0
                while at < len(file.ids):
                    stop = max(at + 1, int(np.searchsorted(file.ends, firsts[at] + PART_BYTES // 4, "right")))
                    ids = file.read(int(firsts[at]), int(file.ends[stop - 1]))
                    ends = np.append(firsts[at:stop], file.ends[stop - 1]) - firsts[at]
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4")))
                    doc_ids = pa.array(file.ids[at:stop], pa.int64(), mask=file.is_null[at:stop])
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + firsts[at:stop]), lists], ["id", "start", "ids"])
                    at = stop

    files = stored(files.select("path", "start"), "token-file-starts")
    # A task for each file; the rows are too small for Spark to see their weight.
    return files.repartition(max(1, files.count())).mapInArrow(read, "id bigint, start bigint, ids array<int>")
