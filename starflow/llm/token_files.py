"""Token ids of a corpus as binary files, packed by Simple-8b with escapes.

Each 64-bit word holds a 4-bit selector and 60 bits of ids, all of the width
that the selector names. An id that does not fit is an escape: its slot holds
only ones and its value follows in a list. Words are chosen for the fewest bytes
per id, escapes included. Every ``BLOCK`` ids start a new word whose place is
stored, so all blocks are packed and unpacked side by side.

A data set is a folder of files whose part numbers give their order. A file is
a sequence of frames of little-endian 64-bit words:

    magic, ids, words, escapes, documents, blocks
    per document: doc_id, its ids before this frame, its ids here (+ 2**63: no doc_id)
    per block: its first word
    packed words; escapes as 32-bit values, filled up to a whole word
    a closing word: 7 zero bytes and a line feed

Spark's text sink writes the frames (the line feed is its separator), so files
appear only when their task is committed and a lost executor leaves no halves.

Defined results: documents ascend by doc_id, NULL first, ties by a hash of the
text; a NULL text counts as empty and gives the end id alone; repeated rows are
written as often as they occur; an empty table gives no frames. Only doc_id and
text are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.llm.packing import WordTokens, splits_at_spaces

#: Bits per id, by selector.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
#: The value of a slot that holds only ones.
LIMITS = np.array([(1 << w) - 1 for w in WIDTHS], np.uint64)
#: Ids per word.
COUNTS = 60 // np.array(WIDTHS)
BLOCK = 1024
#: Ids in a full frame.
FRAME_IDS = 1 << 19
MAGIC = int.from_bytes(b"s8btoken", "little")
NO_DOC_ID = 1 << 63
DOCUMENT_SCHEMA = "part int, first long, doc_id long, n_tokens long, ids_crc32 long"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, escaped ids, first word of each block) of an array of uint32."""
    n, used, escapes = len(ids), [], []
    for s in range(len(WIDTHS)):
        large = ids >= int(LIMITS[s])
        share = np.count_nonzero(large) / max(n, 1)
        if share <= 0.9 or s == len(WIDTHS) - 1:
            used.append(s)
            escapes.append(np.zeros(n + 61, np.int32))
            np.cumsum(large, out=escapes[-1][1:n + 1])
            escapes[-1][n + 1:] = escapes[-1][n]
            if not share:
                break  # wider slots only cost more
    # All blocks walk from word to word at the same time, each word being the one
    # with the fewest bytes per id: 8 for the word and 4 for each escape.
    used, before = np.array(used)[:, None], np.concatenate(escapes)
    row, count = np.arange(len(used))[:, None] * (n + 61), COUNTS[used]
    weight = 16 * (840 // count)  # leaves room for the selector below the cost
    walk, found, chosen = np.arange(0, n, BLOCK), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    end = np.minimum(walk + BLOCK, n)
    while len(walk):
        at = row + walk
        best = ((before[at + count] - before[at] + 2) * weight + used).min(0) & 15
        found.append(walk)
        chosen.append(best)
        walk = walk + COUNTS[best]
        walk, end = walk[walk < end], end[walk < end]
    first = np.concatenate(found)
    order = np.argsort(first)
    first, selector = first[order], np.concatenate(chosen)[order]
    limit = np.repeat(LIMITS[selector], np.diff(first, append=n))
    value = np.concatenate((np.minimum(ids, limit), np.zeros(60, np.uint64)))
    words = selector.astype(np.uint64)
    # The last word of a block may also hold ids of the next one; readers stop before them.
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        for i in range(COUNTS[s]):
            words[rows] |= value[first[rows] + i] << np.uint64(4 + i * WIDTHS[s])
    return words, ids[ids >= limit], np.searchsorted(first, np.arange(0, n, BLOCK))


def unpack_ids(words: np.ndarray, escapes: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` packed."""
    selector = (words & np.uint64(15)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    block = np.searchsorted(blocks, np.arange(len(words)), "right") - 1
    first = before - before[blocks[block]] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    ids, escaped = np.zeros(n, np.uint32), np.zeros(n, bool)
    for s in np.unique(selector):
        width = WIDTHS[s]
        rows = np.flatnonzero(selector == s)
        slots = first[rows, None] + np.arange(COUNTS[s])
        inside = slots < end[rows, None]
        ones = np.uint64((1 << width) - 1)
        shifts = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(width) + np.uint64(4)
        value = ((words[rows, None] >> shifts) & ones)[inside]
        ids[slots[inside]] = value
        escaped[slots[inside]] = value == ones
    ids[escaped] = escapes
    return ids


def frame_bytes(documents: list[tuple[int | None, int, int]], ids: np.ndarray) -> bytes:
    """A frame without its last byte, the separator that the sink adds.
    ``documents`` has doc_id, ids before this frame and ids in it."""
    words, escapes, blocks = pack_ids(ids)
    head = np.array([MAGIC, len(ids), len(words), len(escapes), len(documents), len(blocks)], "<u8")
    table = np.array([((d or 0) % (1 << 64), before, n + (NO_DOC_ID if d is None else 0))
                      for d, before, n in documents], "<u8")
    return b"".join([head.tobytes(), table.tobytes(), blocks.astype("<u8").tobytes(),
                     words.astype("<u8").tobytes(), escapes.astype("<u4").tobytes(),
                     bytes(len(escapes) % 2 * 4 + 7)])


def read_frames(data: bytes) -> Iterator[tuple[list[tuple[int | None, int, int]], np.ndarray]]:
    """The (documents, ids) that make up a file."""
    words, at = np.frombuffer(data, "<u8"), 0
    while at < len(words):
        magic, n, n_words, n_escapes, n_docs, n_blocks = words[at:at + 6].tolist()
        if magic != MAGIC:
            raise ValueError("not a frame of packed token ids")
        cuts = np.cumsum([at + 6, 3 * n_docs, n_blocks, n_words, (n_escapes + 1) // 2])
        table, blocks, packed, escapes = (words[a:z] for a, z in zip(cuts, cuts[1:]))
        documents = [(None if count >= NO_DOC_ID else d, before, count % NO_DOC_ID) for d, before, count in zip(
            table[::3].astype("<i8").tolist(), table[1::3].tolist(), table[2::3].tolist())]
        yield documents, unpack_ids(packed, escapes.view("<u4")[:n_escapes], blocks.astype(np.int64), n)
        at = int(cuts[-1]) + 1


@lru_cache(1)
def _tokenizer(spec: str) -> WordTokens:
    """One tokenizer per worker process, over all its tasks."""
    return WordTokens(spec)


def _to_frames(batches: Iterable[pa.RecordBatch], tokens: WordTokens, end: bytes,
               size: int) -> Iterator[pa.RecordBatch]:
    """Encode (doc_id, text) in order; a frame is full at ``size`` ids."""
    documents, parts, room = [], [], size
    for batch in batches:
        for doc, text in zip(batch[0].to_pylist(), batch[1]):
            ids, at = tokens.text(text.as_py() or "") + end, 0
            while at < len(ids):
                part = ids[at:at + 4 * room]
                documents.append((doc, at // 4, len(part) // 4))
                parts.append(part)
                at += len(part)
                room -= len(part) // 4
                if not room:
                    yield _frame_batch(documents, parts)
                    documents, parts, room = [], [], size
    if documents:
        yield _frame_batch(documents, parts)


def _frame_batch(documents: list, parts: list[bytes]) -> pa.RecordBatch:
    frame = frame_bytes(documents, np.frombuffer(b"".join(parts), "<u4"))
    return pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str,
                      text_bytes_per_file: int = 32 << 20) -> None:
    """Write all documents with their end id, in ascending doc_id order.

    The number of files follows from the size of all texts, so a file always
    fits in a task's memory.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(docs.sparkSession.sparkContext.defaultParallelism, total // text_bytes_per_file + 1)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(int(files), *order).sortWithinPartitions(*order))
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    if not splits_at_spaces(tokenizer):
        raise ValueError("this tokenizer may join tokens across white space")
    spec, end, size = docs.sparkSession.sparkContext.broadcast(tokenizer), np.uint32(end_id).tobytes(), FRAME_IDS
    (ordered.mapInArrow(lambda b: _to_frames(b, _tokenizer(spec.value), end, size), "frame binary")
     # A cast from binary keeps every byte.
     .select(F.col("frame").cast("string")).write.option("lineSep", "\n").text(path))


def _documents(batches: Iterable[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    _tokenizer.cache_clear()  # this worker may have written files before
    for batch in batches:
        for part, content in zip(batch[0].to_pylist(), batch[1]):
            first, open_doc = 0, None
            for documents, ids in read_frames(content.as_buffer()):
                rows, at = [], 0
                for doc, before, n in documents:
                    here = ids[at:at + n].tobytes()
                    at += n
                    if before:
                        open_doc[2].append(here)
                        continue
                    if open_doc:
                        rows.append(open_doc)
                    open_doc = (first + at - n, doc, [here])
                first += len(ids)
                yield _document_batch(part, rows, with_ids)
            if open_doc:
                yield _document_batch(part, [open_doc], with_ids)


def _document_batch(part: int, rows: list[tuple[int, int | None, list[bytes]]], with_ids: bool) -> pa.RecordBatch:
    ids = [b"".join(parts) for _, _, parts in rows]
    numbers = ([part] * len(rows), [r[0] for r in rows], [r[1] for r in rows], [len(x) // 4 for x in ids],
               [crc32(x) for x in ids])
    columns = [pa.array(c, pa.int64()) for c in numbers] + [pa.array(ids, pa.binary())] * with_ids
    columns[0] = columns[0].cast(pa.int32())
    return pa.RecordBatch.from_arrays(
        columns, names=["part", "first", "doc_id", "n_tokens", "ids_crc32", "ids"][:len(columns)])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(part, first, doc_id, n_tokens, ids_crc32, ids): every document, its file's
    part number and its place in the file; ids as little-endian uint32. Without
    ids, the documents are read and summed up, but do not leave the Python worker."""
    files = (spark.read.format("binaryFile").load(path).where("length > 0")
             .select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("part"), "content"))
    return files.mapInArrow(lambda b: _documents(b, with_ids), DOCUMENT_SCHEMA + ", ids binary" * with_ids)


def document_index(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the ids of all documents before each one.

    ``documents`` has part, first and n_tokens. It is stored under ``path``,
    so the token files are read once; only one row per file is summed up in order.
    """
    documents.write.parquet(path)
    stored = documents.sparkSession.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return stored.join(files, "part").withColumn("start", F.col("first") + F.col("before")).drop("before")
