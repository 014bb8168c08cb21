"""Fill-in-the-middle examples from texts kept as seekable compressed frames.

1. ``store_frames`` cuts each text into independent zstandard frames and keeps,
   for every frame, how many line feeds, characters and bytes come before it.
2. ``plan_middles`` draws two line numbers and a form for every text from a hash
   of its doc_id. No text is read for this.
3. ``middle_texts`` turns the line numbers into places by decompressing only the
   frames that hold them, and joins the parts in the order of the form.
   ``middle_digests`` streams the same parts frame by frame into SHA-256 and
   rebuilds each original from the output, to prove that nothing was lost.

The forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
and ``plain`` (unchanged).

Defined results: a NULL text counts as empty; an empty text, and one that holds
a mark itself, stays plain; rows without doc_id are drawn as if it were empty;
repeated rows give equal rows; an empty table gives none. Only doc_id and text
are read, so other columns cannot clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
FRAME_BYTES = 1 << 17
BATCH_BYTES = 1 << 24
FRAMES = "frames array<struct<lines: long, chars: long, bytes: long, data: binary>>"
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"

_compressor = zstandard.ZstdCompressor(level=3)
_decompressor = zstandard.ZstdDecompressor()


def _chars(data: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def text_frames(data: bytes) -> tuple[int, list[dict]]:
    """(lines, frames) of a text. Frames end between characters; the last one
    has no data, only the totals."""
    frames, at, lines, chars = [], 0, 0, 0
    while at < len(data):
        end = min(at + FRAME_BYTES, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        part = data[at:end]
        frames.append({"lines": lines, "chars": chars, "bytes": at, "data": _compressor.compress(part)})
        lines, chars, at = lines + part.count(b"\n"), chars + _chars(part), end
    frames.append({"lines": lines, "chars": chars, "bytes": at, "data": b""})
    return lines + (data[-1:] not in (b"", b"\n")), frames


class StoredText:
    """A text that is only decompressed where it is read."""

    def __init__(self, frames: list[dict]):
        self.frames = frames

    def line_end(self, line: int) -> tuple[int, int]:
        """(bytes, characters) in the first ``line`` lines."""
        total = self.frames[-1]
        if line == 0 or line > total["lines"]:
            return (total["bytes"], total["chars"]) if line else (0, 0)
        frame = [f for f in self.frames if f["lines"] < line][-1]
        part, at = _decompressor.decompress(frame["data"]), 0
        for _ in range(line - frame["lines"]):
            at = part.find(b"\n", at) + 1
        return frame["bytes"] + at, frame["chars"] + _chars(part[:at])

    def parts(self, first: int, last: int) -> Iterator[bytes]:
        """The text from byte ``first`` to ``last``, frame by frame."""
        for frame, after in zip(self.frames, self.frames[1:]):
            at = frame["bytes"]
            if after["bytes"] > first and at < last:
                yield _decompressor.decompress(frame["data"])[max(0, first - at):last - at]


def _output(text: StoredText, form: str, cuts: tuple[int, int]) -> Iterator[bytes]:
    """The example in pieces."""
    end = text.frames[-1]["bytes"]
    spans = ((0, cuts[0]), (cuts[1], end), cuts)
    if form == "plain":
        yield from text.parts(0, end)
        return
    for i in (0, 1, 2) if form == "psm" else (1, 0, 2):
        yield MARKS[i].encode()
        yield from text.parts(*spans[i])


def restored(output: Callable[[], Iterable[bytes]], form: str) -> Iterator[bytes]:
    """The original text in pieces, from an example and its form alone.

    ``output`` starts the example anew: the suffix stands before the middle, so
    it is skipped on the first way through and read on the second.
    """
    if form == "plain":
        yield from output()
        return
    for wanted in ((0, 2), (1,)):
        part, left = None, b""
        for piece in output():
            left += piece
            while True:
                places = [(left.find(m.encode()), i) for i, m in enumerate(MARKS)]
                at, mark = min((p for p in places if p[0] >= 0), default=(max(0, len(left) - 2), None))
                if part in wanted:
                    yield left[:at]
                left = left[at:]
                if mark is None:
                    break
                part, left = mark, left[len(MARKS[mark]):]
        if part in wanted:
            yield left


def store_frames(docs: DataFrame, path: str) -> DataFrame:
    """Write all texts as frames to ``path``; returns the stored table."""
    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("bytes", pa.int64()),
                                   ("data", pa.binary())]))
        for batch in batches:
            rows, size = [], 0
            for doc, marked, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
                data = text.as_py()
                rows.append((doc, marked, *text_frames(data)))
                size += len(data)
                if size > BATCH_BYTES:
                    yield _batch(rows, names, (pa.int64(), pa.bool_(), pa.int64(), kind))
                    rows, size = [], 0
            if rows:
                yield _batch(rows, names, (pa.int64(), pa.bool_(), pa.int64(), kind))

    names = ("doc_id", "marked", "n", "frames")
    text = F.coalesce("text", F.lit(""))
    marked = reduce(Column.__or__, [F.contains(text, F.lit(m)) for m in MARKS])
    (docs.select(F.col("doc_id").cast("long"), marked.alias("marked"), text.cast("binary").alias("text"))
     .mapInArrow(compress, f"doc_id long, marked boolean, n long, {FRAMES}")
     .write.option("compression", "none").parquet(path))
    return docs.sparkSession.read.parquet(path)


def _batch(rows: list[tuple], names: Iterable[str], kinds: Iterable[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=list(names))


def plan_middles(stored: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Add ``form`` and the lines ``first`` and ``second`` between which the
    middle lies. ``percent`` of the texts are rearranged, ``spm_percent`` of
    these with the suffix first."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [d % (F.col("n") + 1) for d in draw[:2]]
    form = (F.when((F.col("n") == 0) | F.col("marked") | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < spm_percent, "spm").otherwise("psm"))
    return stored.select("doc_id", "n", form.alias("form"), F.least(*cuts).alias("first"),
                         F.greatest(*cuts).alias("second"), "frames")


def _examples(planned: DataFrame, columns: str, kinds: tuple[pa.DataType, ...],
              values: Callable[[Callable[[], Iterable[bytes]], str], tuple]) -> DataFrame:
    """``RESULT`` and the given columns, which ``values`` takes from an example."""
    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc, n, form, first, second, frames in zip(*batch.columns):
                text, form = StoredText(frames.as_py()), form.as_py()
                (a, prefix), (b, both) = text.line_end(first.as_py()), text.line_end(second.as_py())
                chars = (None, None) if form == "plain" else (prefix, both - prefix)
                rows.append((doc.as_py(), n.as_py(), form, *chars,
                             *values(lambda: _output(text, form, (a, b)), form)))
                size += sum(len(f["data"]) for f in text.frames)
                if size > BATCH_BYTES // 4:
                    yield _batch(rows, names, all_kinds)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, names, all_kinds)

    schema = f"{RESULT}, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]
    all_kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), *kinds)
    return planned.mapInArrow(make, schema)


def middle_texts(planned: DataFrame) -> DataFrame:
    """The examples: ``text`` and where its parts came from."""
    out = _examples(planned, "text binary", (pa.binary(),), lambda output, form: (b"".join(output()),))
    return out.withColumn("text", F.col("text").cast("string"))


def _sha256(parts: Iterable[bytes]) -> str:
    total = hashlib.sha256()
    for part in parts:
        total.update(part)
    return total.hexdigest()


def middle_digests(planned: DataFrame) -> DataFrame:
    """SHA-256 of each example and of the text rebuilt from it."""
    return _examples(planned, "output_sha256 string, restored_sha256 string", (pa.string(), pa.string()),
                     lambda output, form: (_sha256(output()), _sha256(restored(output, form))))
