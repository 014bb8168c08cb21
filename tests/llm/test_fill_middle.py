"""Fill-in-the-middle examples against plain Python, and back to the originals."""

import hashlib
import random
import re

import pytest

from starflow.llm import fill_middle


def _expected(doc_id, text, percent):
    text, lines = text or "", re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_examples_match_plain_python(spark, tmp_path, percent):
    pick = random.Random(2)
    # The long texts fill several frames; "日" checks that frames end between characters.
    long = "".join(pick.choice(["é日", "ab\n", "c d", "\n", "<P"]) for _ in range(200_000))
    texts = [None, "", "\n", "\n\nx", "no line end", "a<M>b\nc", long, long + "é", "日" * 150_000]
    texts += ["".join(pick.choices("ab\né<", k=9)) for _ in range(150)]
    rows = [(i, x, "clash") for i, x in enumerate(texts)] + [(None, "a\nb\nc\n", ""), (3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(6)
    planned = fill_middle.plan_middles(fill_middle.store_frames(docs, str(tmp_path / "frames")), percent=percent)
    examples = {r.doc_id: r for r in fill_middle.middle_texts(planned).collect()}
    digests = fill_middle.middle_digests(planned).collect()
    assert len(digests) == len(rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    original = {r[0]: r[1] for r in rows}
    for r in digests:
        *numbers, output = _expected(r.doc_id, original[r.doc_id], percent)
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == numbers
        assert examples[r.doc_id].text == output
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(original[r.doc_id] or ""))


def test_only_frames_with_a_cut_are_read(monkeypatch):
    _, frames = fill_middle.text_frames(b"some words\n" * 100_000)
    text, read = fill_middle.StoredText(frames), []

    class Counting:
        def decompress(self, data):
            read.append(data)
            return real.decompress(data)

    real = fill_middle._decompressor
    monkeypatch.setattr(fill_middle, "_decompressor", Counting())
    assert text.line_end(70_000) == (770_000, 770_000)
    assert len(read) == 1 and len(frames) > 8


def test_empty_table_gives_no_examples(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    stored = fill_middle.store_frames(docs, str(tmp_path / "frames"))
    assert fill_middle.middle_texts(fill_middle.plan_middles(stored)).count() == 0
