"""Token files: every id comes back, in order, from the files alone."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starflow.llm import token_files

_random = np.random.default_rng(5)


@pytest.mark.parametrize("ids", [
    [], [0], [2**32 - 1] * 5000, [0] * 9000, _random.integers(0, 2**32, 4097),
    _random.zipf(1.3, 60_000) % 49_408, [1, 2**30 - 1, 2**30, 3] * 2000], ids=len)
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    frame = token_files.frame_bytes([(7, 0, len(ids))], ids) + b"\n"
    assert len(frame) % 8 == 0
    (documents, found), = token_files.read_frames(frame)
    assert documents == [(7, 0, len(ids))] and (found == ids).all()


def test_small_ids_take_less_than_two_bytes():
    ids = (_random.zipf(1.3, 100_000) % 49_408).astype(np.uint32)
    assert len(token_files.frame_bytes([(1, 0, len(ids))], ids)) < 2 * len(ids)


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    pick = random.Random(4)
    words = ["one", "Two,", "three.", "4", "été", "日本", "\n", "x\ty"]
    rows = [(i * 37 % 101 - 20, " ".join(pick.choices(words, k=i * 3)), 9) for i in range(101)]
    rows += [(500, None, 1), (501, "", 1), (None, "no id", 1), (502, "long " * 40_000, 1), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Small frames, so that the long document lies in several.
    monkeypatch.setattr(token_files, "FRAME_IDS", 10_000)
    path = str(tmp_path)
    token_files.write_token_files(docs, tokenizer, 2, f"{path}/files", text_bytes_per_file=20_000)
    found = token_files.read_token_files(spark, f"{path}/files").withColumn("crc", F.crc32("ids"))
    got = token_files.document_index(found, f"{path}/index").orderBy("start").collect()

    full, at = Tokenizer.from_file(tokenizer), 0
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: -10**9 if d is None else d)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        ids = np.array(full.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.crc, r.ids_crc32) == (at, len(ids), *[zlib.crc32(ids.tobytes())] * 2)
        at += len(ids)


def test_empty_table_gives_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, tokenizer, 2, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
