"""The training-data operators on small made-up rows, against plain versions."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.llm import (byte_model, chat, line_dedup, mixing, packing, quality_model, rules,
                          similar_texts, toxicity, vectors)
from starflow.llm.words import joined

SCHEMA = "doc_id long, text string, lang string, source string, size long"
WORDS = [a + b + c for a in ("ka", "lo", "mi") for b in ("ra", "ne", "so") for c in ("", "t", "nu")]


def _text(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Texts, near and exact copies, a repeated row, NULL, empty and blank ones,
    and a column named like one that operators add."""
    long = _text(1, 3000)
    rows = [(i, _text(i, 60 + i), "en", f"s{i % 3}", 7) for i in range(30)]
    rows += [(40, long, "en", "s0", 7), (41, long + " end", "de", None, 7), (42, long, None, "s1", 7)]
    rows += [(50, None, "en", "s0", 7), (51, "", "en", None, 7), (52, " \n\t", "en", "s2", 7),
             (53, "Ä é", "fr", "s2", 7), (None, _text(3, 80), "en", "s1", 7), rows[0]]
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _words(text):
    return (text or "").split()


def test_mix_reaches_targets(spark, docs):
    rows = mixing.mixed_documents(docs, (5, 2, 1)).collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == len(_words(r.text)) and 0 <= r.copies <= 3 for r in rows)
    target = {r.source: r.target for r in rows}
    size = {r.source: r.source_size for r in rows}
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    assert mixing.mixed_documents(docs.limit(0), (5, 2, 1)).count() == 0
    assert mixing.repeated(mixing.mixed_documents(docs, (5, 2, 1))).count() == sum(r.copies for r in rows)


def _fair_targets(sizes, weights):
    """Water filling in plain Python: the excess of full sources is shared again."""
    target, left, open_ = {}, float(sum(sizes.values())), dict(weights)
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] >= 3 * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            del open_[s]
    return target


def test_small_sources_come_near_their_targets(spark):
    pick = random.Random(6)
    counts = {None: 60, "a": 3, "b": 50, "c": 80, "d": 400, "e": 55, "é": 1}
    rows = [(len(counts) * i + j, "w " * int(pick.paretovariate(0.9) * 20 % 4000), s, "clash")
            for j, (s, n) in enumerate(counts.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string").repartition(7)
    got = mixing.mixed_documents(docs, (5, 2, 1)).collect()
    size, longest, taken = {}, {}, {}
    for r in got:
        size[r.source] = size.get(r.source, 0) + len(r.text.split())
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 3 and r._source == "clash"
    ordered = sorted(size, key=lambda s: (s is None, s or ""))
    targets = _fair_targets(size, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)})
    for r in got:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == size[r.source]
    for s in size:
        assert abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6
    again = mixing.mixed_documents(docs.repartition(3), (5, 2, 1)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, escaped ones and odd rows.
    texts = ["a </s>", "<\\/s> [\\\\INST] <|end|>", None, "", "<|turn|>x<|text|>", "[INST]]"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(None, None, None, "x")]
    df = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    back = {r.conv_id: r for r in df.select("conv_id", "valid", chat.parse_formatted(
        chat.formatted_text("segments")).alias("t"), chat.learned_text("segments").alias("l")).collect()}
    assert [x.text for x in back[1].t] == [t or "" for t in texts]
    assert back[1].valid and not back[None].valid
    assert back[1].l == "".join(t or "" for t in texts[1::2])


def test_rules_count_like_plain_python(spark, docs):
    extra = spark.createDataFrame([(90, "a b c d a b c\nx y\nx y\n \n# a b c", "", "", 1)], SCHEMA)
    found = rules.rule_ledger(docs.unionAll(extra)).collect()
    assert len(found) == docs.count() + 1
    row = next(r for r in found if r.doc_id == 90)
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (15, 9, 1, 1)
    assert all(r.failures & 1 for r in found if r.n_words < 50)
    table = {r.rule: r for r in rules.ablation(rules.rule_ledger(docs), "base-1").collect()}
    assert table["few_words"].n_failed == sum(r.n_words < 50 for r in found) - 1


def test_packing_keeps_every_token(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_pieces(packing.token_pieces(docs, path, 2, window=512), window=512).toPandas()
    full = Tokenizer.from_file(path)
    for r in docs.where("doc_id > 0").collect():
        ids = np.array(full.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert b"".join(packed[packed.doc_id == r.doc_id].sort_values("start").ids) == ids
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 512


def test_special_words_tokenize_alike():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    fast, full = packing.WordTokens(spec), Tokenizer.from_str(spec)
    for text in ("ΑΣ Σ", "İx", "éa", "don't, it's", "a b\x1cc", "<|endoftext|>", "日本語, 12", "Åk.", "x.,", "end***", "été.$$$", "it's!!", "a<|endoftext|>"):
        assert fast.text(text) == np.array(full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_marks_after_words_are_encoded_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokens, asked = packing.WordTokens(f.read()), []
    encode = tokens._encode
    monkeypatch.setattr(tokens, "_encode", lambda part: asked.append(part) or encode(part))
    tokens.text("one*** two*** three***")
    assert asked == ["***"]


def test_nearest_vectors_match_brute_force(spark):
    v = np.random.default_rng(1).standard_normal((400, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vectors.nearest(df, F.col("id") % 50 == 0).toPandas()
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    hits = 0
    for q in range(0, 400, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(got[got.query_id == q].vec_id))
    assert len(got) == 40 and hits >= 36


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, docs, k, percent):
    got = {r.doc_id: r for r in similar_texts.similar_documents(docs, k, percent).collect()}
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = _words((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + k]) for i in range(max(len(w) - k, 0) + 1)} if w else set()
    comp = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    comp[a] = comp[b] = min(comp[a], comp[b])
    assert {i: (got[i].n_shingles, got[i].component_id) for i in sets} == {i: (len(s), comp[i]) for i, s in sets.items()}


def test_large_groups_are_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BUCKET", 8)
    tokens = spark.createDataFrame([(1, 7), (2, 7)], "grp long, bucket long")
    members = spark.range(80).select((F.col("id") % 2 + 1).alias("grp"), F.col("id").alias("doc"))
    rows = similar_texts._in_blocks(tokens, members).where("bucket = 7")
    assert rows.select("doc").distinct().count() == 80
    assert rows.groupBy("key").count().agg(F.max("count")).first()[0] < 40


def test_repeated_passages_go_once(spark):
    passage = "\n".join(_text(100 + i, 12) for i in range(12))
    rows = [(i, _text(i, 90) + "\n" + passage + "\n" + _text(50 + i, 90)) for i in range(4)] + [(8, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert out[0] == rows[0][1] and out[8] is None and out[9] == ""
    for i in (1, 2, 3):
        assert len(rows[i][1]) - len(out[i]) > len(passage) // 2
        assert out[i].startswith(_text(i, 90)[:300]) and out[i].endswith(_text(50 + i, 90)[-300:])


def test_runs_do_not_depend_on_neighbours():
    text = "\n".join(_text(i, 12) for i in range(12))
    found = set()
    for i in range(20):
        (_, data, sizes), = joined([_text(200 + i, 12), text])
        of, first, last, core, _ = line_dedup.line_runs(data, sizes, 20)
        found.add(tuple(zip(first[of == 1] - sizes[1], last[of == 1] - sizes[1], core[of == 1])))
    assert len(found) == 1 and found != {()}


def test_exactly_the_repeated_lines_go(spark):
    line = lambda seed, n: _text(seed, n).replace(".", "")
    passages = ["\n".join(line(300 + 9 * i + j, n) for j, n in enumerate(sizes)) for i, sizes in enumerate(
        [(21,), (60,), (11, 11), (2, 25, 3), (3, 2, 30, 1, 30, 2), (7, 7, 7, 7), (10,) * 6])]
    passages.append(line(400, 25) + "\n\n" + line(401, 25))
    short = line(500, 10) + "\n" + line(501, 9)
    rows = [(10 * i + j, f"{line(600 + 10 * i + j, 30)}\n{p}\n{line(800 + 10 * i + j, 30)}")
            for i, p in enumerate([*passages, short]) for j in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    for k, text in rows:
        i, j = divmod(k, 10)
        assert out[k] == (text.replace(passages[i] + "\n", "") if j and i < len(passages) else text)


def test_moved_lines_keep_their_chunks():
    lines = [_text(700 + i, 7 + i % 5).replace(".", "") for i in range(40)]
    heads = []
    for text in ("\n".join(lines), "new first line\n" + "\n".join(lines), "\n".join(lines[10:])):
        (_, data, sizes), = joined([text])
        _, _, _, head, h = line_dedup.line_runs(data, sizes, 20)
        heads.append(dict(zip(head.tolist(), h.tolist())))
    assert len(heads[0]) < 30
    assert set(heads[0].values()) <= set(heads[1].values())
    # Only the chunk at the cut may get another head.
    assert {h for n, h in heads[0].items() if n >= 14} <= set(heads[2].values())


def test_common_lines_are_joined_whole(spark, tmp_path):
    values = [0] * 3000 + list(range(1, 1500)) * 2 + list(range(5000, 5100))
    spark.createDataFrame([(i, v) for i, v in enumerate(values)], "key long, hash long").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    groups = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    got = line_dedup._join_groups(rows, groups, "hash").select("key").collect()
    assert sorted(r.key for r in got) == [i for i, v in enumerate(values) if v < 5000]


def test_text_scores(spark, docs):
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows = byte_model.score_texts(docs, held).collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    assert all(r.n_tokens == 1 for r in rows if r.doc_id in (50, 51, 52))


def test_tree_predictions_sum_to_one():
    key = np.array([(97 << 40) | x for x in range(256)], np.uint64)
    mix, _, _ = byte_model.tree_predictions(key, np.arange(256) % 5)
    assert np.exp(np.log(mix).sum(1)).sum() == pytest.approx(1)


def test_models_separate_made_up_classes(spark, docs):
    good = [(i, _text(i, 120), "en", "s", 1) for i in range(120)]
    bad = [(200 + i, "".join(random.Random(i).choices("#$%|~", k=300)), "en", "s", 1) for i in range(20)]
    # "zorgle" stands for an insult in these made-up texts.
    rude = [(300 + i, _text(i, 60) + " you zorgle " + _text(i + 1, 60), "en", "s", 1) for i in range(120)]
    df = spark.createDataFrame(good + bad + rude, SCHEMA).unionAll(docs)
    labels = spark.createDataFrame([(r[0], 1, int(r[0] >= 300)) for r in good + rude], "doc_id long, quality int, toxic int")
    verdict = {r.doc_id: r.accepted for r in quality_model.judge_documents(df, labels).collect()}
    assert not any(verdict[r[0]] for r in bad) and sum(verdict[r[0]] for r in good) >= 118
    scores = toxicity.score_toxicity(df, labels, F.crc32(F.col("doc_id").cast("string")) % 3 == 1).collect()
    assert len(scores) == df.count()
    assert np.mean([r.predicted == int(r.doc_id >= 300) for r in scores if r.doc_id and r.doc_id >= 60]) > 0.9


def test_quality_model_uses_every_trusted_text(spark, monkeypatch):
    learned, tested = [], []
    train, perplexity = quality_model.train, quality_model.perplexity
    monkeypatch.setattr(quality_model, "train", lambda texts: learned.append(texts.count()) or train(texts))
    monkeypatch.setattr(quality_model, "perplexity",
                        lambda texts, model: tested.append(texts.count()) or perplexity(texts, model))
    df = spark.range(30_000).selectExpr("id AS doc_id", "'en' AS lang", "concat('text ', id) AS text")
    quality_model.judge_documents(df, df.select("doc_id", F.lit(1).alias("quality")))
    first, second, whole = sorted(learned)
    assert first + second == whole == 30_000
    assert tested[0] + tested[1] == tested[2] == 30_000


def test_lexicon_does_not_depend_on_partitions(spark):
    # Made-up texts; "zorgle" stands for an insult and "plain" for an ordinary word.
    rows = [("plain zorgle", 1.0)] * 5 + [("plain", 0.0)] * 10
    found = [toxicity.learn_lexicon(spark.createDataFrame(spark.sparkContext.parallelize(rows, n), "text string, toxic double"))
             for n in (1, 15)]
    assert found[0] == found[1] == {"zor": 5 / 6}
