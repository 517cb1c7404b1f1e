"""The corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kwatera.llm import decontamination, language, near_duplicates, packing, personal_data, quality, repeated_passages, shards, term_fingerprints, warc
from kwatera.llm.components import connected
from kwatera.llm.jobs import tokenizer_file
from kwatera.llm.scratch import Stage, shared_folder
from kwatera.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, lang string, score string"


def _prose(seed, n, words=400):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ka", "lo", "mi", "ter", "sun", "ve"]) for _ in range(2 + rnd.randrange(3))) for _ in range(n))


def _docs(spark):
    """Made-up texts with copies, near copies, nulls, empty and long ones."""
    base = [_prose(i, 60 + 10 * i) for i in range(12)]
    edited = base[3].split()
    edited[5] = "changed"
    texts = [*base, base[0], base[0], " ".join(edited), None, None, "", "ab", _prose(99, 9000), base[4][:200] + _prose(5000, 30)]
    return spark.createDataFrame([(i, t, "xx", None) for i, t in enumerate(texts)], DOCS), texts


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.xxhash64("id")).alias("key"), (F.col("id") % 50 + 1).alias("bytes"), F.lit(1).alias("shard_note"))
    got = shards.size_balanced_shards(rows, "key", "bytes", 7).toPandas()
    sizes = got.groupby("shard")["bytes"].sum()
    assert len(got) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 0.02 * sizes.mean() + 100
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert shards.size_balanced_shards(rows.limit(0), "key", "bytes", 7).count() == 0


def test_archives_round_trip_and_salvage(spark):
    rows = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c", ""), (5, "http://d", "é\r\n\r\nWARC/1.0\r\n")]
    folder = f"{shared_folder(spark)}/warc"
    warc.write_archives(spark.createDataFrame(rows, "n long, url string, html string"), "n", "url", "html", folder)
    got = {r.number: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, folder).collect()}
    assert got == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 16)}
    import gzip

    records = [warc.record_bytes(i, "u", b"x" * 50, None) for i in range(4)]
    members = [gzip.compress(r) for r in records]
    for parts in (members, records):  # deliberately damaged: cut the second, put noise before the last
        data = parts[0] + parts[1][:-60] + parts[2] + b"noise" + parts[3]
        found = list(warc.salvage(data))
        assert [f.headers["warc-record-id"][-2] for f in found if f.reason is None] == ["0", "2", "3"]
        assert sum(f.length for f in found) == len(data) and sum(f.reason is not None for f in found) == 2


def test_archives_compressed_as_a_whole_are_salvaged():
    import gzip

    # made-up records, deliberately damaged below
    records = [warc.record_bytes(i, "u", random.Random(i).randbytes(40_000), None) for i in range(8)]
    numbers = lambda data: [f.headers["warc-record-id"][-2] for f in warc.salvage(data) if f.reason is None]
    spoilt = bytearray(records[3])
    spoilt[-100] ^= 1
    one_bad = gzip.compress(b"".join([*records[:3], spoilt, *records[4:]]))
    assert numbers(one_bad) == list("0124567") and sum(f.reason is not None for f in warc.salvage(one_bad)) == 1
    whole = gzip.compress(b"".join(records[:7]))
    last = gzip.compress(records[7])
    assert numbers(whole[:-100] + last) == list("0123457")
    assert numbers(whole[:-8] + b"damaged!" + last) == list("01234567")
    found = list(warc.salvage(whole[:-100]))
    assert found[-1].reason and found[-1].offset + found[-1].length == len(whole) - 100


def test_tokens_equal_those_of_the_library(spark):
    texts = ["It's the dog's — 12 a.m.!", "'sun ''s x're", "Éà ñ ß × ÷ Straße", "İstanbul Ω 漢字", "", "a b <|endoftext|>", "don't, we'll I'd  90% (x)"]
    plain = Tokenizer.from_file(tokenizer_file())
    for text, ids in zip(texts, WordTokenizer(tokenizer_file()).encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_uses_every_token_once(spark):
    docs, texts = _docs(spark)
    got = packing.pack_documents(docs, "text", tokenizer_file(), window=256, shard_tokens=4000).toPandas()
    plain = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = got[got.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
    assert got.groupby("sequence_id").length.sum().max() <= 256


def test_long_texts_are_matched_by_all_their_tokens(spark):
    # the subject fills the full window of the long text, and only filler is left after it
    subject, filler = _prose(1, 25), "one two three four"
    plain = Tokenizer.from_file(tokenizer_file())
    ids = lambda t: [*plain.encode(t, add_special_tokens=False).ids, 1]
    long = " ".join([subject] * 3)
    texts = [f"{long} {filler}", *[f"{_prose(50 + i, 25)} {filler}" for i in range(20)], subject]
    given = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    rows = packing.token_rows(given, tokenizer_file(), 1, len(ids(long)) - 1)
    counts = packing.document_counts(rows)
    assert {i: n for i, n in enumerate(counts.tolist()) if n} == Counter(i for t in texts for i in set(ids(t)))
    idf = np.log(len(texts) / np.maximum(counts, 1))
    index = packing.LexicalIndex([packing.term_counts(r.rest, r.ahead) for r in rows.orderBy("row").collect()], idf)
    assert index.neighbours(0, np.arange(len(texts)) > 0)[0] == 21


def test_components_of_chains_hubs_and_random_edges(spark):
    rnd = random.Random(4)
    chain, hub = [(i, i + 1) for i in range(300)], [(1000, 1001 + i) for i in range(300)]
    edges = [*chain, *hub, *[(2000 + rnd.randrange(400), 2000 + rnd.randrange(400)) for _ in range(250)], (5, 5), (1, 0)]
    root = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in root:
        before = dict(root)
        for a, b in edges:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    for parts in (1, 16):
        stage = Stage(spark)
        rows = stage.write(spark.createDataFrame(edges, "a long, b long").repartition(parts), "given")
        got = {r.node: r.root for r in connected(rows, stage, "c").collect()}
        assert got.keys() == root.keys()
        assert len(set(got.values())) == len(set(root.values())) == len({(got[n], root[n]) for n in root})


def test_near_duplicates_join_copies_only(spark):
    docs, _ = _docs(spark)
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs, "doc_id", "text").collect()}
    assert {k for k, v in got.items() if v == 0} == {0, 12, 13} and got[14] == 3 and got[16] == got[15] == 15
    assert len(got) == 21 and len(set(got.values())) == 17


def test_weighted_signatures_estimate_weighted_similarity():
    items = near_duplicates.mix(np.arange(300))
    a, b = np.ones(300) * 1.5, np.ones(300) * 1.5
    b[:100] = 0.5
    x, y = (near_duplicates.dart_minhash(items, w, 2000) for w in (a, b))
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def _without_repeats(texts):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        yield bytes(c for k, c in enumerate(data) if k not in gone)


def test_repeats_equal_brute_force_across_blocks(spark):
    docs, texts = _docs(spark)
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs, "doc_id", "text", block_bytes=1500, bucket_bytes=5000).collect()}
    for i, kept in enumerate(_without_repeats(texts)):
        assert got[i] == kept, i


def test_repeats_of_neighbouring_texts_equal_brute_force(spark):
    rnd = random.Random(8)
    # made-up: each text follows its copy, or starts with what ends the one before
    pairs = [[_prose(n * 100 + k, 30)[:n]] * 2 for n in range(50, 77) for k in range(3)]
    pairs += [["ab" * 40] * 2, ["x" * 300] * 2, ["-=" * 25] * 2]
    pairs += [[_prose(k, 20) + end, end + _prose(k + 50, 20)] for k in range(9) for end in [_prose(900 + k, 30)[: rnd.randrange(50, 70)]]]
    texts = [t for p in pairs for t in p]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs, "doc_id", "text").collect()}
    assert got == {i: kept for i, kept in enumerate(_without_repeats(texts))}


def test_languages_of_unseen_texts(spark):
    words = {"aa": ["hund", "katze", "über", "und"], "bb": ["perro", "gato", "niño", "y"]}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=12))
    rows = [(i, text(lang, i), lang, None) for i in range(60) for lang in words] + [(99, None, "aa", None), (98, "123 !", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    models = language.calibrate(language.fit_language_models(docs, "text", "lang"), docs, "text", "lang")
    new = spark.createDataFrame([(i, text(lang, i + 1000), lang, None) for i in range(20) for lang in words] + [(1, None, "und", None), (2, "7 %", "und", None)], DOCS)
    assert language.identify_language(new, "text", models).where("lang_pred <> lang or score not between 0 and 1").count() == 0


def test_language_models_keep_rare_runs(spark):
    # made-up text of a language with many characters
    rnd = random.Random(3)
    texts = ["".join(chr(0x4E00 + rnd.randrange(5000)) for _ in range(45_000)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "many", None) for i, t in enumerate(texts)], DOCS)
    models = language.fit_language_models(docs, "text", "lang")
    assert len(models.runs[-1]) == len(np.unique(language.character_runs(texts)[0])) > 400_000


def test_every_language_is_calibrated(spark):
    words = {"aa": "hund und katze", "bb": "perro y gato"}
    docs = spark.createDataFrame([(i, words[lang], lang, None) for lang in words for i in range(100)], DOCS).coalesce(1)
    models = language.calibrate(language.fit_language_models(docs, "text", "lang"), docs, "text", "lang", sample=40)
    assert np.isfinite(models.limits).all()


def test_fingerprints_ignore_order_and_tell_texts_apart(spark):
    docs, texts = _docs(spark)
    words = term_fingerprints.lexicon(docs, "text", 0.0, 1.0)
    rows = docs.withColumn("p", term_fingerprints.fingerprint(F.col("text"), words)).select("doc_id", "p").collect()
    prints = {r.doc_id: r.p for r in rows}
    assert prints[0] == prints[12] and prints[15] == prints[17] and prints[1] != prints[2]


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    item = _prose(700, 40)
    reworded = item.split()
    reworded[::9] = ["other"] * len(reworded[::9])
    texts = [_prose(1, 100) + " " + item + " " + _prose(2, 50), _prose(3, 30) + " " + " ".join(reworded), _prose(4, 300), None, ""]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, item), (8, _prose(701, 50)), (9, None), (10, "short")], "item_id long, text string")
    got = decontamination.find_passages(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 7), (1, 7)}


def test_verbatim_copies_are_found_without_latent_likeness(spark):
    items = [_prose(3000 + i, 8 + i % 7) for i in range(60)] + ["which of these words is the right answer " + _prose(i, 1) for i in range(20)]
    docs = spark.createDataFrame([(i, f"{_prose(i, 20 + i)} {t} {_prose(i + 500, 40)}", None, None) for i, t in enumerate(items)], DOCS)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_passages(docs, "doc_id", "text", table, "item_id", "text", cosine=1.1).collect()
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, r.item_id) for r in got if r.overlap == 1}


def test_personal_data_patterns_and_repeated_tokens():
    # made-up contact data
    text = "a b.c@x.example.org, 10.0.0.256 10.0.0.1, card 4111 1111 1111 1111, +48 (22) 555-01-99 +1 2"
    found = personal_data.pattern_spans(text)
    assert [(text[a:b], k) for a, b, k in found] == [("b.c@x.example.org", "email"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card"), ("+48 (22) 555-01-99", "phone")]
    model = personal_data.fit_field([personal_data.token_graph(text, found)] * 5)
    base, spans = personal_data.all_spans(text, model)
    assert set(base) <= set(spans) and personal_data.all_spans("", model) == ([], [])


def test_personal_data_without_a_pattern_match():
    # made-up contact data
    texts = [f"write to user{i}.x@host{i}.example.org or to 10.0.0.{i}, room {i}, since {1990 + i}" for i in range(30)]
    model = personal_data.fit_field([personal_data.token_graph(t, personal_data.pattern_spans(t)) for t in texts])
    alone = "write to jan@firma today"
    for text in (alone, f"{alone} or see the long list of hosts, among them 10.0.0.1"):
        assert (9, 18, "email") in personal_data.all_spans(text, model)[1]
    assert personal_data.all_spans("no such token", model) == ([], [])


def test_personal_data_in_texts_without_breaks():
    # made-up: a quadratic search would take hours on these
    for run in ("1" * 1_000_000, "x" * 1_000_000):
        text = f"{run} b.c@x.example.org"
        found = personal_data.pattern_spans(text)
        assert [s[2] for s in found] == ["email"]
        assert len(personal_data.token_graph(text, found).spans) == 1 + (run[0] == "1")


def test_quality_of_unseen_texts(spark):
    good = [(i, _prose(i, 80), None, None) for i in range(120)]
    bad = [(i, "BUY!! $$$ " * 40, None, None) for i in range(120, 150)]
    docs = spark.createDataFrame(good + bad + [(150, None, None, None)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("good")).where("doc_id % 3 = 0")
    model = quality.fit_quality_model(docs, "doc_id", "text", labels, "good")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, "text", model).collect()}
    assert all((scores[i] > 0.5) == (i < 120) for i in range(150) if i % 3) and 0 <= scores[150] <= 1


def test_pipeline_ends_with_packed_pieces(spark):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 100


def test_repeats_across_slices_and_blocks_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(8)
    pool = [rnd.randbytes(60).hex() for _ in range(6)]
    texts = ["".join(rnd.choices([*pool, "ab" * 40, _prose(i, 12)], k=rnd.randrange(0, 9))) for i in range(60)]
    monkeypatch.setattr(repeated_passages, "SLICE", 128)  # cut slices in the midst of repeats
    seen, want = {}, {}
    for i, text in enumerate(t.encode() for t in texts):
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if seen.setdefault(text[k : k + 50], i) < i:
                covered[k : k + 50] = True
        want[i] = bytes(np.frombuffer(text, np.uint8)[~covered])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (1 << 22, 700):
        got = repeated_passages.remove_repeats(docs, "doc_id", "text", block_bytes=size, bucket_bytes=5000).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == want
    block = repeated_passages.Block(np.arange(60), [len(t) for t in texts], "".join(texts).encode())
    whole = repeated_passages._window_hashes(block.data)
    assert (block.hashes(block.starts) == whole[block.starts]).all()


def test_long_numbers_are_no_addresses():
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1") == [(0, 5006, "ip")]
    assert personal_data.pattern_spans("9" * 5000 + ".1.1.1") == []


def test_letters_of_all_planes_count():
    counts = lambda text: language.character_runs([text])[1][1]
    assert counts("\U0001f914 123") == 0  # a face is no letter
    assert counts("\U00010330\U00010331") and counts("\U00020000")  # Gothic, a rare Chinese character


def test_archives_of_any_name_are_read(spark, tmp_path):
    record = warc.record_bytes(4, "http://a", b"made up", None)
    (tmp_path / "crawl-00001.warc").write_bytes(record)
    assert [r.number for r in warc.read_archives(spark, str(tmp_path)).collect()] == [4]
