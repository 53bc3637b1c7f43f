"""Training-text operators on small made-up documents, against brute force, round trips and held-out labels."""

import os
import re
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from clickweave.llm import credentials, decontaminate, languages, packing, passages, personal, rules, similarity, toxicity, warc
from clickweave.llm.wordpairs import known_grams, rate_part

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot int"
ODD = [(None, "no id at all", "en"), (90, None, None), (91, "", "en"), (92, " \n\t ", None), (93, "ß", "de"), (93, "ß", "de"), (94, "x" * 50_000, "en")]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with a column whose name the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 1) for i, t, lang in rows], DOCS)


def prose(seed, n, words="the of and to in stone river light over under green seven".split()):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(words, draw.integers(1, 3))) for _ in range(n))


def jaccard(a, b):
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (WORDS.findall((t or "").lower()) for t in (a, b))]
    return len(grams[0] & grams[1]), len(grams[0] | grams[1])


def test_similar_groups_equal_brute_force(spark):
    base = prose(1, 200).split()
    rows = [(i, " ".join(base[:k] + [f"new{i}"] * bool(i) + base[k:]), "en") for i, k in enumerate(range(0, 200, 8))]
    rows += [(40 + i, " ".join(base[:100 + 12 * i]), "en") for i in range(9)] + [(60, prose(2, 80), "en"), (61, "Two words", "en"), (62, "two  WORDS", "en")]
    rows += [r for r in ODD if r[0] is not None]
    root = {i: i for i, _, _ in rows}
    for i, a, _ in rows:
        for j, b, _ in rows:
            shared, all_ = jaccard(a, b)
            if shared and 100 * shared >= 80 * all_:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: r.component_id for r in similarity.group_similar(table(spark, rows)).collect()}
    assert got == root


def test_steps_of_the_similarity_join_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {n for n in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in n}

    before = shuffled()
    kept = similarity.kept(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    for _ in range(50):  # removed in the background
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
    assert kept.count() == 7


def test_sets_are_sent_in_fewer_bytes_without_losing_common_members():
    a, b = np.arange(1, 400, dtype=np.uint64) << np.uint64(40), np.arange(200, 500, dtype=np.uint64) << np.uint64(40)
    a, b = similarity.bt.mix(a), similarity.bt.mix(b)
    assert len(similarity.packed(a)) < a.nbytes
    assert len(np.intersect1d(similarity.unpacked(similarity.packed(a)), similarity.unpacked(similarity.packed(b)))) == 200


def test_passages_equal_brute_force(spark):
    item = prose(3, 40)
    items = spark.createDataFrame([(1, item), (2, "Short item here"), (3, None), (4, " "), (5, item)], "item_id long, text string")
    rows = [(1, prose(4, 50) + " " + " ".join(item.split()[5:20]), "en"), (2, " ".join(item.split()[:12]), "en"), (3, "a SHORT item, here!", "en"), *ODD]
    for shard_words in (10**6, 10):
        got = {r.doc_id: (r.n_hit, sorted(r["items"]), r.contaminated) for r in
               decontaminate.find_passages(table(spark, rows), items, shard_words).collect()}
        assert got[1] == (15, [1, 5], True) and got[2] == (0, [], False) and got[3] == (3, [2], True) and got[90] == (0, [], False)
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_passages(table(spark, rows), items).collect()}
    assert item.split()[10] + " " + item.split()[11] not in cleaned[1] and cleaned[3] == "a \n!" and cleaned[2] == rows[1][1]


def test_packing_places_every_id_once(spark, tmp_path):
    texts = [prose(5, n) for n in (1, 30, 700, 3000)] + ["it's  two blanks\n ", "naïve café 東京　x", "<|endoftext|> plain", "two words <|endoftext|><|endoftext|>more  <|endoftext|>", "<|endoftext|>"]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + ODD
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_documents(table(spark, rows), file).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert sum((list(p.ids) for p in own), []) == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://c d\r\n", None), (4, "http://d", ""), (None, "http://e", "x"), (6, "http://f", "long" * 400_000)]
    index = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    got = {r.page_id: r for r in warc.read_archive(index).collect()}
    assert len(got) == 6 and got[1].refers_to == 2 and got[1].record_type == "revisit" and got[3].refers_to == 4
    assert got[2].html == "<p>ä</p>" and got[6].html == "long" * 400_000 and got[1].payload_digest == got[2].payload_digest
    one = index.where("page_id = 2").first()
    assert warc.read_record(one.path, one.frame, one.offset)[1].decode() == "<p>ä</p>"


def test_rules_measures(spark):
    words = prose(6, 60)
    rows = [(1, words, "en"), (2, "again and again we go on and on " * 9, "en"), (3, words + "\nsame line\nsame line\n#a $b |", "en"), *ODD]
    got = {r.doc_id: r for r in rules.rate_documents(table(spark, rows)).collect()}
    assert got[1].n_words == 60 and got[1].word_chars == sum(map(len, words.split())) and not got[1].base_failed
    assert got[2].n_repeat_words == 72 and not got[2].kept
    assert got[3].n_dup_lines == 1 and got[3].n_symbols == 3 and got[90].n_words == 0 and got[93].word_chars == 1
    assert rules.keep_good_documents(table(spark, rows)).columns == table(spark, rows).columns


def test_copies_do_not_narrow_the_band(spark):
    sound = [("en", i, 100, 0, 1.9 + i / 500) for i in range(100)]
    exact, near = [("en", -1, 100, 0, 2.0)] * 400, [("en", -i, 100, 0, 2 + i / 1e6) for i in range(1, 400)]
    for copies in (exact, near):
        measured = spark.createDataFrame(sound + copies, "lang string, text_key long, n_words long, n_repeat_words long, bits_per_char double")
        usual = rules.usual_bits(measured).first()
        assert rules.in_band(np.array([r[4] for r in sound]), np.full(100, 100), usual.q1, usual.q3).all()
        inside = rules.in_band(F.col("bits_per_char"), F.col("n_words"), F.lit(usual.q1), F.lit(usual.q3))
        assert measured.where(inside).count() == measured.count()


def test_noise_lies_above_the_band_and_mixed_languages_in_it(spark):
    """The noise is made up for the test: the letters of a sound text in another order."""
    kinds = {"aa": "the of and stone river light over".split(), "bb": "straße nicht und zwölf gehen wir kaum".split()}
    rows = [(i, prose(i, 120, kinds[lang]), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    noise = "".join(np.random.default_rng(5).permutation(list(rows[0][1])))
    docs = table(spark, [*rows, (200, prose(201, 60, kinds["aa"]) + " " + prose(202, 60, kinds["bb"]), "aa"), (300, noise, "aa")])
    measured = rules.measure(docs, rules.fit_models(rules.count_ngrams(docs)))
    usual = {r.usual_lang: r for r in rules.usual_bits(measured).collect()}
    got = {r.doc_id: bool(rules.in_band(r.bits_per_char, r.n_words, usual[r.lang].q1, usual[r.lang].q3)) for r in measured.collect()}
    assert [i for i, inside in got.items() if not inside] == [300]


def test_word_order_counts(spark):
    """The shuffled texts are made up for the test from the very words of the others."""
    draw = np.random.default_rng(8)
    phrases = [prose(100 + i, 5, [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "u")]) for i in range(150)]
    sound = [" ".join(draw.choice(phrases, 30)) for _ in range(150)]
    mixed = [" ".join(draw.permutation(t.split())) for t in sound[:8]]
    docs = table(spark, [(i, t, "en") for i, t in enumerate(sound + mixed)])
    got = {r.doc_id: r for r in rules.rate_documents(docs).collect()}
    assert {i for i, r in got.items() if r.kept} == set(range(150))
    assert sorted(r.doc_id for r in rules.keep_good_documents(docs).collect()) == list(range(150))
    pairs = [set(zip(t.split(), t.split()[1:])) for t in sound + mixed]
    held = [max(0.5, sum(p in other for other in pairs) - 1) for p in pairs[0]]
    assert abs(got[0].pair_log_count - np.mean(np.log2(held))) < 1e-4


def test_all_word_runs_tell_a_copy(spark):
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in "lmnrst"]
    texts = [prose(200 + i, 10, words) for i in range(60)]
    long = prose(300, 400, words).split()
    half = " ".join(long[:200] + prose(301, 200, words).split())
    rows = [*enumerate([*texts, texts[7] + " ", " ".join(long), half]), (70, "seven words are too few for it")]
    docs = spark.createDataFrame([(i, 1, t) for i, t in rows], "text_key long, lang_key long, text string")
    got = {r.text_key: r.known for r in known_grams(docs, 2000, "known", 8, 8).collect()}
    assert set(got) == set(range(63))
    assert {i for i in range(61) if got[i]} == {7, 60} and got[7] == got[60] == 1
    assert 0.3 < got[61] < 0.7 and 0.3 < got[62] < 0.7


def test_personal_data():
    text = "Mail a.b@c-d.org_x@e.com, ip 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, call +49 (30) 123456-78; IBAN GB82 WEST 1234 5698 7654 32"
    got = [(k, text[a:b]) for k, a, b, _ in personal.personal_spans(text)]
    assert got == [("email", "a.b@c-d.org"), ("email", "_x@e.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                   ("phone", "+49 (30) 123456-78"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert personal.personal_spans(None) == [] and personal.personal_spans("@" * 1000 + "1" * 20_000) == []


def test_secret_tags_go_beyond_patterns(spark):
    """All keys here are made up for the test."""
    draw = np.random.default_rng(9)
    key = lambda n: "".join(draw.choice(list("abcdef0123456789XYZ"), n))
    rows = [(i, f"{prose(i, 20)} token = {key(24)} {prose(i + 500, 15)}", "en") for i in range(80)]
    rows += [(200 + i, prose(900 + i, 40), "en") for i in range(400)] + ODD
    docs = table(spark, rows)
    field = credentials.learn_tags(docs)
    hidden = key(24)
    texts = pa.array([f"{prose(77, 20)} credential = {hidden} {prose(78, 9)}", "password: short", None, prose(79, 50)])
    spans = list(credentials.secret_spans(texts, field))
    assert [texts[0].as_py()[a:b] for k, a, b in spans[0] if k == "tagged"] == [hidden] and spans[1:] == [[], [], []]
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(docs).collect()}
    assert credentials.MASK in masked[0] and "token" not in masked[0] and masked[90] is None


def test_held_out_languages_quality_and_toxicity(spark):
    kinds = {"aa": "the of and stone river".split(), "bb": "über straße nicht und zwölf".split()}
    rows = [(i, prose(i, 40, kinds[lang]), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    langs, model = languages.learn_languages(table(spark, rows[:40]))
    both = (70, prose(70, 60, kinds["aa"]) + " " + prose(71, 40, kinds["bb"]), None)
    got = {r.doc_id: r for r in languages.predict_languages(table(spark, [*rows[40:], both, *ODD]), langs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[40:]) and got[90].lang_pred == "und" and got[92].lang_pred == "und"
    assert [x.lang for x in got[70].languages] == ["aa", "bb"]

    bad = [(i, prose(i, 60).replace(" ", "%%% ") if i % 3 == 0 else prose(i, 60), "en") for i in range(150)]
    rude = [(i, t + " grumbler" * (i % 4 == 0), lang) for i, t, lang in bad]  # an insult made up for the test
    labels = table(spark, bad[:100]).select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    found = passages.score_quality(table(spark, bad[100:] + ODD), passages.learn_quality(table(spark, bad), labels)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 != 0) for r in found if r.doc_id and r.doc_id >= 100) and all(0 <= r.score <= 1 for r in found)
    labels = labels.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    found = toxicity.score_toxicity(table(spark, rude[100:] + ODD), toxicity.learn_toxicity(table(spark, rude), labels)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id and r.doc_id >= 100)


def test_empty_tables(spark):
    none = table(spark, [(1, "x", "en")]).where("doc_id > 1")
    items = spark.createDataFrame([], "item_id long, text string")
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    for result in (similarity.group_similar(none), decontaminate.find_passages(none, items), rules.rate_documents(none), packing.pack_documents(none, file),
                   credentials.mask_secrets(none), personal.find_personal_data(none), languages.predict_languages(none, *languages.learn_languages(none))):
        assert result.count() == 0


def test_word_runs_are_rated_in_little_memory():
    """A part of the word-pair model takes less than 30 bytes for each of its runs."""
    texts, each = np.arange(1000, dtype=np.uint16).tobytes(), 400
    grams = np.random.default_rng(1).integers(0, 256, (1000 * each, 3), np.uint8)
    part = pd.DataFrame({"batch": [0], "keys": [b""], "rows": [texts], "marks": [texts], "sizes": [np.full(1000, each, np.uint16).tobytes()],
                         "grams": [grams.tobytes()]})
    tracemalloc.start()
    try:
        rated = rate_part(part, "known")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(grams)
    held = np.unique(np.hstack([grams, np.zeros((len(grams), 1), np.uint8)]).view("<u4").ravel(), return_inverse=True)[1].reshape(1000, each)
    n = np.bincount(np.concatenate([np.unique(row) for row in held]))
    assert np.array_equal(np.frombuffer(rated["sums"][0], np.float32), (n[held] > 1).sum(axis=1))
