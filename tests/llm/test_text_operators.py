"""The text operators on small tables, against plain restatements. All texts, turns and secrets are made up."""

from __future__ import annotations

import itertools
import json
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from digiscore.llm import chat_format, language_id, lm_scoring, ngram_join, packing, quality_rules, secret_scan, source_mixing, top_k_search, url_filter
from digiscore.llm.common import components

ODD_TEXTS = [None, "", " \t\n", "a", "a b", "word " * 30_000, "é\u00a0ß #x | y\n\n#x | y\nz", "same text here\nsame text here"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string"


def docs(spark, texts, langs=("en",), sources=("s",)):
    """Documents with two more columns whose names the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, n: int, words=("red", "blue", "tree", "house", "river", "cloud", "stone", "field", "night", "light")) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{words[a]}{words[b]}" for a, b in rng.integers(0, len(words), (n, 2)))


def test_quality_counts_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, prose(1, 200), (prose(2, 20) + " ") * 4]
    model = quality_rules.fit_log_ratios(docs(spark, texts), docs(spark, texts).where("doc_id = 8"))
    got = {r.doc_id: r.v for r in docs(spark, texts).select("doc_id", quality_rules.judge(F.col("text"), model).alias("v")).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        v = got[i]
        assert (v.n_words, v.word_chars, v.n_repeat_words, v.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert v.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
    assert got[8].kept and not got[5].kept and not got[0].kept
    assert quality_rules.fit_log_ratios(docs(spark, []), docs(spark, [])) == [0.0] * quality_rules.BUCKETS


def test_quality_verdicts_do_not_depend_on_the_size_of_the_corpus(spark):
    good, bad = ("red", "blue", "tree", "house", "river", "cloud"), ("buy", "now", "click", "free", "win", "cash")
    texts = [prose(i, 80, bad if i % 5 == 0 else good) for i in range(2_000)]
    few, many = docs(spark, texts[:200]), docs(spark, texts)
    labels = many.where("doc_id % 3 = 0").selectExpr("doc_id", "int(doc_id % 5 <> 0) as quality", "0 as toxic", "text")
    kept = []
    for corpus in (few, many):
        model = quality_rules.fit(corpus, labels)
        kept.append([r.kept for r in few.orderBy("doc_id").select(quality_rules.judge(F.col("text"), *model)["kept"].alias("kept")).collect()])
    assert sum(a != b for a, b in zip(*kept)) < 4 and kept[1] == [i % 5 > 0 for i in range(200)]
    assert quality_rules.fit(few, labels.where("quality = 1"))[1] == -math.inf == quality_rules.fit(few.where("false"), labels)[1]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_labelled_documents_left_out_of_the_fit_are_told_apart(spark, sf001, size):
    root = f"{sf001}/../{size}"
    verdicts = quality_rules.quality_verdicts(spark, root).where("not base_failed")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("coalesce(toxic, 0) = 0 and pmod(xxhash64(doc_id), 2) = 1")
    shares = {r.quality: r.kept for r in verdicts.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares.get(0, 0) < 0.6


def jaccard_components(texts, n, percent):
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, n, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", 8)  # several groups in a family
    base, texts = prose(3, 150).split(), list(ODD_TEXTS)
    for i in range(40):
        copy = list(base)
        for at in np.random.default_rng(i).integers(0, 150, i % 5):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [prose(s, 60) for s in range(10, 20)] + ["A b"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs(spark, texts), n, percent).collect()}
    assert got == jaccard_components(texts, n, percent)
    assert ngram_join.similar_documents(docs(spark, []), n, percent).count() == 0


def test_long_chains_settle_in_few_rounds(spark):
    # Ids rise along the chain, and its smallest one is at the far end.
    chain = [*range(1000, 1200), 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    got = components(edges, max_rounds=12).collect()
    assert sorted(r.id for r in got) == sorted(chain)
    assert {r.component for r in got} == {1}


def test_two_groups_of_copies_need_one_link():
    # Made-up sets: 40 near copies in two groups, and one unrelated set in each.
    copies = [np.array([*range(100), 1000 + i], np.uint64) for i in range(40)]
    other = [np.arange(5000, 5100, dtype=np.uint64), np.arange(6000, 6100, dtype=np.uint64)]
    label = ngram_join.linked([*copies[:20], other[0], *copies[20:], other[1]], 21, 90)
    assert [(i, x) for i, x in enumerate(label) if i != x] == [(21, 0)]


def test_band_shape_misses_no_link():
    for percent in (50, 80, 90, 95):
        bands, rows = ngram_join.band_shape(percent)
        assert bands * rows <= ngram_join.MAX_HASHES and (1 - (percent / 100) ** rows) ** bands <= 1.001 * ngram_join.MISS


def test_secrets_match_the_patterns_and_are_masked(spark):
    key, digits = "AKIA" + "Q7" * 10, "0123456789abcdef" * 2
    texts = [*ODD_TEXTS, f'x Password = "hunter22" {key} and {digits}', "password=token = abcdefgh", "AKIA12", f"{prose(4, 30)} tokentokentokentoken"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs(spark, texts)).collect()}
    t = texts[8]
    assert got[8] == [("assign", 2, 22), ("access", t.index(key), t.index(key) + 24), ("hex", len(t) - 32, len(t))]
    assert [i for i, spans in got.items() if spans] == [8]
    masked = {r.doc_id: r.text for r in secret_scan.masked(docs(spark, texts)).collect()}
    assert masked[8] == 'x <SECRET>" <SECRET> and <SECRET>'
    assert all(masked[i] == texts[i] for i in masked if i != 8)
    assert secret_scan.find_secrets(docs(spark, [])).count() == 0


def test_credentials_without_a_keyword_are_found_by_their_format(spark):
    """Invented keys: 60 follow a keyword, which labels them; others stand alone, one of them around hex digits."""
    rng = np.random.default_rng(9)
    letters = list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789")
    keys = ["zk_" + "".join(rng.choice(letters, 29)) for _ in range(80)]
    around_hex = "zk_QR" + "0123456789abcdef" * 2 + "XkP9wZ"
    texts = [f"{prose(i, 60)} {'token=' if i < 60 else ''}{k} order 20250{i:03} {rng.integers(10**15, 10**16)}" for i, k in enumerate(keys)]
    texts += [f"{prose(90, 40)} {around_hex}", f"{prose(91, 40)} customer_number internationalisation 555-0100-2030-4050-6070-8090-1000", None, ""]
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secret_scan.find_secrets(docs(spark, texts)).collect()}
    assert all(got[i] == [("assign", f"token={k}")] for i, k in enumerate(keys[:60]))
    assert all(got[i] == [("format", keys[i])] for i in range(60, 80))
    assert got[80] == [("format", around_hex), ("hex", "0123456789abcdef" * 2)]
    assert got[81] == got[82] == got[83] == []
    hidden = {r.doc_id: r.text for r in secret_scan.masked(docs(spark, texts)).collect()}
    assert hidden[80] == f"{prose(90, 40)} <SECRET>" and hidden[82] is None


def test_automaton_knows_its_format():
    rng = np.random.default_rng(5)
    strings = ["KEY-" + "".join(map(str, rng.integers(0, 10, 12))) for _ in range(300)]
    learned = secret_scan.Automaton(strings)
    assert learned.log_likelihood("KEY-482910573321") > learned.log_likelihood("482910573321-KEY") > learned.log_likelihood("ordinarywords")


def test_packing_is_an_exact_round_trip(spark):
    vocabulary = {c: i + 2 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")} | {"?": 0}
    tokenizer = Tokenizer(models.BPE(vocabulary, [], unk_token="?"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    texts = [*ODD_TEXTS, *(prose(s, 5 * s) for s in range(12))]
    pieces = packing.pack(docs(spark, texts).repartition(3), tokenizer.to_str(), window=64).toPandas()
    for i, t in enumerate(texts):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        want = [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END]
        assert np.frombuffer(b"".join(own["token_ids"]), "<u4").tolist() == want
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(want)}
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert (filled["length"].sum().iloc[:-1] == 64).all()
    assert all((p["offset"] == p["length"].cumsum() - p["length"]).all() for _, p in filled)
    assert packing.pack(docs(spark, []), tokenizer.to_str()).count() == 0


def test_mixing_meets_its_targets(spark):
    texts = [prose(i, 20 + i % 7) for i in range(400)]
    many = docs(spark, [*texts, None, ""], langs=("en", "de", None), sources=("a", "a", "a", "b"))
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": 0.5}
    got = source_mixing.mix(many, targets).toPandas().sort_values("doc_id")
    expected = got["n_tokens"] * got["rate"]
    assert expected.sum() == pytest.approx(got["n_tokens"].sum())
    assert expected[got["source"] == "a"].sum() / expected.sum() == pytest.approx(0.5, abs=0.002)
    assert got["probability"].between(0, 1).all() and len(got) == 402 and not got["is_sampled"].iloc[-2:].any()
    assert ((got["copies"] - got["rate"]).abs() < 1).all() and (got["is_sampled"] == (got["copies"] > 0)).all()
    assert source_mixing.mix(many.where("false"), targets).count() == 0


def test_a_rare_cell_leaves_others_as_they_are(spark):
    many = docs(spark, [prose(i, 60) for i in range(400)], langs=("en", "de"), sources=("a", "b", "b"))
    rare = spark.createDataFrame([(400, prose(400, 60), None, "new", None, "x", "y")], DOCS)
    alone, joined = (source_mixing.mix(d).where("doc_id < 400").agg(F.sum(F.col("n_tokens") * F.col("copies"))).first()[0] for d in (many, many.union(rare)))
    assert joined > 0.9 * alone > 0.8 * 400 * 60
    assert source_mixing.mix(many, budget=6_000).agg(F.sum(F.col("n_tokens") * F.col("rate"))).first()[0] == pytest.approx(6_000)


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "rt"]}
    texts, langs = [], []
    for i in range(200):
        lang = "aa" if i % 2 else "bb"
        texts.append(" ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(8)))
        langs.append(lang)
    model = language_id.fit(docs(spark, texts[:150], langs=langs[:2]))
    got = language_id.identify(docs(spark, [*texts[150:], None, "12 34", "½"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [*langs[150:], "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.identify(docs(spark, ["abc"]), language_id.fit(docs(spark, []))).first().lang_pred == "und"


def test_target_texts_score_lower(spark):
    texts = [prose(i, 80) if i % 2 else prose(i, 80, ("xi", "yo", "za", "qu")) for i in range(80)]
    many = docs(spark, [*texts, None, ""])
    got = lm_scoring.cross_entropy_difference(many, many.where("doc_id % 2 = 1 and doc_id < 40")).orderBy("doc_id").collect()
    held_out = got[40:80]
    assert max(r.score for r in held_out[1::2]) < min(r.score for r in held_out[::2])
    assert all(r.score == pytest.approx(r.target_loss - r.background_loss, abs=1e-5) for r in got[:80])
    assert [(r.n_tokens, r.score) for r in got[80:]] == [(0, None)] * 2


def left_out_losses(texts, targets, i):
    """Mean losses of text ``i`` under models of the other texts, counted word by word."""
    split = [["", *t.lower().split(), ""] if t and t.split() else [] for t in texts]
    every, target = ([w for j, w in enumerate(split) if j in chosen] for chosen in (range(len(texts)), targets))
    sizes = [len({x for w in docs for x in w[1:]}) for docs in (every, target)]
    losses, single = [], {}
    for docs, kinds in zip((every, target), sizes):
        docs = [w for w in docs if w is not split[i]]
        words, pairs = Counter(x for w in docs for x in w[1:]), Counter(p for w in docs for p in zip(w, w[1:]))
        single = {x: (words[x] + kinds * single.get(x, 1 / kinds)) / (words.total() + kinds) for x in split[i]}
        prior = lm_scoring.PRIOR
        losses.append(-np.mean([math.log((pairs[a, b] + prior * single[b]) / (words[a] + prior)) for a, b in zip(split[i], split[i][1:])]))
    return losses[1], losses[0]


def test_every_word_counts_in_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", 3_000)  # several blocks, and tasks that add up
    monkeypatch.setattr(lm_scoring, "PART_TOKENS", 2_000)
    # Each text has a rare word of its topic; all rare words end alike and are outnumbered by others.
    texts = [f"{prose(i, 60)} {' '.join(f'w{i}x{j}' for j in range(40))}{f' topic{i % 20}ending' * 9}" for i in range(120)]
    texts += [None, "", "A b", texts[3]]
    targets = {i for i in range(60) if i % 20 < 10}
    many = docs(spark, texts).withColumn("doc_id", F.expr("if(doc_id = 119, null, doc_id)"))
    rows = lm_scoring.cross_entropy_difference(many, many.where(F.col("doc_id").isin(*targets))).collect()
    got = {119 if r.doc_id is None else r.doc_id: r for r in rows}
    assert len(rows) == len(got) == len(texts)
    for i in (0, 3, 15, 70, 77, 119, 122, 123):
        assert (got[i].target_loss, got[i].background_loss) == pytest.approx(left_out_losses(texts, targets, i), rel=1e-9)
    held_out = [(i % 20 < 10, got[i].score) for i in range(60, 120)]
    assert max(s for own, s in held_out if own) < min(s for own, s in held_out if not own)
    assert {r.score for r in lm_scoring.cross_entropy_difference(many, many.where("false")).collect()} == {0.0, None}
    assert lm_scoring.cross_entropy_difference(many.where("false"), many).count() == 0


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCK", 16)
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(90)} | {90: [0.0] * 6, 91: [0.0] * 6}
    odd = {92: None, 93: [], 94: [math.nan] * 6, 95: [None] * 6, 96: [math.inf] * 6, 97: [1.0]}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, score string")
    whole = top_k_search.whole_vectors(table)
    x = {r.vec_id: np.array(r.v) for r in whole.collect()}
    assert set(x) == {*vectors, 97}
    got = top_k_search.top_k(whole.where("vec_id % 10 = 0"), whole, 5).collect()
    want = set()
    for q in range(0, 91, 10):
        best = sorted((-int(x[q] @ x[i]), i) for i in vectors if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [9.0, 0.0])] * 7 + [(1, [8.0, 1.0])] + [(i, [9.0 - i, 1.0]) for i in range(2, 9)]
    whole = top_k_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_k_search.top_k(whole.where("vec_id = 0"), whole, 5).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 9 * 256**2), *((i, i, (9 - i) * 256**2) for i in range(2, 6))]


@pytest.mark.parametrize("max_listed", [1_000, 0])
def test_cascade_is_exact(spark, max_listed, monkeypatch):
    monkeypatch.setattr(url_filter, "SEGMENT_BYTES", 100)  # several segments in a level
    keys = [f"key{i}" for i in range(3_000)]
    rows = spark.createDataFrame([(i, keys[i : i + 3]) for i in range(0, 3_000, 3)] + [(-1, [])], "n long, keys array<string>")
    listed = spark.createDataFrame([(k,) for k in keys[::7]], "key string")
    got = url_filter.is_listed(rows, "keys", listed, "flags", max_listed=max_listed).collect()
    assert len(got) == 1_001
    assert all(list(r.flags) == [int(k[3:]) % 7 == 0 for k in r["keys"]] for r in got)


def test_longest_url_rule_wins(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/de", "https://m.b.com", "spam.io/x", None, "x://casino.io#a", "http://notexample.net/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    blocked = spark.createDataFrame([("casino.io",)], "host string")
    got = url_filter.filter_urls(pages, url_filter.RULES, blocked).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("m.b.com", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("casino.io", "", None, "block"), ("notexample.net", "/en/", "net/", "block"),
    ]


def test_hosts_are_listed_by_what_their_pages_hold(spark):
    junk, clean = "<p>win%%% now### cash$$$ free*** click&&&</p>", "<style>p{#a}</style><p>a plain page of text # 1</p>" + " text" * 40
    html = [("a.com", clean)] * 9 + [("a.com", junk)] + [("B.com", junk), ("b.com", clean), ("c.com", None), ("d.com", ""), ("", junk)]
    pages = spark.createDataFrame([(i, f"http://{h}/x", t, "x") for i, (h, t) in enumerate(html)] + [(99, None, junk, "x")], "page_id long, url string, html string, junk string")
    assert [r.host for r in url_filter.hosts_with_junk(pages).collect()] == ["b.com"]
    assert url_filter.hosts_with_junk(pages.where("false")).count() == 0
    assert url_filter.filter_urls(pages.where("false"), url_filter.RULES, url_filter.hosts_with_junk(pages)).count() == 0


def test_conversations_read_back(spark):
    marks = "</s>[INST] ok [/INST]<s>\\"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "assistant", None), (2, 1, None, "x"), (3, None, "[ROLE]", "y")]
    table = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    found = {r.conv_id: r for r in chat_format.formatted_conversations(table).collect()}
    assert found[1].is_valid and found[1].loss_chars == len(marks) and found[1].n_turns == 2
    assert not found[2].is_valid and found[2].loss_chars == 0
    formatted = chat_format.format_turns(table).orderBy("conv_id", "position").collect()
    back = [chat_format.read_turn("".join(s.text for s in r.segments)) for r in formatted]
    assert back == [(role or "", text or "") for _, _, role, text in turns]
    assert chat_format.formatted_conversations(table.where("false")).count() == 0


def test_pipeline_stages_give_documents(spark, sf001):
    import corpus_pipeline

    table = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given, before = table, table.count()
        table = stage(spark, table, sf001)
        most = source_mixing.mix(given).agg(F.sum("copies")).first()[0] if name == "source mixing" else before
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0 < table.count() <= most, name
        assert stage(spark, table.where("false"), sf001).count() == 0
    assert corpus_pipeline.pack_sequences(spark, table, sf001).where("start = 0").count() == table.count()
    assert json.loads(packing.tokenizer_text())["model"]


def test_pipeline_decides_for_each_row(spark, sf001):
    import corpus_pipeline

    t, u, v = (prose(i, 80) for i in (1, 2, 3))
    rows = [(1, t), (3, t), (3, u), (5, u), (7, v), (7, v), (None, t), (None, prose(4, 80))]
    table = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, sf001)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, prose(4, 80)), (1, t), (3, u), (7, v)])
    mixed = corpus_pipeline.mix_sources(spark, table.where("doc_id is null"), sf001)
    assert mixed.count() == 2


def test_pipeline_keeps_columns_of_any_name(spark, sf001):
    import corpus_pipeline

    names = ["row_id", "is_copy", "doc", "copy", "copies", "mixed", "cell_rate", "is_drawn", "component_id"]
    table = spark.read.parquet(f"{sf001}/documents.parquet").limit(30).select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, sf001)
        assert out.columns == table.columns, name
        assert {tuple(r[n] for n in names) for r in out.collect()} <= {tuple(f"{n}{r.doc_id}" for n in names) for r in table.collect()}, name
    assert corpus_pipeline.pack_sequences(spark, table, sf001).where("start = 0").count() == 30


def test_quality_limit_is_set_on_all_labelled_documents(spark, monkeypatch):
    # Made-up texts: every score is replaced by the text's number, so the limit follows from plain means.
    monkeypatch.setattr(quality_rules, "judge", lambda text, ratios: F.struct(F.lit(False).alias("base_failed"), text.cast("double").alias("log_ratio")))
    n = 50_000
    texts = spark.range(n).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = texts.select("doc_id", F.lit(0).alias("quality"), F.lit(0).alias("toxic"))
    good = spark.range(n, n + 50).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    texts = texts.union(good.select("doc_id", F.lit("0")))
    limit = quality_rules.fit(texts, labels.union(good))[1]
    assert limit == pytest.approx(quality_rules.LIMIT_PLACE * (n - 1) / 2)


def test_quality_limit_judges_each_text_once(spark, capsys):
    chosen = spark.createDataFrame([(0, True)], "doc_id long, is_good boolean")
    scores = quality_rules.left_out_scores(docs(spark, ["a few words"]), chosen, [0.0] * quality_rules.BUCKETS)
    scores.groupBy("is_good").agg(F.avg("score")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
