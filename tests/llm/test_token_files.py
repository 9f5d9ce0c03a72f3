"""Token files: exact round trips with the real tokenizer. All texts are made up."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tokenizers import Tokenizer

from digiscore.llm import packing, token_files

TEXTS = [
    None, "", " ", "  ", "a  b", "a   b ", "a \n b", "a\n \nb", " x ", "it's, o'k don't.", "a  b  c", "foo<|endoftext|> bar",
    "éß x|y\n\n", "12 34,5", "\x1f a\x1fb", "c\t \td", "日本 語 text", "\x85 \x85 x", "word " * 30_000, "ab" * 5_000, "$$$ done*** now",
]


@pytest.fixture(scope="module")
def definition():
    return token_files.tokenizer_text()


@pytest.mark.parametrize(("tokens", "text"), [(token_files.ByteTokens, token_files.tokenizer_text), (packing.LowerCaseTokens, packing.tokenizer_text)])
def test_word_by_word_ids_are_those_of_whole_texts(tokens, text):
    tokens = tokens(text())
    texts = [t or "" for t in [*TEXTS, "Foo<|ENDOFTEXT|>", "Été. A.B, x.", "it's\u00a0A\tB"]]
    assert [i.tolist() for i in tokens.of(texts)] == [e.ids for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_files_give_back_every_document(spark, scratch_dir, definition, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 20_000)  # several shards
    rows = [(7 * i % 60 - 5, TEXTS[i % len(TEXTS)], "x") for i in range(60)] + [(3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    token_files.write_token_files(docs, definition, f"{scratch_dir}/files")
    got = token_files.read_token_files(spark, f"{scratch_dir}/files").toPandas().sort_values("start")
    assert spark.read.parquet(f"{scratch_dir}/files").count() > 2
    assert got["start"].tolist() == [0, *got["n_tokens"].cumsum()[:-1]]
    ids = [None if i != i else int(i) for i in got["doc_id"].astype(float)]
    assert ids == [None, *sorted(i for i, _, _ in rows if i is not None)]
    tokenizer = Tokenizer.from_str(definition)
    want = [(i is not None, i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END]) for i, t, _ in rows]
    read = [(i is not None, i or 0, np.frombuffer(b, "<u4").tolist()) for i, b in zip(ids, got["token_ids"])]
    assert sorted(read) == sorted(want)
    token_files.write_token_files(docs.where("false"), definition, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_grammar_is_shorter_and_open_at_any_place(spark, scratch_dir, definition):
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.choice(["red", "blue house", "over the river", "stone"], 200)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, definition, f"{scratch_dir}/files")
    shard = token_files.Shard(spark.read.parquet(f"{scratch_dir}/files").toPandas().iloc[0])
    every = shard.all_ids()
    assert len(shard.symbols) + 2 * len(shard.rules) < 0.6 * len(every)
    ids = np.array([*Tokenizer.from_str(definition).encode(texts[9], add_special_tokens=False).ids, 0])
    for start, stop in [(0, None), (0, 0), (17, 18), (100, 230), (len(ids) - 1, len(ids))]:
        assert shard.document(9, start, stop).tolist() == ids[start:stop].tolist()


def test_one_symbol_many_times():
    ids = np.full(1_001, 5)
    first, rules, symbols, starts = token_files.replace_pairs(ids, np.array([0]))
    assert token_files.expand(symbols, first, rules).tolist() == ids.tolist() and len(symbols) < 30
    assert zlib.crc32(token_files.rule_sizes(first, rules).tobytes()) and token_files.rule_sizes(first, rules).max() > 100
