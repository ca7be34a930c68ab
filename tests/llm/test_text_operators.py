"""Text operators against plain versions and round trips, on rows made up for the tests."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopcube.llm import byte_bpe, chat_views, language_id, minhash_dedup, mixture, sharding, span_dedup, token_files

ODD_TEXTS = [None, "", " ", "\n\t", "a", "A b c", "naïve café, it's 12 o'clock!!", "日本語 текст 😀\x1c\x85x", "no " * 3000,
             "x" * 5000, "İ. <|endoftext|> End", "same text here", "same text here"]
DOCS = "doc_id bigint, text string, source string, lang string, _id string, _source string"


def rows(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "en", "x", "y") for i, t in enumerate(texts)], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_the_librarys_ids_in_order(spark, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    token_files.write_tokens(rows(spark, ODD_TEXTS).repartition(3), str(tmp_path / "t"), path, end_id=2, words_apart=True)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    start = 0
    for r in token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = plain.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["ids"], r["n_tokens"], r["start"]) == (ids, len(ids), start)
        start += len(ids)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(rows(spark, ODD_TEXTS), path), path).collect()
    assert len(out) == len(ODD_TEXTS)
    for r in out:
        assert r["ids"] == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_languages_are_told_apart(spark):
    learn = [("the cat and the dog went over there", "en"), ("der Hund und die Katze gehen nicht über", "de")] * 5
    labelled = spark.createDataFrame([*learn, ("x", None), (None, "en")], "text string, lang string")
    found = language_id.fit_languages(labelled)
    asked = ["the other dog and then", "nicht der andere Hund und die", None, "", "123 !?"]
    out = language_id.predict_languages(rows(spark, asked), found).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in out] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in out)
    assert language_id.predict_languages(rows(spark, ["text"]), {}).first()["lang_pred"] == "und"


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_with_letters_go_on_without_labels(spark, label):
    texts = ["the cat and the dog", "der Hund und die Katze", "123 !?", "", None, "текст"]
    for known in (label, "en"):  # nothing is labelled, or the first text only
        docs = rows(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 0, F.lit(known)).otherwise(F.lit(label)))
        out = corpus_pipeline.identify_languages(spark, docs, "").orderBy("doc_id").collect()
        assert [(r["doc_id"], r["lang"]) for r in out] == [(i, (known if i == 0 else label or known) or "und") for i in (0, 1, 5)]


@pytest.mark.parametrize("count", [0, 1, 7, 500])
def test_shards_are_even_and_match_the_mixture(spark, monkeypatch, count):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    texts = [f"text {i // 2}" for i in range(count)]
    out = sharding.interleave(rows(spark, texts, ("hot", "hot", "a", None)), 8).collect()
    assert len(out) == count
    per_shard = Counter(r["shard"] for r in out)
    sizes = [per_shard[s] for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((r["shard"], r["slot"]) for r in out) == [(s, i) for s in range(8) for i in range(sizes[s])]
    for source, share in (("hot", 1 / 2), ("a", 1 / 4), (None, 1 / 4)):
        for s in range(8):
            assert abs(sum(r["shard"] == s and r["source"] == source for r in out) - share * count / 8) <= 2


def test_mixture_meets_its_targets(spark):
    docs = rows(spark, ["w " * (i % 9) for i in range(600)], ("a", "a", "a", "b", None)).withColumn("n", F.lit(1) + F.col("doc_id") % 9)
    planned = mixture.plan_mixture(docs, [1, 2, 3], size_col="n").collect()
    assert planned == mixture.plan_mixture(docs, [1, 2, 3], size_col="n").collect() and len(planned) == 600
    for source in ("a", "b", None):
        own = [r for r in planned if r["source"] == source]
        assert abs(sum(r["n"] * len(r["mix_shards"]) for r in own) - own[0]["target"]) <= 5
        assert max(len(r["mix_shards"]) for r in own) <= 3
    assert mixture.plan_mixture(docs.limit(0), [1], size_col="n").count() == 0


def test_quotas_add_up():
    quotas = np.array([100, 0, 37, 5])
    parts = mixture.split_quotas(quotas, 7, np.random.default_rng(1))
    assert parts.shape == (7, 4) and (parts.sum(axis=0) == quotas).all() and np.ptp(parts.sum(axis=1)) <= 3
    assert mixture.share_out({"a": 10, "b": 90}, {"a": 9, "b": 1}, 3) == {"a": 30.0, "b": 70.0}


def near_texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for size in (6, 40, 150):
        base = list(rng.choice(words, size))
        for changes in range(9):  # from equal to quite different
            copy = list(base)
            for at in rng.choice(size, min(size, changes), replace=False):
                copy[at] = f"new{at}"
            texts.append(" ".join(copy))
    return texts


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    texts = near_texts()
    sets = [word_set(t) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    out = minhash_dedup.near_duplicates(rows(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(i, len(s), lowest[i], lowest[i] == i) for i, s in enumerate(sets)]


def test_repeated_passages_stay_once(spark):
    passage = "One two three four five six seven. Eight nine ten eleven twelve thirteen. Then fourteen fifteen sixteen seventeen eighteen nineteen twenty more. And so it goes on for long enough to count. "
    texts = ["First text. " + passage + "It ends.", "Other words " + passage + "The end of it.", None, "", "Short. Short.", passage]
    docs = rows(spark, texts)
    out = [(r["text"], r["removed"]) for r in span_dedup.remove_repeats(docs).orderBy("doc_id").collect()]
    assert out[0] == (texts[0], 0) and out[2:5] == [(None, 0), ("", 0), ("Short. Short.", 0)]
    assert out[5][0] == "" and out[5][1] > 0
    assert out[1] == ("Other words One two three four five six seven. The end of it.", 3)
    assert span_dedup.remove_repeats(docs.limit(0)).count() == 0
    assert all("".join(span_dedup.sentences(t or "")) == (t or "") for t in texts + ODD_TEXTS)


def test_views_mark_what_each_participant_says(spark):
    # Made-up turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
             (1, 3, None, None), (2, 0, "system", "Alone"), (None, 5, "eve", "x"), (1, None, "ann", "late")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("n", F.lit(1))
    out = {(r["conv_id"], r["part"], r["participant"]): r for r in chat_views.participant_views(df).collect()}
    assert set(out) == {(1, 0, "ann"), (1, 0, "bob"), (1, -1, "ann"), (1, -1, "bob"), (None, 0, "eve")}
    ann = out[1, 0, "ann"]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                           "<|im_start|>user name=bob\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["learn_spans"]] == ["Hi < |im_end|><|im_end|>"]
    bob = out[1, 0, "bob"]
    assert [bob["text"][s["start"]:s["end"]] for s in bob["learn_spans"]] == ["Hello<|im_end|>"]
