"""Strings that came earlier, against a search of all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from shopcube.llm import repeated_strings
from shopcube.llm.repeated_strings import COVER, MODULUS, came_earlier, remove_repeated_strings


def expected(texts: list[str | None], length: int) -> list[bytes]:
    """What is left of each text, in order."""
    seen, left = set(), []
    for text in texts:
        whole = (text or "").encode()
        gone = np.zeros(len(whole), bool)
        for at in range(len(whole) - length + 1):
            window = whole[at:at + length]
            gone[at:at + length] |= window in seen
            seen.add(window)
        left.append(bytes(b for b, cut in zip(whole, gone) if not cut))
    return left


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))
    passage = prose(60)
    texts = [None, "", "short", "-" * 500, "ab" * 300, passage, prose(30) + passage + prose(30), "-" * 120, passage[:99], passage[7:107]]
    texts += [passage[:150] + str(i) + passage[150:] for i in range(30)]  # near copies
    texts += [texts[6], texts[6], prose(2000)]
    return texts + [texts[-1][3000:9000] + "x" + texts[-1][:5000]]


@pytest.mark.parametrize("length", [93, 100, 200])
@pytest.mark.parametrize("block", [1 << 21, 1500])  # the second cuts long texts and deals them out
def test_same_as_searching_all_windows(spark, monkeypatch, length, block):
    texts = odd_texts()
    monkeypatch.setattr(repeated_strings, "BLOCK", block)
    monkeypatch.setattr(repeated_strings, "CHUNK", block)
    rows = [(i, t, i % 3) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept int").repartition(4)
    got = remove_repeated_strings(docs, length).orderBy("doc_id").collect()
    assert [bytes(r["kept"]) for r in got] == expected(texts, length)
    assert all(len((r["text"] or "").encode()) - len(r["kept"]) == sum(e - s for s, e in r["removed"]) for r in got)


def test_repeated_rows_and_ids(spark):
    a, b = "a long text " * 1 + "x" * 20 + "".join(map(str, range(100))), "".join(map(str, range(300, 400)))
    rows = [(1, a), (1, a), (2, b), (2, a), (None, b)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = sorted((r["doc_id"] or 0, r["text"] == a, len(r["kept"])) for r in got)
    assert left == [(0, False, len(b)), (1, True, len(a)), (1, True, len(a)), (2, False, 0), (2, True, 0)]
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_cover_has_every_distance():
    assert {(a - b) % MODULUS for a in COVER.tolist() for b in COVER.tolist()} == set(range(MODULUS))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab" * 20, b"abc" * 30, b"q" * 50, b"z"]), min_size=5, max_size=40))
def test_windows_are_compared_in_full(parts):
    text = b"".join(parts) + b"." * 100
    at = np.arange(len(text) - 99)
    seen, want = set(), []
    for i in at:
        want.append(text[i:i + 100] in seen)
        seen.add(text[i:i + 100])
    assert came_earlier(np.frombuffer(text, np.uint8), at, 100).tolist() == want


def test_a_common_passage_is_searched_in_bounded_steps(monkeypatch):
    """Made-up documents that share a passage in different surroundings, so that their windows share a key."""
    rng = random.Random(3)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=150))
    passage = noise()[:110]
    texts = [noise() + passage + noise() for _ in range(400)]
    steps = []
    monkeypatch.setattr(repeated_strings, "CHUNK", 4000)
    monkeypatch.setattr(repeated_strings, "came_earlier", lambda text, *rest: steps.append(len(text)) or came_earlier(text, *rest))
    pieces = repeated_strings.bucketed([(i, 0, 0, t.encode()) for i, t in enumerate(texts)], 100)
    gone = [np.zeros(len(t), bool) for t in texts]
    for found in repeated_strings.repeats_in(pieces, 100):
        for span in found.to_pylist():
            gone[span["doc"]][span["start"]:span["end"]] = True
    assert [bytes(b for b, cut in zip(t.encode(), g) if not cut) for t, g in zip(texts, gone)] == expected(texts, 100)
    assert max(steps) < 10 * 4000


def test_no_shuffle_files_of_the_search_stay(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    # Made up for the test.
    docs = spark.createDataFrame([(i, "abc " * 40 + str(i)) for i in range(50)], "doc_id bigint, text string")
    before = shuffled()
    remove_repeated_strings(docs)
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    assert not left
