"""The words that an encoder keeps."""

from __future__ import annotations

from shopcube.llm import token_files


def test_words_met_once_take_no_room(monkeypatch):
    monkeypatch.setattr(token_files, "FIRST_WORDS", 0)
    words = token_files._Words(str.encode, None)
    assert [words[w] for w in ("x1", "x2", "x1")] == [b"x1", b"x2", b"x1"]
    assert list(words) == ["x1"]
