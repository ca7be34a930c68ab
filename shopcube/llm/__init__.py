"""Operators that prepare text, vectors and dialogues for training language models."""
