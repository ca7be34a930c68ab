"""Byte-level BPE from a rank file: exact merges in time linear in the text.

Merging pairs by rank gives a row of tokens in which each two neighbours, merged on their
own, stay as they are; and there is only one such row for any string.  So the last token of
each beginning of a piece is the longest token ending there that gets along with the last
token of what stands before it.  One pass finds these, and stepping back from the end of the
piece through them gives its tokens.  Which tokens get along is worked out once for each pair.

All tokens that end at each position come from an Aho-Corasick automaton.  It reads strings,
so bytes are mapped to the characters of Latin-1.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube.llm.storage import unused
from shopcube.llm.token_files import id_lists, slices
from shopcube.llm.workers import reused

#: Splits a text into the pieces that are merged separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces kept with their ids in one Python worker, the longest such piece, and kept pairs.
KNOWN_PIECES, KNOWN_LENGTH, KNOWN_PAIRS = 500_000, 40, 500_000
NO_MERGE = 1 << 62


def parse_ranks(file_content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and a number."""
    lines = (line.split() for line in file_content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Encodes and decodes with one rank table.

    It must hold all 256 single bytes, and rank each token above the two it is merged from, as
    training leaves them.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.ends.add_word(token.decode("latin-1"), (rank, len(token)))
        self.ends.make_automaton()
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.known_edges: dict[int, tuple[list, list] | None] = {}
        self.known = _Pieces(self)

    def edges(self, rank: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """What stands first, and what stands last, in a token while it is merged: each part with the
        rank of the merge that ends it.  None if merging doesn't make the token."""
        if rank not in self.known_edges:
            token, first, last = self.token[rank], [], []
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 1:
                costs = [self.ranks.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
                lowest = min(costs)
                if lowest == NO_MERGE:
                    break
                i = costs.index(lowest)
                if i == 0:
                    first.append((parts[0], lowest))
                if i == len(parts) - 2:
                    last.append((parts[-1], lowest))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            end = [(token, NO_MERGE)]
            self.known_edges[rank] = (first + end, last + end) if len(parts) == 1 else None
        return self.known_edges[rank]

    def fit(self, left: int | None, right: int) -> bool:
        """Whether two tokens stay apart when merged (with no left one: whether merging
        makes the right one at all).

        Up to the first merge across their border, both are merged as if alone.  So it is enough
        to look at the parts that meet there, from one merge to the next.
        """
        after, before = self.edges(right), left is None or self.edges(left)
        fit = bool(after and before)
        if fit and left is not None:
            i = j = 0
            while fit:
                (a, a_ends), (b, b_ends) = before[1][i], after[0][j]
                rank = self.ranks.get(a + b, NO_MERGE)
                fit = not (rank < a_ends and rank <= b_ends)  # of equal ranks, the leftmost is merged first
                if a_ends == b_ends == NO_MERGE:
                    break
                if a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
        if len(self.pairs) < KNOWN_PAIRS:
            self.pairs[left, right] = fit
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        last: list[tuple[int, int] | None] = [None] * (len(piece) + 1)  # by the end of a beginning
        pairs = self.pairs
        for end, found in self.ends.iter(piece.decode("latin-1")):  # the longest comes first
            if last[end + 1] is None:
                before = last[end + 1 - found[1]]
                pair = before and before[0], found[0]
                if pairs[pair] if pair in pairs else self.fit(*pair):
                    last[end + 1] = found
        tokens, at = [], len(piece)
        while at:
            token, length = last[at]
            tokens.append(token)
            at -= length
        return tokens[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def byte_bpe(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(parse_ranks(rank_file), pattern)


class _Pieces(dict):
    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        tokens = self.bpe.encode_piece(piece.encode("utf-8"))
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) < KNOWN_PIECES and len(piece) <= KNOWN_LENGTH:
            self[piece] = ids
        return ids


def _with_columns(df: DataFrame, new: dict[str, T.DataType], source: str, make) -> DataFrame:
    """Add columns that ``make`` computes from Arrow slices of the column ``source``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in (x for whole in batches for x in slices(whole)):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.columns[-1])], names=names)

    kept = [c for c in df.columns if c not in new]
    names = [*kept, *new]
    schema = df.select(*kept).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return df.select(*kept, F.col(source).alias(unused(df, "_input"))).mapInArrow(run, schema)


def _joiner(ranks: dict[bytes, int]):
    """Turns lists of ids into the bytes they stand for."""
    token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array([token.get(i) for i in range(max(token) + 1)], pa.binary())

    def join(lists: pa.ListArray) -> pa.Array:
        ends = lists.offsets.to_numpy()
        found = tokens.take(lists.values.slice(ends[0], ends[-1] - ends[0]))
        if found.null_count:
            raise ValueError("the rank file lacks some of the ids")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0]), found), b"")

    return join


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids",
                 pattern: str = PIECES, decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text; null and empty texts get an empty list.

    With ``decoded_col``, the ids are decoded in the same pass, and that column gets their bytes.
    All rows and other columns stay; columns that already have the names are replaced.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def encoder():
        bpe = reused(byte_bpe, ranks.value, pattern)
        join = decoded_col and _joiner(bpe.ranks)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = id_lists([bpe.encode(t or "") for t in texts.to_pylist()])
            return [ids, join(ids)] if join else [ids]

        return encode

    new = {ids_col: T.ArrayType(T.IntegerType())} | ({decoded_col: T.BinaryType()} if decoded_col else {})
    return _with_columns(docs, new, text_col, encoder)


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids stand for; a null list gives no bytes."""
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def decoder():
        join = _joiner(parse_ranks(ranks.value))
        return lambda lists: [join(lists)]

    return _with_columns(df, {bytes_col: T.BinaryType()}, ids_col, decoder)
