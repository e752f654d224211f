"""Byte-level BPE encoding and decoding without regular expressions.

A text is cut into the pieces that byte-level BPE vocabularies are built on: contractions (``'s 't 're 've 'm 'll
'd``), runs of letters, of numbers and of other signs, each with one space before it, and white space.  Every
character becomes a symbol (its class), every symbol a transition function of a small automaton.  Composition of
functions is associative, so states for all characters come from one blocked prefix scan over arrays.  Each piece is
then merged by the vocabulary's ranks once and remembered.  Token end offsets are kept for decoding.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from vitalframe.llm.text_batches import with_text_columns

OTHER, LETTER, NUMBER, BLANK, SPACE, END, SHORT, LONG = range(8)
#: States: plain, after a sign or blank that an apostrophe would join, one or two letters of a contraction to come,
#: contraction just ended.
PLAIN, JOINS, ONE, TWO, ENDED = range(5)
#: Characters that the Unicode property White_Space holds, besides the blank itself.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SCAN_WIDTH = 256
#: Pieces of one generation remembered by a task's process; there are two.
CACHED_PIECES = 250_000
#: A text beyond this length is encoded in stretches that begin at white space, where a piece always begins.
STRETCH = 1 << 21


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    table[0x20] = BLANK
    return table


def _transition(symbol: int, state: int) -> int:
    if state == TWO:
        return ONE
    if state == ONE:
        return ENDED
    if symbol in (SHORT, LONG) and state != JOINS:
        return ONE if symbol == SHORT else TWO
    return JOINS if symbol in (OTHER, BLANK, SHORT, LONG) else PLAIN


@lru_cache(1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, int]:
    """All compositions of the symbols' functions: state tables, composition table, identity's number.

    The first eight functions belong to the symbols, in their order.
    """
    symbols = [tuple(_transition(s, q) for q in range(5)) for s in range(8)]
    known = list(symbols) + [tuple(range(5))]
    number = {f: i for i, f in reversed(list(enumerate(known)))}
    grown = True
    while grown:
        grown = False
        for first in list(number):
            for then in symbols:
                both = tuple(then[q] for q in first)
                if both not in number:
                    number[both] = len(known)
                    known.append(both)
                    grown = True
    compose = np.array([[number[tuple(then[q] for q in first)] for then in known] for first in known], np.uint8)
    return np.array(known, np.uint8), compose, 8


def scanned(functions: np.ndarray) -> np.ndarray:
    """Running composition of transition functions (given by number), by blocks whose totals are scanned in turn."""
    _, compose, identity = transition_functions()
    flat, width = compose.ravel(), len(compose)
    rows = -(-len(functions) // SCAN_WIDTH)
    grid = np.full(rows * SCAN_WIDTH, identity, np.uint8)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, SCAN_WIDTH).T)
    for k in range(1, SCAN_WIDTH):
        grid[k] = flat[grid[k - 1].astype(np.intp) * width + grid[k]]
    if rows > 1:
        before = scanned(grid[-1])[:-1].astype(np.intp) * width
        grid[:, 1:] = flat[before + grid[:, 1:]]
    return grid.T.ravel()[: len(functions)]


def piece_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where the pieces of ``text`` begin; ``ends`` are positions of separators between joined texts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = character_classes()[points]
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        ahead = np.zeros(len(points) + 2, np.uint32)
        ahead[:-2] = points
        a, b = ahead[quotes + 1], ahead[quotes + 2]
        symbols[quotes[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
        long = [(a == ord(x)) & (b == ord(y)) for x, y in ("re", "ve", "ll")]
        symbols[quotes[np.logical_or.reduce(long)]] = LONG
    symbols[ends] = END
    states = transition_functions()[0][:, PLAIN][scanned(symbols)]
    kind = np.where(symbols >= SHORT, OTHER, symbols)
    white = (kind == BLANK) | (kind == SPACE)
    starts = np.ones(len(points) + 1, bool)
    # A character goes on with the piece before it if it has the same kind or follows a blank, or is white as well,
    # unless it is the last white one before a sign; a contraction's letters stay with it and end it.
    same = (kind[1:] == kind[:-1]) | ((kind[:-1] == BLANK) & ~white[1:] & (kind[1:] != END)) | (white[1:] & white[:-1])
    solid = ~white & (kind != END)
    last_white = np.zeros(len(points), bool)
    last_white[:-1] = white[:-1] & solid[1:]
    before = states[:-1]
    starts[1:-1] = (before != ONE) & (before != TWO) & (~same | (before == ENDED) | (white[:-1] & last_white[1:]))
    starts[ends] = starts[ends + 1] = True
    return np.flatnonzero(starts)


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: again and again the leftmost pair of lowest rank is joined."""
    if piece in ranks:
        return [ranks[piece]]
    return _merged_short(piece, ranks) if len(piece) <= 64 else _merged_long(piece, ranks)


def _merged_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Looks through all pairs before each merge, which is quickest for words."""
    get, none = ranks.get, len(ranks) + 256
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i] = joined = parts[i] + parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = get(joined + parts[i + 1], none)
        if i:
            pairs[i - 1] = get(parts[i - 1] + joined, none)
    return [ranks[x] for x in parts]


def _merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps pairs in a heap, so that the time of one long run of letters stays near its length."""
    n = len(piece)
    after, prior = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    alive = bytearray(b"\1" * n)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = after[i]
        if not alive[i] or j >= n or after[j] != end:
            continue
        alive[j] = 0
        after[i] = end
        if end < n:
            prior[end] = i
            if (r := ranks.get(piece[i:after[end]])) is not None:
                heapq.heappush(heap, (r, i, after[end]))
        if (p := prior[i]) >= 0 and (r := ranks.get(piece[p:end])) is not None:
            heapq.heappush(heap, (r, p, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:after[i]]])
        i = after[i]
    return out


class PieceIds(dict):
    """Remembers each piece's ids as little-endian unsigned 32-bit integers.

    Pieces of an earlier generation stay known while they are in use, so a flood of rare ones displaces no common one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            found = merged(piece.encode(), self.ranks)
            ids = pack(f"<{len(found)}I", *found)
        self[piece] = ids
        return ids

    def turn(self) -> None:
        """Start a new generation once this one is full."""
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Vocabulary from the lines ``base64-token rank`` of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(2)
def encoder(content: bytes) -> Encoder:
    """One encoder a process and vocabulary, so that remembered pieces serve all its tasks."""
    return Encoder(read_ranks(content))


def stretches(text: str) -> list[str]:
    """``text`` cut before white space that follows something else, into parts of about ``STRETCH`` characters."""
    parts, begin = [], 0
    while len(text) - begin > STRETCH:
        cut = begin + STRETCH
        while cut < len(text) and not (text[cut] in " \n" and text[cut - 1] not in " \n"
                                       and character_classes()[ord(text[cut - 1])] < BLANK):
            cut += 1
        parts.append(text[begin:cut])
        begin = cut
    return [*parts, text[begin:]]


class Encoder:
    """Encodes and decodes with one rank vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = PieceIds(ranks)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        parts = [stretches(t) for t in texts]
        out: list[list[bytes]] = [[] for _ in texts]
        group: list[tuple[int, str]] = []
        size = 0
        for k, own in enumerate(parts):
            for part in own:
                group.append((k, part))
                size += len(part)
                if size >= STRETCH:
                    self._encode(group, out)
                    group, size = [], 0
        self._encode(group, out)
        return [b"".join(x) for x in out]

    def _encode(self, group: list[tuple[int, str]], out: list[list[bytes]]) -> None:
        if not group:
            return
        self.ids.turn()
        joined = "\n".join([*(part for _, part in group), ""])
        ends = np.cumsum([len(part) + 1 for _, part in group]) - 1
        starts = piece_starts(joined, ends)
        at = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(at, at[1:])]
        cuts = np.searchsorted(starts, ends).tolist()
        get, first = self.ids.__getitem__, 0
        for (k, _), cut in zip(group, cuts):
            out[k].append(b"".join(map(get, pieces[first:cut])))
            first = cut + 1

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset at which each token ends in the encoded text."""
        return np.cumsum(self.length[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """Bytes of ``ids``; ``ends`` are their end offsets, so any run of tokens can be decoded by itself."""
        if not len(ids):
            return b""
        length = self.length[ids]
        begin = ends - length
        source = np.repeat(self.begin[ids] - (begin - begin[0]), length)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


def encode(df: DataFrame, vocabulary: str, column: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``token_ends`` (little-endian unsigned 32-bit integers).

    ``vocabulary`` is the path of a ``.tiktoken`` rank file, read by the driver.  Null and empty texts have no tokens.
    Other columns stay, except those named like a new one.  Long texts are encoded whole, in bounded stretches.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    shared = df.sparkSession.sparkContext.broadcast(content)

    def start():
        own = encoder(shared.value)

        def work(texts: list[str | None]) -> list[pa.Array]:
            ids = own.encode([t or "" for t in texts])
            ends = [own.token_ends(np.frombuffer(x, "<u4")).astype("<u4").tobytes() for x in ids]
            return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(ends, pa.binary())]

        return work

    fields = [StructField("n_tokens", LongType()), StructField("ids", BinaryType()),
              StructField("token_ends", BinaryType())]
    return with_text_columns(df, column, fields, start, keep_text)


def decode(df: DataFrame, vocabulary: str) -> DataFrame:
    """Replace the ``ids`` and ``token_ends`` of :func:`encode` by ``decoded``, the bytes that they stand for."""
    with open(vocabulary, "rb") as file:
        content = file.read()
    shared = df.sparkSession.sparkContext.broadcast(content)

    def start():
        own = encoder(shared.value)

        def work(pairs: list[bytes]) -> list[pa.Array]:
            out = []
            for pair in pairs:
                n = len(pair) // 8
                out.append(own.decode(np.frombuffer(pair, "<u4", n), np.frombuffer(pair, "<u4", n, 4 * n).astype(np.int64)))
            return [pa.array(out, pa.binary())]

        return work

    both = df.withColumn("_both", F.concat("ids", "token_ends")).drop("ids", "token_ends")
    return with_text_columns(both, "_both", [StructField("decoded", BinaryType())], start)


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and of the bytes decoded from them."""
    encoded = encode(documents.select("doc_id", "text"), vocabulary).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode(encoded, vocabulary).select("doc_id", "n_tokens", "ids_sha256",
                                              F.sha2("decoded", 256).alias("decoded_sha256"))
