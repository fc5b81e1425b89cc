"""Subword encoding and decoding with a SentencePiece vocabulary of the merge type.

A text is split into words, each with the spaces before it. The symbols of a word
start as its characters; an agenda holds every adjacent pair whose concatenation is
a vocabulary piece, best score first and leftmost on ties. Taking pairs off the
agenda until it is empty leaves the pieces. Characters outside the vocabulary become
byte pieces. Each Arrow batch is compared with the ``sentencepiece`` library, and a
difference raises an error, so results are exact or absent.

Supported models: merge type, byte fallback, no text normalisation, one space added
in front. Null texts count as empty; an empty text has no pieces and decodes to an
empty text. Extra columns are ignored, repeated rows give repeated results.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Spaces belong to the word after them; spaces at the end stand alone. No piece joins a
# word with the space that follows it, so words can be merged one by one.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
# Most vocabularies also join no Latin letter with a sign behind it and nothing with a line
# break. Words then end there too, and far fewer of them are different.
_LETTER = "A-Za-z\u00c0-\u024f"
_SHORT_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n{_LETTER}]*[{_LETTER}]+|{SPACE}*[^{SPACE}\n{_LETTER}]+|\n+|{SPACE}+")
_LETTER_THEN_SIGN = re.compile(f"[{_LETTER}][^{_LETTER}]|\n")
# Words remembered between batches by one Python worker, so that its memory stays bounded.
REMEMBERED_WORDS = 200_000
# Up to this many characters, words are merged many at once.
SHORT = 48
TOGETHER = 4_096


class PieceCodec:
    """Encodes and decodes with the vocabulary of one model file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        normal = [i for i in range(len(lib)) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in normal}
        self.rank = {lib.id_to_piece(i): -lib.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary joins words across spaces, which this codec does not support")
        self.split = (_WORDS if any(map(_LETTER_THEN_SIGN.search, self.ids)) else _SHORT_WORDS).findall
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.words: dict[str, bytes] = {}  # ids of four bytes each
        self._tabulate()

    def _tabulate(self) -> None:
        """Tables for merging many words at once: the piece of each character, and rank and piece of each pair of pieces."""
        self.size = len(self.library)  # stands for no piece
        characters = {ord(piece): i for piece, i in self.ids.items() if len(piece) == 1 and piece != "\0"}
        self.piece_of = np.full(max(characters, default=0) + 2, self.size, np.int64)
        self.piece_of[list(characters)] = list(characters.values())
        pairs = {self.ids[piece[:at]] * self.size + self.ids[piece[at:]]: piece
                 for piece in self.ids for at in range(1, len(piece)) if piece[:at] in self.ids and piece[at:] in self.ids}
        keys = sorted(pairs)
        self.pairs = np.array([*keys, np.iinfo(np.int64).max])
        self.pair_rank = np.array([*(self.rank[pairs[k]] for k in keys), np.inf], np.float32)  # as exact as the model's scores
        self.pair_piece = np.array([*(self.ids[pairs[k]] for k in keys), self.size])

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where pairs of pieces stand in the tables; the last place if they join to no piece."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (right < self.size), at, len(self.pairs) - 1)

    def merge_many(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its piece ids. Words of similar length are merged together, a row each."""
        words = sorted(words, key=len)
        short = bisect.bisect_right(words, SHORT, key=len)
        for start in range(0, short, TOGETHER):
            yield from self._merge_rows(words[start: min(start + TOGETHER, short)])
        for word in words[short:]:
            yield word, self.merge(word)

    def _merge_rows(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The agenda has a row per word with the rank of each adjacent pair: every round takes each row's best, leftmost on ties."""
        width = len(words[-1])
        signs = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, width)
        symbols = self.piece_of[np.minimum(signs, len(self.piece_of) - 1)]
        whole = (symbols < self.size).sum(axis=1) == np.fromiter(map(len, words), np.int64, len(words))
        agenda = np.full(symbols.shape, np.inf, np.float32)  # the last column stays without a pair
        agenda[:, :-1] = self.pair_rank[self._find(symbols[:, :-1], symbols[:, 1:])]
        rows, places = np.arange(len(words)), np.arange(width)
        while True:
            at = agenda[rows].argmin(axis=1)
            going = agenda[rows, at] < np.inf
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            merged = self.pair_piece[self._find(symbols[rows, at], symbols[rows, at + 1])]
            # Everything behind the pair moves up by one place.
            source = np.minimum(places + (places > at[:, None]), width - 1) + rows[:, None] * width
            symbols[rows], agenda[rows] = symbols.take(source), agenda.take(source)
            symbols[rows, -1], symbols[rows, at] = self.size, merged
            following = symbols[rows, np.minimum(at + 1, width - 1)]
            agenda[rows, at] = self.pair_rank[self._find(merged, following)]
            inner = at > 0
            rows_in, before = rows[inner], at[inner] - 1
            agenda[rows_in, before] = self.pair_rank[self._find(symbols[rows_in, before], merged[inner])]
        filled = symbols < self.size
        ids, end = symbols[filled].astype(np.int32).tobytes(), 0
        for word, known, length in zip(words, whole.tolist(), (filled.sum(axis=1) * 4).tolist()):
            start, end = end, end + length
            yield word, ids[start:end] if known else self.merge(word)

    def merge(self, word: str) -> bytes:
        """Piece ids of one word, spaces written as the vocabulary writes them."""
        out: list[int] = []
        for symbol in self._merged(word):
            piece = self.ids.get(symbol)
            out.extend((piece,) if piece is not None else (self.byte_ids[b] for b in symbol.encode()))
        return np.array(out, np.int32).tobytes()

    def _merged(self, word: str) -> Iterator[str]:
        """The agenda is a heap of ranks, places and pairs."""
        rank_of, push = self.rank.get, heapq.heappush
        symbols: list[str] = list(word)
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = []
        for left, pair in enumerate(map(str.__add__, symbols, symbols[1:])):
            if (rank := rank_of(pair)) is not None:
                agenda.append((rank, left, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # A pair is stale once either of its symbols has changed since it was queued.
            if right >= end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                new = pair + symbols[following]
                if (rank := rank_of(new)) is not None:
                    push(agenda, (rank, left, new))
            if (previous := before[left]) >= 0:
                new = symbols[previous] + pair
                if (rank := rank_of(new)) is not None:
                    push(agenda, (rank, previous, new))
        return filter(None, symbols)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of whole texts. Words not remembered are merged together."""
        split = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        needed = set().union(*split)
        new = needed - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words = {word: self.words[word] for word in needed - new}
        self.words.update(self.merge_many(list(new)))
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32).tolist() for words in split]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        return ids

    def encode(self, text: str) -> list[int]:
        """Piece ids of a whole text."""
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of piece ids, without the space added in front."""
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", errors="replace")

    def encode_batch(self, texts: list[str]) -> tuple[list[list[int]], list[str]]:
        """Ids and decoded texts of a batch, compared with the library's own."""
        ids = self.encode_all(texts)
        decoded = [self.decode(x) for x in ids]
        if ids != self.library.encode(texts, num_threads=1) or decoded != self.library.decode(ids, num_threads=1):
            raise ValueError("pieces differ from the sentencepiece library's: the model is of an unsupported kind")
        return ids, decoded


_codecs: dict[str, PieceCodec] = {}


def _codec(model_name: str) -> PieceCodec:
    if model_name not in _codecs:
        with open(SparkFiles.get(model_name), "rb") as file:
            _codecs[model_name] = PieceCodec(file.read())
    return _codecs[model_name]


def _groups(texts: list[str], limit: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together, at least one each."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _ship(df: DataFrame, model_path: str) -> str:
    """Send the model file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rsplit("/", 1)[-1]


def encoder(df: DataFrame, model_path: str, text: Column) -> Column:
    """A struct column of ``ids`` (array of piece ids) and ``decoded`` (the text decoded from them)."""
    name = _ship(df, model_path)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, decoded = [], []
        for group in _groups(texts.to_pylist()):
            a, b = _codec(name).encode_batch(group)
            ids.extend(a)
            decoded.extend(b)
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                          names=["ids", "decoded"])

    return encode(F.coalesce(text, F.lit("")))


def encoding_digests(df: DataFrame, model_path: str, text: Column) -> Column:
    """A struct column of ``n_tokens`` and SHA-256 digests of the comma-joined ids and of the decoded text.

    Encodes like ``encoder``, but sends only digests back from the Python workers.
    """
    name = _ship(df, model_path)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        codec, rows = _codec(name), []
        written = [str(i) for i in range(len(codec.library))]
        for group in _groups(texts.to_pylist()):
            for ids, decoded in zip(*codec.encode_batch(group), strict=True):
                joined = ",".join(map(written.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                           pa.array(columns[2], pa.string())],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.coalesce(text, F.lit("")))
