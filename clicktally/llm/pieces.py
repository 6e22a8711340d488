"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The model file supplies the vocabulary, the scores and the text normaliser.
Texts are cut where no piece can reach across; the distinct words of many texts
are then encoded together.  Each round finds the best pair of every word and
merges it in all words at once, until no pair is left.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from clicktally.llm.batches import map_slices

SPACE = "▁"  # stands for a blank in pieces
UNKNOWN_SURFACE = " ⁇ "  # what an unknown id decodes to

# Encoded words that a worker keeps for the texts to come.
CACHED_WORDS = 150_000

# Rows that are decoded at a time.
DECODED_ROWS = 500

_NO_PAIR = np.iinfo(np.int64).max


class PieceModel:
    """Tables of a BPE model with byte fallback, and the encoder and decoder over them."""

    def __init__(self, proto: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size = self.library.get_piece_size()
        names = self.library.id_to_piece(list(range(self.size)))
        self.surface = [name.replace(SPACE, " ").encode() for name in names]
        pieces = {name: i for i, name in enumerate(names)}
        self.byte_ids = np.zeros(256, np.int64)
        for i, name in enumerate(names):
            if self.library.is_byte(i):
                value = int(name[1:-1], 16)
                self.byte_ids[value], self.surface[i] = i, bytes([value])
            elif self.library.is_control(i):
                self.surface[i] = b""
            elif self.library.is_unknown(i):
                self.surface[i] = UNKNOWN_SURFACE.encode()
            else:
                continue
            del pieces[name]
        longer = [p for p in pieces if len(p) > 1]
        if not self.byte_ids.all() or any(SPACE in p.lstrip(SPACE) for p in longer):
            raise ValueError("the model needs byte pieces, and blanks only at the start of pieces")
        # A line break that is in no longer piece is a word of its own.
        alone = "" if any("\n" in p for p in longer) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|{alone}" * bool(alone))
        self.cache: dict[str, bytes] = {}
        self._index_pairs(pieces, longer)

    def _index_pairs(self, pieces: dict[str, int], longer: list[str]) -> None:
        """Tables of the characters, and of every pair of symbols that makes up a piece.

        Symbols are piece ids; characters without a piece follow after them.
        Pairs are ranked by the score of their piece, the best first.
        """
        symbols = dict(pieces)
        rest = sorted({c for p in longer for c in p} - pieces.keys())
        symbols.update(zip(rest, range(self.size, self.size + len(rest))))
        self.symbol_char = np.array([*map(ord, rest), 0], np.int64)
        self.char_symbol = np.full(0x110000, -1, np.int64)
        for name, symbol in symbols.items():
            if len(name) == 1:
                self.char_symbol[ord(name)] = symbol
        _, rank = np.unique([-self.library.get_score(i) for i in range(self.size)], return_inverse=True)
        found = [(symbols[p[:i]], symbols[p[i:]], pieces[p]) for p in longer for i in range(1, len(p))
                 if p[:i] in symbols and p[i:] in symbols]
        left, right, merged = np.array(found, np.int64).reshape(-1, 3).T
        self.base = int(max(symbols.values(), default=0)) + 2
        order = np.argsort(left * self.base + right)
        self.pair = np.append((left * self.base + right)[order], _NO_PAIR)
        self.rank = np.append(rank[merged[order]], _NO_PAIR)
        self.merged = np.append(merged[order], 0)
        # Pieces that open a pair no worse than their own: their merges wait for one another.
        best = np.full(self.base, _NO_PAIR)
        np.minimum.at(best, left, rank[merged])
        np.minimum.at(best, right, rank[merged])
        self.hasty = np.zeros(self.base, bool)
        self.hasty[:self.size] = best[:self.size] <= rank

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left >= 0) & (right >= 0), left * self.base + right, -1)
        at = np.searchsorted(self.pair, key)
        known = self.pair[at] == key
        return np.where(known, self.rank[at], _NO_PAIR), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = self.char_symbol[text]
        symbol = np.where(symbol < 0, -1 - text.astype(np.int64), symbol)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = self._ranks(symbol, np.append(symbol[1:], -1))
        rank[np.append(word[1:] != word[:-1], True)[:len(rank)]] = _NO_PAIR
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            finished = best == _NO_PAIR
            if finished.any():
                done.append((word[finished], symbol[finished]))
                symbol, word, rank, merged, best = (x[~finished] for x in (symbol, word, rank, merged, best))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # Merge every occurrence from the left on, up to the first that opens a pair no worse than itself.
            new_run = np.concatenate([[True], np.diff(hit) != 1])
            run_at = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_at) % 2 == 0]
            opens = self._opens_better(symbol, word, merged, best, hit)
            if opens.any():
                leftmost = np.concatenate([[True], word[hit][1:] != word[hit][:-1]])
                before = np.cumsum(opens) - opens
                hit = hit[before == before[np.maximum.accumulate(np.where(leftmost, np.arange(len(hit)), 0))]]
            symbol[hit] = merged[hit]
            stays = np.ones(len(symbol), bool)
            stays[hit + 1] = False
            at = np.cumsum(stays)[hit] - 1
            symbol, word, rank, merged = (x[stays] for x in (symbol, word, rank, merged))
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            after = np.minimum(changed + 1, len(symbol) - 1)
            rank[changed], merged[changed] = self._ranks(symbol[changed], symbol[after])
            rank[changed[(after == changed) | (word[after] != word[changed])]] = _NO_PAIR
        return self._collect(done, len(words))

    def _opens_better(self, symbol, word, merged, best, hit) -> np.ndarray:
        """Whether merging each hit, after those to its left, makes a pair that ranks no worse."""
        opens = self.hasty[merged[hit]]
        at = np.flatnonzero(opens)
        here = hit[at]
        left, right = np.maximum(here - 1, 0), np.minimum(here + 2, len(symbol) - 1)
        follows = np.concatenate([[False], np.diff(hit) == 2])[at]
        left_symbol = np.where(follows, merged[left - 1], symbol[left])
        new = np.minimum(np.where((left < here) & (word[left] == word[here]), self._ranks(left_symbol, merged[here])[0], _NO_PAIR),
                         np.where((right == here + 2) & (word[right] == word[here]), self._ranks(merged[here], symbol[right])[0], _NO_PAIR))
        opens[at] = new <= best[here]
        return opens

    def _collect(self, done: list[tuple[np.ndarray, np.ndarray]], words: int) -> list[bytes]:
        """Ids by word; characters without a piece become the ids of their bytes."""
        word, symbol = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *done))
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        unknown = (symbol < 0) | (symbol >= self.size)
        if unknown.any():
            codes = np.where(symbol < 0, -1 - symbol, self.symbol_char[np.clip(symbol - self.size, 0, len(self.symbol_char) - 1)])[unknown]
            sizes = np.ones(len(symbol), np.int64)
            sizes[unknown] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
            octets = np.frombuffer(codes.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
            word, symbol, unknown = (np.repeat(x, sizes) for x in (word, symbol, unknown))
            symbol[unknown] = self.byte_ids[octets]
        data = symbol.astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(word, np.arange(1, words + 1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers, without an end id."""
        split = [self.word.findall(t) for t in self.library.normalize(texts)]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        missing = list({w for words in split for w in words} - self.cache.keys())
        self.cache.update(zip(missing, self.encode_words(missing)))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; the blank that encoding puts in front is taken off."""
        data = b"".join(map(self.surface.__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", "replace")


_loaded: dict[bytes, PieceModel] = {}


def _model(proto: bytes) -> PieceModel:
    if proto not in _loaded:
        _loaded.clear()
        _loaded[proto] = PieceModel(proto)
    return _loaded[proto]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``tokens`` of each row's whole text, ended by the model's end id.

    The ids are those of the sentencepiece library without sampling.  A null
    text counts as empty and has the end id alone.
    """
    return _encode(docs, model_file, with_text=False)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Like ``encode``, with the ``text`` that the tokens decode to; one pass needs half the workers that two need."""
    return _encode(docs, model_file, with_text=True)


def _encode(docs: DataFrame, model_file: str, with_text: bool) -> DataFrame:
    proto = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = _model(proto.value)
        end = np.int32(model.library.eos_id()).tobytes()
        ids = [x + end for x in model.encode([t or "" for t in batch.column("text").to_pylist()])]
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        columns = {"doc_id": batch.column("doc_id"), "tokens": tokens}
        if with_text:
            columns["text"] = pa.array([model.decode(np.frombuffer(x, np.int32).tolist()) for x in ids], pa.string())
        return pa.RecordBatch.from_pydict(columns)

    return map_slices(docs.select("doc_id", "text"), run,
                      f"doc_id {dict(docs.dtypes)['doc_id']}, tokens array<int>" + ", text string" * with_text,
                      finish=lambda: _model(proto.value).cache.clear())


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` that the column ``tokens`` stands for; null tokens give a null text."""
    proto = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    others = [c for c in encoded.columns if c != "text"]

    def run(batches):
        model = _model(proto.value)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [None if ids.values is None else model.decode(ids.values.to_numpy().tolist()) for ids in part.column("tokens")]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])
        batch = part = None
        pa.default_memory_pool().release_unused()

    kinds = dict(encoded.dtypes)
    return encoded.select(*others).mapInArrow(run, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "text string"]))
