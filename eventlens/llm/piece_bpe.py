"""Encode texts with the pieces of a SentencePiece BPE model, and decode them.

The model merges neighbouring pieces, best score first and leftmost among equals, until
no merge is left. The same result comes without simulating the merges of a whole
text: a sequence of pieces is the encoding exactly if every two neighbours
are what merging just their characters gives. So pieces are tried from the
left, longest first, and taken back where nothing fits behind them; places
from which the rest cannot be encoded are remembered and never tried again.

Characters without a piece become byte tokens and part the text around them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import map_text, with_columns

SPACE = "▁"
UNKNOWN = " ⁇ "
# Bounds of a worker's memory: words and neighbours remembered, and the longest remembered word.
_WORDS = 100_000
_NEIGHBOURS = 400_000
_LONGEST = 40
# The score of a merge that the model does not have.
_NEVER = float("-inf")


class _Memory(dict):
    """Remembers up to ``size`` results of ``make``, then starts anew."""

    def __init__(self, make: Callable, size: int) -> None:
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        value = self.make(key)
        if isinstance(key, int) or len(key) <= _LONGEST:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


def token_bytes(spm: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What every token id stands for."""
    def content(i: int) -> bytes:
        if spm.is_byte(i):
            return bytes([int(spm.id_to_piece(i)[3:5], 16)])
        if spm.is_unknown(i):
            return UNKNOWN.encode()
        return b"" if spm.is_control(i) else spm.id_to_piece(i).replace(SPACE, " ").encode()
    return [content(i) for i in range(spm.get_piece_size())]


class PieceBpe:
    """A SentencePiece BPE model with byte tokens, read from the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        if spm.normalize("ﬁ  \tÅ ") != f"{SPACE}ﬁ{SPACE}{SPACE}\tÅ{SPACE}":
            raise ValueError("the model changes texts before encoding them; only plain models can be used")
        size = spm.get_piece_size()
        plain = [i for i in range(size) if not (spm.is_byte(i) or spm.is_control(i) or spm.is_unknown(i))]
        self.bytes = {int(spm.id_to_piece(i)[3:5], 16): i for i in range(size) if spm.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no tokens for single bytes")
        self.names = {i: spm.id_to_piece(i) for i in plain}
        self.ids = {name: i for i, name in self.names.items()}
        self.scores = {name: spm.get_score(i) for i, name in self.names.items()}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name or any(c not in self.ids for c in name) for name in self.ids):
            raise ValueError("the model has pieces that go on into the next word")
        self.none = size  # stands for the place before the first piece and for no piece
        self.names[size] = ""
        self.lengths = [len(self.names.get(i, "")) for i in range(size + 1)]
        self.shorter = [size] * (size + 1)  # the next shorter piece with the same beginning
        self.matcher = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.matcher.add_word(name, i)
            self.shorter[i] = next((self.ids[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in self.ids), size)
        self.matcher.make_automaton()
        self.fitting = _Memory(self._fits, _NEIGHBOURS)
        self.words = _Memory(self._encode_word, _WORDS)
        # No piece spans the places before spaces or around line ends, and hardly any model joins letters to signs after them.
        sign = re.compile(r"[A-Za-zÀ-ɏ][!-/:-@[-`{-~]")
        apart = "" if any(map(sign.search, self.ids)) else f"{SPACE}*[A-Za-zÀ-ɏ]++(?=[!-/:-@[-`{{-~])|"
        self.split = re.compile(f"{apart}{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, step by step."""
        parts, score = list(text), self.scores.get
        ranks = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = max(ranks)
            if best == _NEVER:
                break
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = score(parts[i] + parts[i + 1], _NEVER)
            if i:
                ranks[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
        return parts

    def _fits(self, pair: int) -> bool:
        """Whether merging the characters of two neighbours, given as one number, gives just these two."""
        a, b = (self.names[i] for i in divmod(pair, self.none + 1))
        return self.merge(a + b) == ([a, b] if a else [b])

    def pieces(self, text: str) -> list[int] | None:
        """The encoding of a text, or None if one of its characters has no piece."""
        none, lengths, shorter, fitting = self.none, self.lengths, self.shorter, self.fitting
        size = len(text)
        longest = [none] * size
        for end, piece in self.matcher.iter(text):
            longest[end - lengths[piece] + 1] = piece  # matches come by their end, so the longest comes last
        if none in longest:
            return None
        failed = bytearray(size // 8 + 1)  # one bit for every place
        taken, last, at = [], none, 0
        piece = longest[0]
        while True:
            end = at + lengths[piece]
            if fitting[last * (none + 1) + piece] and not failed[end >> 3] >> (end & 7) & 1:
                taken.append(piece)
                if end == size:
                    return taken
                last, at = piece, end
                piece = longest[at]
                continue
            piece = shorter[piece]
            while piece == none:
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter[last]
                at -= lengths[taken.pop()]
                last = taken[-1] if taken else none

    def _encode_word(self, word: str) -> bytes:
        found = self.pieces(word)
        if found is not None:
            return array("i", found).tobytes()
        ids = array("i")
        for known, part in groupby(word, self.ids.__contains__):
            part = "".join(part)
            ids.extend(self.pieces(part) if known else map(self.bytes.__getitem__, part.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__, self.split.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceBpe:
    """A worker's coder, kept from task to task with the words it has seen."""
    return PieceBpe(model)


def _shared(df: DataFrame, model_path: str | None):
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(df: DataFrame, text: str = "text", ids: str = "ids", model_path: str | None = None) -> DataFrame:
    """Add column ``ids``: the tokens of each whole text, without marks for begin and end.

    Null and empty texts get an empty list. The names of special tokens in a text are ordinary text. A
    column already called ``ids`` is replaced. The model is a file path, by default
    the one in the folder that ``TOKENIZER_DIR`` names.
    """
    content = _shared(df, model_path)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = _coder(content.value)
        coded = [model.encode(x or "") for x in batch.column(text).to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in coded])]).astype(np.int32)
        return with_columns(batch, {ids: pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(coded), np.int32))})
    rows = df.drop(ids) if ids != text else df
    return map_text(rows, text, encode, rows.withColumn(ids, F.expr("array(0)")).schema)


def decode_pieces(df: DataFrame, ids: str = "ids", decoded: str = "decoded", model_path: str | None = None) -> DataFrame:
    """Add column ``decoded``: the text that the token ids stand for; null gives an empty text.

    A column already called ``decoded`` is replaced.
    """
    content = _shared(df, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spm = sentencepiece.SentencePieceProcessor(model_proto=content.value)
        token = token_bytes(spm)
        spaced = {i for i in range(len(token)) if spm.id_to_piece(i).startswith(SPACE)}

        def join(row: list[int]) -> str:
            data = b"".join(map(token.__getitem__, row))
            # The space that encoding put in front goes again, unless the first thing to show is another token's.
            return data[next((i for i in row if not spm.is_control(i)), None) in spaced:].decode("utf-8", "replace")
        for batch in batches:
            lists = batch.column(ids)
            flat = lists.flatten().to_numpy()
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
            texts = [join(flat[i:j].tolist()) for i, j in zip([0, *ends], ends)]
            yield with_columns(batch, {decoded: pa.array(texts, pa.string())})
    rows = df.drop(decoded)
    return rows.mapInArrow(decode, rows.withColumn(decoded, F.lit("")).schema)
