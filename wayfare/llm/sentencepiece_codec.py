"""SentencePiece encoding and decoding through the ``tokenizers`` library.

The model file is read once on Spark's driver, and its bytes (the size of a
vocabulary) travel with the tasks.  Each task rebuilds the tokenizer: the
normaliser, the marker for spaces, the pieces with their scores, and the
fallback to single bytes.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

MARK = "▁"  # stands for a space
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6  # kinds of piece in the file
UNIGRAM, BPE = 1, 2  # kinds of model in the file
BATCH_CHARS = 1 << 20  # text encoded at once, which bounds a task's memory


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


class SentencePieceModel:
    """The parts of a SentencePiece model file that encoding and decoding need."""

    def __init__(self, data: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        trainer, normalizer = {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                self.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.char_map = normalizer.get(2, b"")
        self.adds_prefix = bool(normalizer.get(3, 1))
        self.trims_spaces = bool(normalizer.get(4, 1))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.has_bytes = any(p[2] == BYTE for p in self.pieces)

    def _merges(self, vocabulary: dict[str, int]) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece; the better scored the piece, the earlier."""
        plain = {p for p, _, kind in self.pieces if kind == NORMAL}
        ranked = []
        for piece, score, kind in self.pieces:
            if kind == NORMAL:
                for cut in range(1, len(piece)):
                    a, b = piece[:cut], piece[cut:]
                    if a in plain and b in plain:
                        ranked.append((-score, vocabulary[a], vocabulary[b], a, b))
        return [(a, b) for *_, a, b in sorted(ranked)]

    def tokenizer(self) -> Tokenizer:
        vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        if self.kind == BPE:
            unknown = self.pieces[self.unknown][0]
            model = models.BPE(
                vocabulary, self._merges(vocabulary), unk_token=unknown, fuse_unk=True, byte_fallback=self.has_bytes
            )
        elif self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.has_bytes)
        else:
            raise ValueError("only unigram and BPE models can be read")
        built = Tokenizer(model)
        steps = [normalizers.Precompiled(self.char_map)] if self.char_map else []
        if self.trims_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
        steps += [normalizers.Prepend(MARK)] if self.adds_prefix else []
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        # When no piece has a marker after another character, words can be encoded (and cached) apart.
        if not any(MARK in p.lstrip(MARK) for p, _, kind in self.pieces if kind == NORMAL):
            built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        built.add_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == USER_DEFINED])
        return built

    def piece_bytes(self) -> list[bytes]:
        """What each id stands for in the decoded text."""
        shown = {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        return [shown.get(kind, lambda p: p.replace(MARK, " ").encode())(p) for p, _, kind in self.pieces]


class Codec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, data: bytes) -> None:
        model = SentencePieceModel(data)
        self._tokenizer, self._bytes = model.tokenizer(), model.piece_bytes()
        self._drops_prefix = model.adds_prefix

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids per text, without begin or end marks; the batch is spread over threads."""
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self._bytes.__getitem__, ids))
        return (data[1:] if self._drops_prefix and data[:1] == b" " else data).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_for(data: bytes) -> Codec:
    """The codec of a model file's bytes, built once per worker process."""
    return Codec(data)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def encode(docs: DataFrame, model_path: str | None = None, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: the id, ``token_ids``, ``n_tokens``, and whether decoding gives the text back.

    ``round_trip`` is false where the model's normaliser changes the text.  Null
    and empty texts have no tokens.  Other input columns are left out.
    """
    with open(model_path or default_model_path(), "rb") as file:
        data = file.read()
    id_type = dict(docs.dtypes)[doc]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(data)
        for batch in batches:
            done = 0
            for part in _batches([t or "" for t in batch.column(1).to_pylist()]):
                tokens = codec.encode(part)
                sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
                flat = np.fromiter((i for ids in tokens for i in ids), np.int32, int(sizes.sum()))
                same = [codec.decode(ids) == t for ids, t in zip(tokens, part, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(part)),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat),
                        pa.array(sizes),
                        pa.array(same),
                    ],
                    [doc, "token_ids", "n_tokens", "round_trip"],
                )
                done += len(part)

    schema = f"`{doc}` {id_type}, token_ids array<int>, n_tokens bigint, round_trip boolean"
    return docs.select(doc, text).mapInArrow(run, schema)
