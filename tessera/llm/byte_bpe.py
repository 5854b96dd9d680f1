"""Byte-level BPE encoding and decoding with a sentencepiece model built from rank files.

A rank file lists byte strings in the order in which a byte-pair encoder merges them.
The same merges come out of a sentencepiece BPE model whose pieces are those strings,
each byte written as one character, with the negative rank as the score and no text
normalisation. The model is serialised straight from the ranks; nothing is trained.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ..sources.tables import read_raw

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character U+0100 + b.
_CHARS = "".join(map(chr, range(256, 512)))
_REMEMBERED = 150_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 text and rank per line), in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


def serialise_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model in which piece ``k`` has id ``k`` and score ``-k``."""
    model = ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece.decode("latin-1").translate(_CHARS), score=-rank)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = 2  # BPE
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = -1
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


class _TokenIds(dict):
    """Pre-token to its ids as int32 bytes; remembers the first ones met, mostly the frequent ones."""

    def __init__(self, pieces: list[bytes]):
        self.encode = SentencePieceProcessor(model_proto=serialise_model(pieces)).encode
        # A pre-token that is a vocabulary entry is that entry, also where merges alone give another split.
        self.whole = {piece: np.int32(rank).tobytes() for rank, piece in enumerate(pieces)}

    def __missing__(self, token: str) -> bytes:
        raw = token.encode()
        ids = self.whole.get(raw)
        if ids is None:
            ids = np.array(self.encode(raw.decode("latin-1").translate(_CHARS)), np.int32).tobytes()
        if len(self) < _REMEMBERED:
            self[token] = ids
        return ids


@lru_cache(maxsize=1)
def _token_ids(pieces: tuple[bytes, ...]) -> _TokenIds:
    """One encoder per worker process, so that what it remembers outlives a task."""
    return _TokenIds(list(pieces))


def encode(text: Column, pieces: list[bytes]) -> Column:
    """The token ids of the whole ``text`` as ``array<int>``; null and empty texts give no ids."""
    @F.arrow_udf("array<int>")
    def ids_of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, ids_of = regex.compile(SPLIT).findall, _token_ids(tuple(pieces))
        for texts in batches:
            found = [b"".join(map(ids_of.__getitem__, split(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids_of_texts(text)


def spell(ids: pa.Array, pieces: list[bytes]) -> bytes:
    """The bytes of one list of ids."""
    # Through numpy: Arrow's own to_pylist makes an object of its own for every id, about ten times the work.
    return b"".join(map(pieces.__getitem__, ids.to_numpy().tolist()))


def decode(ids: Column, pieces: list[bytes]) -> Column:
    """The bytes that ``ids`` stand for; a null list gives null, an id outside the vocabulary fails."""
    @F.arrow_udf("binary")
    def bytes_of_ids(lists: pa.Array) -> pa.Array:
        # One list at a time: a batch's ids as Python numbers would take several times its size.
        return pa.array([spell(one.values, pieces) if one.is_valid else None for one in lists], pa.binary())

    return bytes_of_ids(ids)


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def document_token_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Per document the number of its tokens, a digest of their ids and one of the bytes they decode to.

    ``ranks`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    pieces = read_ranks(ranks or os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken"))
    docs = read_raw(spark, data_dir, "documents")
    ids = docs.select("doc_id", encode(F.col("text"), pieces).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(decode(F.col("ids"), pieces), 256).alias("decoded_sha256"))
