"""SentencePiece encoding and decoding of text columns with a unigram model.

A text's pieces are those with the highest sum of log scores, which a Viterbi search over a
double-array trie of all pieces finds.  Characters without a piece become the pieces of their
UTF-8 bytes.  Spaces are written as a marker character inside pieces; decoding turns markers
into spaces again and joins bytes to characters.

The pieces come from a vocabulary file.  Where that belongs to a byte-pair model, it has merge
ranks instead of log scores; these are then set by Zipf's law, as a piece's frequency falls
with its rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from flowsight.llm.words import text_blocks

MARKER = "▁"


def unigram_model(path: str) -> bytes:
    """The model of a vocabulary file with log scores, without normalisation of texts."""
    with open(path, "rb") as file:
        model = ModelProto.FromString(file.read())
    if model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        ranked = [p for p in model.pieces if p.type == ModelProto.SentencePiece.NORMAL]
        ranked.sort(key=lambda p: -p.score)
        whole = math.log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
        for rank, piece in enumerate(ranked, 1):
            piece.score = -math.log(rank) - whole
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.Clear()
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = True
    return model.SerializeToString()


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    """The search structure of a model, built once in each worker."""
    return SentencePieceProcessor(model_proto=model)


def encode_text(text: str, model: bytes) -> list[int]:
    """Piece ids of one text.

    A marker character of the text itself is written as its three bytes, or decoding would
    take it for a space.
    """
    codec = processor(model)
    if MARKER not in text:
        return codec.encode(text)
    as_bytes = [codec.piece_to_id(f"<0x{b:02X}>") for b in MARKER.encode()]
    first, *others = text.split(MARKER)
    ids = codec.encode(first) if first else [codec.piece_to_id(MARKER)]
    start = len(codec.encode("\n")) - 1  # pieces that the space before every text takes
    for part in others:
        ids += as_bytes + (codec.encode("\n" + part)[start + 1 :] if part else [])
    return ids


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` (text, any others) with token_ids (array<int>) in place of text.

    A null text gives null and an empty one an empty list.  A column token_ids is replaced.
    """
    docs = docs.drop("token_ids")
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("text").is_valid()
            for block in text_blocks([batch.append_column("_known", known)]):
                texts = block.column("text").to_pylist()
                if any(MARKER in x for x in texts):
                    ids = [encode_text(x, model) for x in texts]
                else:
                    ids = processor(model).encode(texts, num_threads=1)
                ids = [x if k else None for x, k in zip(ids, block.column("_known").to_pylist())]
                yield pa.record_batch([*(block.column(c) for c in others), pa.array(ids, pa.list_(pa.int32()))], [*others, "token_ids"])

    schema = StructType(docs.select(*others).schema.fields + StructType.fromDDL("token_ids array<int>").fields)
    return docs.select(*others, "text").mapInArrow(run, schema)


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (token_ids, any others) with text added; null ids give a null text."""
    tokens = tokens.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("token_ids").to_pylist()
                texts = processor(model).decode([x or [] for x in ids], num_threads=1)
                texts = [None if x is None else t for x, t in zip(ids, texts)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return tokens.mapInArrow(run, StructType(tokens.schema.fields + StructType.fromDDL("text string").fields))
