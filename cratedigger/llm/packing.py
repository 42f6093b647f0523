"""Training sequences that never mix documents.

Each document's tokens are cut into pieces whose lengths are powers of two, at most the context
length: first full-length pieces, then one piece per set bit of the rest. Every piece is a sequence
of its own. Batches are drawn from sequences of equal length, so nothing is padded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.sources.tables import read_table

CONTEXT = 2048
END_OF_DOCUMENT = 1
# How byte-level vocabularies of this kind cut a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 500


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str):
    """An encoder for the vocabulary of a byte-level BPE ``tokenizers`` file.

    It runs on ``tiktoken``, which gives the ids that ``tokenizers`` gives, several times faster. Its
    pattern matcher gives up on about a million white-space characters in a row; ``tokenizers`` reads
    such a text. The string of an added token, such as ``<|endoftext|>``, becomes that token wherever
    it stands.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Printable bytes stand for themselves in the file, the others for code points from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    patient = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(vocabulary))

    def encode(text: str) -> np.ndarray:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = patient().encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)

    return encode


def piece_lengths(tokens: int, context: int = CONTEXT) -> list[int]:
    """Powers of two, longest first, that sum to ``tokens``; ``context`` is a power of two."""
    rest = tokens % context
    return [context] * (tokens // context) + [1 << b for b in range(context.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id",
                   context: int = CONTEXT, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian 32-bit token ids. ``start`` counts the document's tokens before the
    piece and ``doc_tokens`` all of them, with the ``end`` id that closes every document. Missing and
    empty texts give that id alone. Repeated rows are packed each time. ``vocabulary`` is a path that
    every executor can read.
    """
    if context & (context - 1):
        raise ValueError("context must be a power of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                for doc, body in batch.iloc[at:at + TEXTS_AT_ONCE].itertuples(index=False):
                    ids = np.append(encode(body), np.uint32(end)).astype("<u4")
                    start = 0
                    for length in piece_lengths(len(ids), context):
                        rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids)))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"]).astype({"doc_id": object})

    kind = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    source = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = source.mapInPandas(pack, "doc_id string, start long, length long, ids binary, doc_tokens long")
    return (pieces.withColumn("doc_id", F.col("doc_id").cast(kind))
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))


def write_length_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to ``path``/length=N, the folders to draw batches from; fails if ``path`` exists."""
    packed.write.partitionBy("length").parquet(path)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum in place of its token ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
