"""Packing: documents' tokens as one stream, cut into windows of equal length.

The first pass tokenises every text once and notes each document's place in its
partition. Running sums over the partitions' token totals then give every
document its place in the whole stream, and fixed windows cut it. Every piece
of a document keeps its boundaries, so any document can be put together again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from digiscore.llm.common import staged, table
from digiscore.llm.word_tokens import WordTokens

WINDOW = 2_048
#: Id that ends every document.
END = 1
#: Words whose ids a task remembers (about 40 MB).
REMEMBERED = 250_000

TOKENIZER_FILE = "word_bpe_49k.json"


class LowerCaseTokens(WordTokens):
    """Ids of texts under a tokenizer that splits at white space before anything else and ignores case.

    Texts that may hold one of the tokenizer's control strings, which do have a
    case, stay whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json, REMEMBERED)

    def whole(self, texts: pa.Array) -> pa.Array:
        return pc.match_substring(texts, "<|")

    def cut(self, texts: pa.Array) -> pa.Array:
        return pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")

    def letters(self, word: str) -> bytes:
        return super().letters(word.lower())


def tokenise(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(part, first, doc_id, n_tokens, ids): each document's ids and its place in its partition."""
    end = np.array([END], "<u4")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, first = LowerCaseTokens(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                ids = [np.append(own, end).tobytes() for own in words.of([t or "" for t in piece.column(1).to_pylist()])]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                starts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int64)), pa.array(starts), piece.column(0), pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["part", "first", "doc_id", "n_tokens", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(rows, "part long, first long, doc_id long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents in sequences of ``window`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    token_ids (bytes of little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset in the sequence. Only the last sequence can be
    shorter. A null or empty text is the end token alone. Rows that repeat a
    doc_id are packed one by one. Other columns are not read.
    """
    tokens = staged(tokenise(docs, tokenizer_json), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per input partition
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").select("doc_id", "n_tokens", "ids", (F.col("before") + F.col("first")).alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                first, sizes = part.column("first").to_numpy(), part.column("n_tokens").to_numpy()
                low, high = first // window, (first + sizes - 1) // window
                count = high - low + 1
                doc = np.repeat(np.arange(len(first)), count)
                sequence = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[doc]
                begin = np.maximum(sequence * window, first[doc])
                finish = np.minimum((sequence + 1) * window, (first + sizes)[doc])
                start = begin - first[doc]
                ids = part.column("ids").to_pylist()
                pieces = [ids[d][4 * a : 4 * b] for d, a, b in zip(doc, start.tolist(), (finish - first[doc]).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(finish - begin), pa.array(pieces, pa.binary()),
                        pa.array(sizes[doc]), pa.array(sequence), pa.array(begin - sequence * window),
                    ],
                    names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
                )

    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    )


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's definition, read once by the caller and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(table(spark, root, "documents"), tokenizer_text())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
