"""Token ids in Parquet files made for selective reads.

A file holds one row per document, in ascending ``doc_id`` order over all files:
``doc_id``, ``part`` (the file's place in that order), ``start_in_part``,
``n_tokens`` and the list ``ids``.  The ids are dictionary encoded, which packs a
vocabulary of 50,000 into 16 bits an id; the other columns are delta encoded.
Small row groups and pages with a page index let a reader fetch the ids of a few
documents, or the counts alone, without reading the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.llm.word_hashes import slices

ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 16 << 20, 64 << 10, 500
SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"

#: Pieces of text whose ids a Python worker remembers, and bytes of text it handles at a time.
REMEMBERED_PIECES, SLICE_BYTES = 500_000, 1 << 22

#: Words that the tokenizer gets in one list.
LISTED_WORDS = 10_000


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the files to ``path``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file that ignores case and
    white space and separates letters from punctuation, so that texts may be encoded piece by piece.  A null or
    empty text gives the end id alone.  Rows without an id come first; rows that
    share an id are all written, in no fixed order.  An empty table gives a
    folder without rows.
    """

    def encode(batches):
        encoder = piece_encoder(tokenizer_json)
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<i4").tobytes()
        for batch in batches:
            for first, last in slices(batch, "text", SLICE_BYTES):
                rows = batch.slice(first, last - first)
                encoded = [ids + end for ids in encoder.encode(rows["text"])]
                sizes = np.array([len(x) // 4 for x in encoded], dtype=np.int64)
                ends = np.cumsum(sizes)
                flat = np.frombuffer(b"".join(encoded), dtype="<i4")
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(flat))
                yield pa.record_batch(
                    [rows["doc_id"], pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(start + ends - sizes), pa.array(sizes), lists],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = (
        documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    (
        ordered.mapInArrow(encode, SCHEMA)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    offsets = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """``ids_crc32`` of the ids as little-endian 32-bit integers, in place of the ids."""

    def sums(batches):
        for batch in batches:
            ids = batch["ids"]
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = ids.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, type=pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


#: Where a letter meets punctuation, pieces are cut.  Apostrophes may start a contraction.
LETTER_AND_SIGN = r"([a-z])([!-&(-/:-@\[-`{-~])"


def is_plain_word(piece: str) -> bool:
    """Whether a piece is a run of small Latin letters, which normalizing and splitting leave as it is."""
    return piece.isalpha() and piece.islower() and max(piece) < "\u0250"


def without_splitting(tokenizer_json: str) -> str:
    """The same tokenizer less the steps that do nothing to plain words."""
    content = json.loads(tokenizer_json)

    def rest(step: dict | None, parts: str, idle: tuple[str, ...]) -> dict | None:
        steps = [x for x in (step.get(parts, [step]) if step else []) if x["type"] not in idle and x.get("pattern") != {"Regex": r"\s+"}]
        return {"type": "Sequence", parts: steps} if steps else None

    content["normalizer"] = rest(content["normalizer"], "normalizers", ("NFC", "Lowercase"))
    content["pre_tokenizer"] = rest(content["pre_tokenizer"], "pretokenizers", ("Split",))
    return json.dumps(content)


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, with what it remembers."""
    return PieceEncoder(tokenizer_json)


class PieceEncoder:
    """Encodes texts between ASCII white space, each new piece once.

    The tokenizer ignores case, so pieces are compared in lower case, except in texts
    that may name a special token.  Two generations of remembered pieces keep the frequent ones within a bound.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.word_tokenizer = Tokenizer.from_str(without_splitting(tokenizer_json))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.StringArray | list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        texts = pa.array(texts, pa.string()).fill_null("")
        cut = pc.replace_substring_regex(pc.ascii_lower(texts), LETTER_AND_SIGN, r"\1 \2")
        lines = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, cut))
        pieces = lines.flatten().dictionary_encode()
        encoded = self.encode_pieces(pieces.dictionary.cast(pa.binary()).to_pylist())
        ids = np.frombuffer(b"".join(encoded), dtype="<i4")
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        # Each text's ids are copied from those of its pieces.  An empty piece before or after white space has none.
        place = pieces.indices.to_numpy()
        counts = sizes[place]
        ends = np.cumsum(counts)
        at = np.repeat((np.cumsum(sizes) - sizes)[place] - ends + counts, counts)
        at += np.arange(len(at))
        flat = ids[at]
        stops = np.append(0, ends)[np.append(0, np.cumsum(lines.value_lengths().to_numpy()))].tolist()
        return [flat[a:b].tobytes() for a, b in zip(stops, stops[1:])]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of different pieces as little-endian 32-bit integers."""
        missing = set(pieces).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED_PIECES:
            self.older, self.known = self.known, {}
            missing = set(pieces)
        if self.older:
            again = missing.intersection(self.older)
            self.known.update((piece, self.older[piece]) for piece in again)
            missing -= again
        words = [piece for piece in missing if is_plain_word(piece.decode())]
        self.known.update(zip(words, self.encode_words(words)))
        missing.difference_update(words)
        for piece, encoding in zip(missing, self.tokenizer.encode_batch_fast([p.decode() for p in missing], add_special_tokens=False)):
            self.known[piece] = array("i", encoding.ids).tobytes()
        return list(map(self.known.__getitem__, pieces))

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each plain word."""
        lists = [[w.decode() for w in words[i : i + LISTED_WORDS]] for i in range(0, len(words), LISTED_WORDS)]
        for encoding in self.word_tokenizer.encode_batch(lists, is_pretokenized=True, add_special_tokens=False):
            data, start = np.array(encoding.ids, dtype="<i4").tobytes(), 0
            for end in (4 * np.flatnonzero(np.diff(encoding.word_ids, append=-1)) + 4).tolist():
                yield data[start:end]
                start = end
