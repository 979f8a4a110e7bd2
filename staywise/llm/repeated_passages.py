"""Remove passages that occur earlier in the corpus.

A window of ``length`` words that also starts earlier (in a smaller document id, or
further up in the same document) is a repetition, and every word in it goes.

Every window has an anchor: among its short word runs, the one with the smallest hash.
Equal windows have equal anchors.  So the corpus is split by anchors, not by documents:

1. Anchors that occur once are dropped, and with them most of the text.
2. The stretches around the others go to the shard of their anchor.  Equal stretches
   within a task are sent once, as the later ones are known to be repeated.
3. Each shard indexes its stretches in a compressed full-text index and searches it for
   all their windows.  Those with an earlier occurrence are reported back.
"""

from __future__ import annotations

from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staywise.llm.fm_index import FmIndex
from staywise.llm.word_hashes import hashed, rolling, slices, texts_of

#: Words of an anchor, and words indexed together (more if one anchor has more).
ANCHOR_WORDS, SHARD_WORDS = 5, 500_000

#: Bytes of distinct stretches that a task remembers at a time.
HELD_BYTES = 1 << 24

#: Bytes of text hashed at a time; the arrays for it take many times as much.
TEXT_BYTES = 1 << 19

#: What a remembered stretch takes besides its words.
ENTRY_BYTES = 400


def without_repeats(documents: DataFrame, length: int = 20, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Add ``n_words, n_removed`` and ``kept_text`` to documents.

    ``kept_text`` joins the words that stay by one space; words are runs without
    ASCII white space.  A null text has no words.  Rows that share an id count as one
    place, so they don't repeat each other at the same word.  Rows without an id are
    never repetitions, nor are others repetitions of them.
    """
    kept = documents.drop("n_words", "n_removed", "kept_text")
    names = list(kept.columns)
    others = [n for n in names if n not in ("doc_id", "text")]
    keyed = kept.select("doc_id", F.xxhash64("text").alias("text_key"), "text", (F.struct(*others) if others else F.lit(0)).alias("others"))
    source = keyed.where("doc_id is not null")
    found = source.drop("others").mapInArrow(anchored(length), "anchor long, doc_id long, text_key long, start int, windows int")
    shared = found.withColumn("times", F.count("*").over(Window.partitionBy("anchor"))).where("times > 1")
    wanted = shared.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("anchors"))
    stretches = source.join(wanted, ["doc_id", "text_key"])  # with all columns, so that both joins read one shuffle
    schema = "anchor long, doc_id long, text_key long, start int, windows int, words binary"
    sharded = stretches.mapInArrow(cut_out(length, held_bytes), schema).repartition("anchor").sortWithinPartitions("anchor")
    repeated = sharded.mapInArrow(search(length), "doc_id long, text_key long, start int, windows int")
    runs = repeated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("repeated_runs"))
    rows = source.join(runs, ["doc_id", "text_key"], "left")
    rows = rows.unionByName(keyed.where("doc_id is null"), allowMissingColumns=True)

    def remove(batches):
        for batch in batches:
            total, gone, left = [], [], []
            for text, found in zip(batch["text"], batch["repeated_runs"]):
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                for run in found.as_py() or ():
                    covered[run["start"]] += 1
                    covered[run["start"] + run["windows"] + length - 1] -= 1
                stay = np.cumsum(covered)[: len(words)] == 0
                total.append(len(words))
                gone.append(len(words) - int(stay.sum()))
                left.append(b" ".join(compress(words, stay.tolist())).decode())
            own = {"doc_id": batch["doc_id"], "text": batch["text"]} | {n: batch["others"].field(i) for i, n in enumerate(others)}
            yield pa.record_batch([*(own[n] for n in names), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())], [*names, "n_words", "n_removed", "kept_text"])

    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    return rows.mapInArrow(remove, StructType([*kept.schema.fields, *fields]))


def anchored(length: int):
    """The anchors of each document, each with its first window and how many it serves."""
    choices = length - ANCHOR_WORDS + 1

    def anchors(batches):
        for batch in batches:
            for first, stop in slices(batch, "text", TEXT_BYTES):
                words, ends = hashed(texts_of(batch, "text", first, stop))
                if len(words) < length:
                    continue
                starts = np.concatenate([[0], ends[:-1]])
                document = np.repeat(np.arange(len(ends)), ends - starts)
                place = np.arange(len(words) - ANCHOR_WORDS + 1)
                runs = rolling(words, place, place + ANCHOR_WORDS)
                window = np.arange(len(words) - length + 1)
                anchor = window + np.lib.stride_tricks.sliding_window_view(runs, choices).argmin(axis=1)
                whole = document[window] == document[window + length - 1]
                window, anchor = window[whole], anchor[whole]
                if not len(window):
                    continue
                fresh = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(document[window]) != 0)]))
                served, window = np.diff(np.append(fresh, len(window))), window[fresh]
                row = pa.array(document[window] + first)
                yield pa.record_batch(
                    [pa.array(runs[anchor[fresh]].view(np.int64)), batch["doc_id"].take(row), batch["text_key"].take(row), pa.array((window - starts[document[window]]).astype(np.int32)), pa.array(served.astype(np.int32))],
                    ["anchor", "doc_id", "text_key", "start", "windows"],
                )

    return anchors


def cut_out(length: int, held_bytes: int):
    """The words of the stretches around shared anchors, as 32-bit hashes.

    Of equal stretches that a task remembers only the earliest keeps its words.  Once
    they take ``held_bytes`` it passes them on and starts anew; the search settles the rest.
    """

    def cut(batches):
        earliest: dict[tuple, tuple] = {}
        held = 0
        for batch in batches:
            known = []
            for first, stop in slices(batch, "text", TEXT_BYTES):
                words, ends = hashed(texts_of(batch, "text", first, stop))
                words = words.astype(np.uint32)
                at = np.concatenate([[0], ends[:-1]])
                for i in range(first, stop):
                    own = (batch["doc_id"][i].as_py(), batch["text_key"][i].as_py())
                    for x in batch["anchors"][i].as_py():
                        begin = at[i - first] + x["start"]
                        key = (x["anchor"], words[begin : begin + x["windows"] + length - 1].tobytes())
                        place = (own[0], x["start"], own[1], x["windows"])
                        other = earliest.get(key)
                        held += len(key[1]) + ENTRY_BYTES if other is None else 0
                        if other is None or place[:2] < other[:2]:
                            earliest[key], place = place, other
                        if place is not None:
                            if place[:2] == earliest[key][:2]:
                                known.append((x["anchor"], place[0], place[2], place[1], place[3], key[1]))
                            else:
                                known.append((x["anchor"], place[0], place[2], place[1], place[3], None))
            if known:
                yield stretch_rows(known)
            if held > held_bytes:
                yield from remembered(earliest)
                earliest.clear()
                held = 0
        yield from remembered(earliest)

    return cut


def remembered(earliest: dict[tuple, tuple]):
    """Rows of the distinct stretches with their words."""
    places = iter(earliest.items())
    while rows := [(key[0], place[0], place[2], place[1], place[3], key[1]) for key, place in islice(places, 10_000)]:
        yield stretch_rows(rows)


def stretch_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"anchor": pa.int64(), "doc_id": pa.int64(), "text_key": pa.int64(), "start": pa.int32(), "windows": pa.int32(), "words": pa.binary()}
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


def search(length: int):
    """Runs of windows that start earlier too, shard by shard."""

    def shards(batches):
        waiting, size = [], 0
        for batch in batches:
            table = pa.table(batch)
            sizes = table["windows"].to_numpy() + length
            if size + sizes.sum() > SHARD_WORDS and waiting:
                anchors, last = table["anchor"].to_numpy(), waiting[-1]["anchor"][-1].as_py()
                same = int(np.searchsorted(anchors, last, side="right"))
                if same < len(anchors):  # a shard ends where an anchor does
                    yield pa.concat_tables([*waiting, table.slice(0, same)])
                    waiting, size, table, sizes = [], 0, table.slice(same), sizes[same:]
            waiting.append(table)
            size += int(sizes.sum())
        if waiting:
            yield pa.concat_tables(waiting)

    def report(batches):
        for shard in shards(b for b in batches if b.num_rows):
            yield from repeated_runs(shard, length).to_batches()

    return report


def repeated_runs(shard: pa.Table, length: int) -> pa.Table:
    """``doc_id, text_key, start, windows`` of the repeated windows in a shard."""
    known = shard.filter(pa.compute.is_null(shard["words"])).select(["doc_id", "text_key", "start", "windows"])
    rows = shard.filter(pa.compute.is_valid(shard["words"]))
    if rows.num_rows < 2 and not known.num_rows:
        return known
    doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64)
    windows, text_key = rows["windows"].to_numpy().astype(np.int64), rows["text_key"].to_numpy()
    distinct: dict[bytes, int] = {}
    stretch = np.array([distinct.setdefault(w, len(distinct)) for w in rows["words"].to_pylist()], dtype=np.int64)
    if not len(stretch):
        return known
    ids, doc_rank = np.unique(doc, return_inverse=True)
    place = doc_rank << 32 | start
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, stretch, place)
    sizes = np.array([len(w) // 4 for w in distinct]) + 1
    begin = np.cumsum(sizes) - sizes
    spelled = np.frombuffer(b"\0\0\0\0".join([*distinct, b""]), dtype=np.uint32)
    ends = begin + sizes - 1
    inside = np.ones(len(spelled), bool)
    inside[ends] = False
    words = np.zeros(len(spelled), dtype=np.int64)
    words[inside] = np.unique(spelled[inside], return_inverse=True)[1] + 1
    index = FmIndex(words)
    count = sizes - length
    patterns = np.repeat(begin, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner = np.repeat(np.arange(len(distinct)), count)
    earliest = first[owner] + patterns - begin[owner]
    hit, low, high = index.repeated(words, patterns, length)
    if len(hit):
        where = np.repeat(first - begin, sizes) + np.arange(len(words))
        groups, group = np.unique(low, return_inverse=True)
        top = np.zeros(len(groups), np.int64)
        top[group] = high
        bounds = np.column_stack([groups, top]).ravel()
        least = np.minimum.reduceat(np.append(where[index.suffixes], 0), bounds)[::2]
        earliest[hit] = np.minimum(earliest[hit], least[group])
    offset = np.cumsum(count) - count
    row = np.repeat(np.arange(len(stretch)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    again = place[row] + step > earliest[offset[stretch[row]] + step]
    row, step = row[again], step[again]
    fresh = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(step) != 1)])) if len(row) else np.zeros(0, int)
    runs = np.diff(np.append(fresh, len(row)))
    row, step = row[fresh], step[fresh]
    found = pa.table({"doc_id": doc[row], "text_key": text_key[row], "start": (start[row] + step).astype(np.int32), "windows": runs.astype(np.int32)})
    return pa.concat_tables([known, found])
