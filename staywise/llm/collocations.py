"""Phrases whose words belong together, found by dynamic itemset counting.

The corpus is cut into ``SHARDS``, which are scanned in turn, over and over.  Single
words are counted from the start.  As soon as both parts of a longer phrase (all words
but the last, all but the first) are known to be frequent, the phrase is counted as
well, from the next shard on, until it has seen every shard once.  So phrases of all
lengths are counted side by side, and rare ones are never counted beyond two words.

Which phrases are frequent so far is kept in a table of fixed size: for two slots of each
phrase's hash, the first scan that may build on it.  Other phrases that fall on such
slots are counted needlessly, but every phrase is counted over exactly one full cycle.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.word_hashes import BASE, BYTE_VALUES, mixed, rolling, slices, texts_of
from staywise.workspace import materialize, scratch_path

#: Parts of the corpus that are scanned in turn, and slots of the table of frequent phrases.
SHARDS, SLOTS = 4, 1 << 24

#: Rows that a task gathers before it adds them up, and rows that it hands over at a time.
GATHERED, BATCH = 3_000_000, 100_000

#: Slot value of phrases that aren't frequent so far.
NEVER = 255

BREAKS, GAPS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS[[*np.flatnonzero(BREAKS), 0x20, 0x09]] = True

COUNTED = "size int, since int, prefix long, last long, lang string, word string, n long"
UNKNOWN_LANGUAGE = "und"


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language by how much their parts attract each other.

    Texts have A-Z in lower case and are split at ``. , ; : ! ?`` and line breaks, then at
    spaces and tabs.  Phrases have 2 to ``longest`` words within such a piece and
    occur ``least`` times or more in their language.  Cutting a phrase in two gives
    ``floor(1000 * a * n / (l * r))``, with its count ``a``, those of the parts ``l`` and
    ``r``, and all words ``n``; the lowest cut counts, then the earliest.  A phrase
    that occurs only inside one longer phrase is left out.  Ties go to the commoner, then
    to the one that sorts first.  A null language is ``und``; null and empty texts have no words.

    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    frequent, totals = counted(documents, least, longest)
    known = materialize(spelled(frequent, longest), "frequent-phrases")
    return ranked(scored(known, totals), first)


def counted(documents: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all frequent words and phrases, and the words of each language."""
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "phrase-shards")
    texts = documents.where("text <> ''").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    texts.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int")).write.partitionBy("shard").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    table, scans, frequent, scan, until = np.full(SLOTS, NEVER, dtype=np.uint8), [], [], 0, SHARDS
    while scan < until:
        part = texts.where(F.col("shard") == scan % SHARDS).select("lang", "text")
        scans.append(materialize(part.mapInArrow(counting(scan, table, longest), COUNTED), "phrase-counts"))
        # Phrases that have seen all shards are added up in full.  For the others, those that a
        # task saw a few times tell early whether they are frequent.
        complete = scan - SHARDS + 1
        recent = reduce(DataFrame.unionByName, scans[-SHARDS:]).where((F.col("since") == complete) | (F.col("since") > complete) & (F.col("n") >= max(1, least // 25)))
        sums = recent.groupBy("size", "since", "prefix", "last", "lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        reached = materialize(sums.mapInArrow(keyed, COUNTED + ", key long"), "reached")
        frequent.append(reached.where(F.col("since") == complete))
        slots = F.explode(F.array(*[F.shiftrightunsigned("key", bits).bitwiseAND(SLOTS - 1).cast("int") for bits in (0, 32)]))
        slots = reached.where(F.col("size") < longest).select(slots.alias("slot")).distinct().toArrow()["slot"].to_numpy()  # at most SLOTS
        new = slots[table[slots] == NEVER]
        scan += 1
        if len(new):
            table[new], until = scan, scan + SHARDS
    totals = reduce(DataFrame.unionByName, scans[:SHARDS]).where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, frequent), totals


def combined(prefix: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Key of a phrase from those of all its words but the last, and of the last."""
    return mixed(prefix * BASE + last)


def keyed(batches):
    """Add each phrase's own key."""
    for batch in batches:
        prefix, last = (batch[c].to_numpy().view(np.uint64) for c in ("prefix", "last"))
        key = np.where(batch["size"].to_numpy() == 1, last, combined(prefix, last))
        yield pa.record_batch([*batch.columns, pa.array(key.view(np.int64))], [*batch.schema.names, "key"])


def counting(scan: int, table: np.ndarray, longest: int):
    """Count the phrases that are due in a scan."""
    packed = zlib.compress(table.tobytes(), 1)

    def since(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.maximum(*(table[(keys >> np.uint64(bits) & np.uint64(SLOTS - 1)).astype(np.int64)] for bits in (0, 32)))

    def count(batches):
        known, tally = np.frombuffer(zlib.decompress(packed), dtype=np.uint8), Tally()
        for batch in batches:
            for start, stop in slices(batch, "text"):
                texts, langs = texts_of(batch, "text", start, stop), batch["lang"].slice(start, stop - start)
                keys, piece, spell = words_of(texts, langs)
                if scan < SHARDS:
                    tally.add_words(keys, spell)
                at, key, ready = np.arange(len(keys)), keys, since(known, keys)
                for size in range(2, longest + 1):
                    open_ = ready != NEVER
                    at, key, ready = at[open_], key[open_], ready[open_]
                    pair = np.flatnonzero((np.diff(at) == 1) & (piece[at[:-1]] == piece[np.minimum(at[:-1] + size - 1, len(piece) - 1)]) & (at[:-1] + size <= len(piece)))
                    if not len(pair):
                        break
                    begins = np.maximum(ready[pair], ready[pair + 1])
                    at, prefix = at[pair], key[pair]
                    last = keys[at + size - 1]
                    due = (begins <= scan) & (scan - begins.astype(int) < SHARDS)
                    key = combined(prefix, last)
                    tally.add(size, begins[due], prefix[due], last[due], key[due])
                    ready = np.maximum(since(known, key), begins)  # not before its own parts
                if tally.gathered > GATHERED:
                    yield from tally.rows(last=False)
        yield from tally.rows(last=True)

    return count


def words_of(texts: list[bytes], langs: pa.Array):
    """Keys of all words by language, the piece each is in, and a function that spells some."""
    data_bytes = b"\n".join([*(t.lower() for t in texts), b""])
    data = np.frombuffer(data_bytes, dtype=np.uint8)
    gap = GAPS[data]
    change = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
    starts, ends = change[::2], change[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    names = langs.dictionary_encode()
    seeds = np.array([zlib.crc32(name.encode()) for name in names.dictionary.to_pylist()], dtype=np.uint64)
    lang = names.indices.to_numpy()[text]
    keys = mixed(rolling(BYTE_VALUES[data], starts, ends) + (seeds[lang] << np.uint64(20)))
    piece = np.cumsum(BREAKS[data], dtype=np.int32)[starts]
    spellings = names.dictionary.to_pylist()

    def spell(rows: np.ndarray) -> tuple[list[str], list[str]]:
        return [spellings[i] for i in lang[rows].tolist()], [data_bytes[a:b].decode() for a, b in zip(starts[rows].tolist(), ends[rows].tolist())]

    return keys, piece, spell


class Tally:
    """Adds up the phrases that a task counts."""

    def __init__(self) -> None:
        self.phrases: list[tuple] = []
        self.words: dict[int, list] = {}
        self.gathered = 0

    def add(self, size: int, since: np.ndarray, prefix: np.ndarray, last: np.ndarray, key: np.ndarray) -> None:
        self.phrases.append((key, np.full(len(key), size, np.int32), since.astype(np.int32), prefix, last, np.ones(len(key), np.int64)))
        self.gathered += len(key)

    def add_words(self, keys: np.ndarray, spell) -> None:
        distinct, first, times = np.unique(keys, return_index=True, return_counts=True)
        new = []
        for i, (key, n) in enumerate(zip(distinct.tolist(), times.tolist())):
            entry = self.words.get(key)
            if entry:
                entry[2] += n
            else:
                new.append(i)
        for i, lang, word in zip(new, *spell(first[new])):
            self.words[int(distinct[i])] = [lang, word, int(times[i])]
        self.gathered += len(new)

    def rows(self, last: bool):
        """What was gathered, added up; phrases that repeat well stay for the next time."""
        if self.phrases:
            key, *columns, n = (np.concatenate(x) for x in zip(*self.phrases))
            distinct, first, place = np.unique(key, return_index=True, return_inverse=True)
            merged = (distinct, *(c[first] for c in columns), np.bincount(place, n, len(distinct)).astype(np.int64))
            self.phrases = [merged]
        self.gathered = sum(len(p[0]) for p in self.phrases) + len(self.words)
        if not last and self.gathered < GATHERED // 2:
            return
        for _, size, since, prefix, end, n in self.phrases:
            for at in range(0, len(n), BATCH):
                part = slice(at, at + BATCH)
                nothing = pa.nulls(len(n[part]), pa.string())
                yield counts(size[part], since[part], prefix[part].view(np.int64), end[part].view(np.int64), nothing, nothing, n[part])
        keys, entries = np.fromiter(self.words, np.uint64, len(self.words)), list(self.words.values())
        for at in range(0, len(keys), BATCH):
            part = keys[at : at + BATCH]
            langs, words, n = zip(*entries[at : at + BATCH])
            zero = np.zeros(len(part), np.int64)
            yield counts(zero.astype(np.int32) + 1, zero.astype(np.int32), zero, part.view(np.int64), pa.array(langs), pa.array(words), np.array(n))
        self.phrases, self.words, self.gathered = [], {}, 0


def counts(*columns) -> pa.RecordBatch:
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in COUNTED.split(", ")])


def spelled(frequent: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, words, a`` of the frequent words and phrases."""
    words = frequent.where("size = 1").select("key", "lang", F.col("word").alias("phrase"), F.col("n").alias("a"))
    ends = words.select(F.col("key").alias("last"), F.col("phrase").alias("end"))
    level, found = words, [words]
    for size in range(2, longest + 1):
        begun = level.select(F.col("key").alias("prefix"), "lang", "phrase")
        level = frequent.where(F.col("size") == size).select("key", "prefix", "last", F.col("n").alias("a")).join(begun, "prefix").join(ends, "last")
        level = materialize(level.select("key", "lang", F.concat_ws(" ", "phrase", "end").alias("phrase"), "a"), "spelled")
        found.append(level)
    return reduce(DataFrame.unionByName, found).select("lang", "phrase", F.split("phrase", " ").alias("words"), "a")


def scored(known: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase at its lowest cut, without phrases that only occur inside a longer one."""
    phrases = known.where("size(words) > 1")
    within = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("part"))
    within = within.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("inside"))
    phrases = phrases.join(within, ["lang", "phrase"], "left").where("inside is null or inside < a")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"), F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    score = F.expr("cast(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))  # a row for each language
    return lowest.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def ranked(phrases: DataFrame, first: int) -> DataFrame:
    """The first rows of each language, picked in parts that are small before they meet."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= first)
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
