"""Near-duplicate documents by bottom-k sketches.

A document is the set of its distinct word shingles, hashed by one function.  The
``SKETCH`` smallest hashes, cut to 31 bits, are its sketch.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Inverted lists bring together classes that share three neighbouring values of
   their sorted sketches.  Two sets with a Jaccard similarity of 0.8 share dozens
   of such triples, unrelated sets hardly any, however common their shingles are.
3. Pairs from the lists are kept if the sketch of their union leaves a similarity
   of 0.8 possible, and the full sets then decide.

A short list gives all its pairs.  In a long list every member is compared with the
smallest id, so a group of thousands of copies costs about one comparison each.
Members that are then still in different components meet once more, over their
rarest shingles: two similar sets must share one among these, while documents that
merely have one long passage in common don't.  So no link between components is
lost, and no group is compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.components import components
from staywise.llm.word_hashes import hashed, mixed, rolling, slices, texts_of
from staywise.workspace import materialize

#: Sketch size, members up to which a list gives all pairs, and similarity of a union sketch that rules a pair out.
SKETCH, SHORT_LIST, RULED_OUT = 48, 24, 0.35

#: Counters for the frequency of shingles.
SLOTS = 1 << 18

#: Bits of the filter that finds documents by id.  It is broadcast as one row for 64 bits, a million rows at most.
FILTER_BITS = 1 << 26


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words, or null, has an
    empty set and no links.  Returns a row for each input row with an id:
    ``doc_id, n_shingles, component_id, kept``, where ``component_id`` is the
    smallest id reachable over links.  Rows that share an id and a set count as
    one document each.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id is not null")
    sets = materialize(source.mapInArrow(sketcher(shingle_words), "doc_id long, n_shingles long, set_key long, sketch array<int>"), "sketches")
    classes = materialize(
        sets.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min_by("sketch", "doc_id").alias("sketch"), F.min("doc_id").alias("class_id")), "classes"
    )
    members = classes.select("class_id", F.explode(triples("sketch")).alias("key"))
    links = linked(source, classes, members, shingle_words, percent)
    found = components(links).select(F.col("id").alias("class_id"), "component")
    known = classes.select("set_key", "n_shingles", "class_id").join(found, "class_id", "left")
    known = known.select("set_key", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    out = sets.select("doc_id", "n_shingles", "set_key").join(known, ["set_key", "n_shingles"], "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles."""
    values, ends = hashed([x.lower() for x in texts])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    last = np.arange(len(values))
    whole = rolling(values, last[: max(0, len(values) - words + 1)], last[: max(0, len(values) - words + 1)] + words)
    out = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start >= words:
            out.append(np.unique(whole[start : end - words + 1]))
        else:
            out.append(rolling(values[start:end], np.zeros(min(1, end - start), int), np.full(min(1, end - start), end - start)))
    return out


def sketcher(words: int):
    def sketch(batches):
        for batch in batches:
            for start, stop in slices(batch, "text"):
                sets = shingle_sets(texts_of(batch, "text", start, stop), words)
                keys = [int(mixed(np.bitwise_xor.reduce(mixed(s + np.uint64(1)), keepdims=True))[0].view(np.int64)) if len(s) else 0 for s in sets]
                yield pa.record_batch(
                    [batch["doc_id"].slice(start, stop - start), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array([(s[:SKETCH] >> np.uint64(33)).astype(np.int32) for s in sets], pa.list_(pa.int32()))],
                    ["doc_id", "n_shingles", "set_key", "sketch"],
                )

    return sketch


def triples(sketch: str) -> F.Column:
    """Keys of neighbouring sketch values, so that similar sets share one.

    Sets of four and five values may differ in the value in the middle, which leaves
    no three neighbours alike; these use each choice of all values but one, and all
    of them.  Sets of five have the keys of neighbours as well, to meet those of six.
    """
    neighbours = f"transform(sequence(1, size({sketch}) - 2), i -> xxhash64({sketch}[i - 1], {sketch}[i], {sketch}[i + 1]))"
    choices = f"concat(array(xxhash64({sketch})), transform(sequence(0, size({sketch}) - 1), i -> xxhash64(filter({sketch}, (x, j) -> j <> i))))"
    return F.expr(
        f"""case when size({sketch}) > 5 then {neighbours}
            when size({sketch}) = 5 then concat({choices}, {neighbours})
            when size({sketch}) = 4 then {choices}
            else array() end"""
    )


def linked(source: DataFrame, classes: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join all classes which similar pairs join."""
    listed = Window.partitionBy("key")
    members = members.withColumns({"members": F.count("*").over(listed), "least": F.min("class_id").over(listed)})
    members = materialize(members.where("members > 1"), "shared-lists")
    short = members.where(F.col("members") <= SHORT_LIST).select("key", "class_id")
    pairs = short.alias("x").join(short.alias("y"), "key").where("x.class_id < y.class_id").select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b"))
    stars = members.where((F.col("members") > SHORT_LIST) & (F.col("class_id") > F.col("least"))).select(F.col("least").alias("a"), F.col("class_id").alias("b"))
    links = materialize(confirmed(pairs.unionByName(stars).distinct(), source, classes, words, percent), "confirmed")
    long = members.where(F.col("members") > SHORT_LIST).select("key", "class_id")
    if not long.limit(1).count():
        return links
    groups = components(links).select(F.col("id").alias("class_id"), "component")
    long = materialize(long.join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id")), "long-lists")
    parts = long.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = long.join(parts, "key", "left_semi").select("class_id", "component").distinct()
    unsettled = materialize(unsettled.withColumnRenamed("class_id", "doc_id"), "unsettled")
    texts = materialize(documents_of(source, unsettled).join(unsettled, "doc_id"), "unsettled-texts")
    return links.unionByName(confirmed(rare_pairs(texts, words, percent), texts.select("doc_id", "text"), classes, words, percent))


def rare_pairs(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs from different components that share one of their rarest shingles.

    Sets of sizes m and n that are similar enough share at least
    ``percent / (100 + percent) * (m + n)`` values, so in any common order of values
    the first shared one comes early in both.  The order here is by frequency,
    counted in ``SLOTS`` slots.  Sizes fall into classes, and each set gives its
    early values once for every class of partner that it could match.  Each value
    carries its reach: the size of the largest partner for which it is early enough.
    That keeps a document just below the limit apart from a large group of copies,
    as the values it shares with them are common and come late.
    """

    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for start, stop in slices(batch, "text"):
                for values in shingle_sets(texts_of(batch, "text", start, stop), words):
                    np.add.at(total, (values % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, dtype=np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def early(batches):
        for batch in batches:
            for start, stop in slices(batch, "text"):
                keys, owners, sizes, reaches = [], [], [], []
                for i, values in enumerate(shingle_sets(texts_of(batch, "text", start, stop), words)):
                    values = values[np.lexsort((values, frequency[(values % np.uint64(SLOTS)).astype(np.int64)]))]
                    size, own = len(values), size_class(len(values))
                    for other in range(size_class(-(-size * percent // 100)), size_class(size * 100 // percent) + 1):
                        shared = -(-percent * (size + least_size(other)) // (100 + percent))
                        prefix = values[: max(0, size - shared + 1)]
                        low, high = min(own, other), max(own, other)
                        keys.append(mixed(prefix + np.uint64(low * 4096 + high)))
                        owners.append(np.full(len(prefix), start + i))
                        sizes.append(np.full(len(prefix), size))
                        reaches.append((100 + percent) * (size - np.arange(len(prefix))) // percent - size)
                if keys:
                    rows = pa.array(np.concatenate(owners))
                    yield pa.record_batch(
                        [pa.array(np.concatenate(keys).view(np.int64)), batch["doc_id"].take(rows), batch["component"].take(rows), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(reaches))],
                        ["key", "class_id", "component", "size", "reach"],
                    )

    lists, listed = texts.mapInArrow(early, "key long, class_id long, component long, size long, reach long"), Window.partitionBy("key")
    rest = lists.withColumns({"low": F.min("component").over(listed), "high": F.max("component").over(listed)}).where("low < high")
    rest = materialize(rest.drop("low", "high"), "mixed-lists")
    sizes = rest.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    rest = materialize(rest.join(largest, "key"), "rare-shared")
    strays = rest.where("component <> largest")
    pairs = strays.alias("x").join(rest.alias("y"), "key").where("x.component <> y.component and x.size <= y.reach and y.size <= x.reach")
    return pairs.select(F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b")).distinct()


def size_class(size: int) -> int:
    """Sizes up to 20 alone, then in steps of about 4 %."""
    return size if size <= 20 else 20 + int(np.log(size / 20) / np.log(1.04))


def least_size(group: int) -> int:
    if group <= 20:
        return group
    size = int(20 * 1.04 ** (group - 20)) - 1
    while size_class(size) < group:
        size += 1
    return size


def documents_of(source: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``source`` whose ``doc_id`` is among ``ids``, and few others.

    A join on the ids would shuffle all texts to keep some of them.  This one looks up
    the bit of each hashed id where the text lies; a later join drops what only shares a bit.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("slot")
    marks = ids.select(slot).groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    found = F.expr("slot div 64 = word and getbit(bits, cast(slot % 64 as int)) = 1")
    return source.select("*", slot).join(F.broadcast(marks), found, "left_semi").drop("slot")


def confirmed(pairs: DataFrame, source: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sizes = classes.select("class_id", "n_shingles", "sketch")
    left, right = (sizes.select(F.col("class_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    union = f"slice(array_sort(array_union(sketch_a, sketch_b)), 1, {SKETCH})"
    shared = f"size(array_intersect(array_intersect({union}, sketch_a), sketch_b))"
    likely = materialize(
        pairs.join(left, "a").join(right, "b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .where(f"{shared} >= {RULED_OUT} * size({union})").select("a", "b"),
        "likely-pairs",
    )
    texts = materialize(documents_of(source, likely.select(F.explode(F.array("a", "b")).alias("doc_id"))), "compared-texts")
    both = likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches):
        for batch in batches:
            for start, stop in slices(batch, "text_a"):
                one, other = (shingle_sets(texts_of(batch, c, start, stop), words) for c in ("text_a", "text_b"))
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)])
                total = np.array([len(x) + len(y) for x, y in zip(one, other)]) - shared
                near = pa.array(100 * shared >= percent * total)
                yield pa.record_batch([batch[c].slice(start, stop - start).filter(near) for c in ("a", "b")], ["a", "b"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct()
