"""Score texts with an n-gram model by deleted interpolation.

A word's probability mixes its maximum-likelihood estimates after one word of context,
after none, and an even share of all words.  The weights of the mix depend on how often
the context was seen.  They are learned by expectation-maximisation on documents that are
held back: their words are predicted from the counts of all others.

Documents are dealt into sections of bounded size.  A section asks for the count of
each of its distinct words and word pairs once; requests are grouped by ranges of
hashes, so that each range adds up its counts and answers all sections.  No table of
counts is ever held whole, whatever the size of the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.word_hashes import BASE, hashed, mixed, slices, texts_of
from staywise.workspace import materialize

#: Text of a section, longest word sequence counted, and share of the learning documents held back.
SECTION_BYTES, ORDER, HELD_BACK = 4 << 20, 2, 0.1

#: Stand for the beginning and the end of a document.
BEGIN, END = np.uint64(1), np.uint64(2)

#: Steps in which probabilities are told apart when weights are learned, for each factor of two.
STEPS, NO_ESTIMATE = 2, 127

REQUEST = "section long, size int, range int, keys binary, kept binary, held binary"
REPLY = "section long, size int, range int, kept binary, held binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def with_scores(documents: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of every whole text, under the model and under word counts alone.

    The model learns from the rows where ``learned`` is true.  Words are runs without
    ASCII white space, with A-Z in lower case; the end of a text counts as one more
    token, so a null or empty text has one.  ``base_score`` sums
    ``log10((c + 1) / (N + V + 1))``, with a token's count ``c``, all ``N`` learned tokens and
    ``V`` distinct ones.  Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``
    for each row; no other columns are read but those of ``learned``.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sections, extra = (max(1, math.ceil(size * share / SECTION_BYTES)) for share in (1, HELD_BACK))
    role = F.when(~F.coalesce(learned, F.lit(False)), 0).when(F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(1000)) < int(1000 * HELD_BACK), 2).otherwise(1)
    dealt = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), role.alias("role"))
    place = F.xxhash64("doc_id", F.lit("section"))
    dealt = dealt.withColumn("section", F.when(F.col("role") == 2, sections + F.pmod(place, F.lit(extra))).otherwise(F.pmod(place, F.lit(sections))).cast("long"))
    requests = dealt.groupBy("section").applyInArrow(asking(sections + extra), REQUEST)
    replies = materialize(requests.groupBy("size", "range").applyInArrow(answered, REPLY), "gram-counts")
    sums = replies.where("section = -1").select("kept", "held").toArrow()  # a row for each range
    totals = [np.sum([np.frombuffer(x, np.int64) for x in sums[c].to_pylist()], axis=0, initial=0) * np.ones(2, np.int64) for c in ("kept", "held")]
    replies = replies.where("section >= 0")
    held = F.col("section") >= sections
    cells = dealt.where(held).groupBy("section").cogroup(replies.where(held).groupBy("section")).applyInArrow(predicted(totals[0]), "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # as many as the grid of rounded estimates has, whatever the input
    weights = mixture(cells["cell"].to_numpy(), cells["n"].to_numpy(), int(totals[0][1]))
    return dealt.groupBy("section").cogroup(replies.groupBy("section")).applyInArrow(scoring(totals[1], weights), SCORES)


def grams(table: pa.Table):
    """Tokens of all documents in turn, with the document and the place in it of each.

    A document starts with ``ORDER - 1`` marks and ends with one.
    """
    words, sizes = [], []
    for batch in table.to_batches():
        for start, stop in slices(batch, "text"):
            values, ends = hashed([t.lower() for t in texts_of(batch, "text", start, stop)])
            words.append(values)
            sizes.append(np.diff(ends, prepend=0))
    words, sizes = np.concatenate(words), np.concatenate(sizes)
    document = np.repeat(np.arange(len(sizes)), sizes + ORDER)
    within = np.arange(len(document)) - np.repeat(np.cumsum(sizes + ORDER) - sizes - ORDER, sizes + ORDER)
    tokens = np.full(len(document), BEGIN)
    last = within == (sizes + ORDER - 1)[document]
    tokens[last] = END
    tokens[(within >= ORDER - 1) & ~last] = words
    return tokens, document, within


def keys_by_size(tokens: np.ndarray, within: np.ndarray):
    """For each length up to ``ORDER``: where its sequences end, and their keys."""
    keys = mixed(tokens)
    yield 1, np.arange(len(tokens)), keys
    for size in range(2, ORDER + 1):
        keys = np.concatenate([keys[:1], mixed(keys[:-1] * BASE + tokens[1:])])
        ends = np.flatnonzero(within >= size - 1)
        yield size, ends, keys[ends]


def asking(ranges: int):
    """One request for each range of hashes: distinct keys and how often they were learned here."""

    def ask(table: pa.Table) -> pa.Table:
        tokens, document, within = grams(table)
        role, rows = table["role"].to_numpy()[document], []
        section = table["section"][0].as_py()
        for size, ends, keys in keys_by_size(tokens, within):
            distinct, place = np.unique(keys, return_inverse=True)
            kept, held = (np.bincount(place, role[ends] == r, len(distinct)).astype(np.int64) for r in (1, 2))
            of = ((distinct >> np.uint64(40)) * np.uint64(ranges)) >> np.uint64(24)
            cuts = np.flatnonzero(np.diff(of, prepend=-1.0, append=-1.0))
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows.append((section, size, int(of[a]), packed(np.diff(distinct[a:b], prepend=np.uint64(0))), packed(kept[a:b]), packed(held[a:b])))
        return as_table(rows, REQUEST)

    return ask


def answered(requests: pa.Table) -> pa.Table:
    """Counts over all sections for each request, and the sums of tokens and distinct ones."""
    keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in requests["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    kept, held = (np.bincount(place, np.concatenate([unpacked(x) for x in requests[c].to_pylist()]), len(distinct)).astype(np.int64) for c in ("kept", "held"))
    size, of = requests["size"][0].as_py(), requests["range"][0].as_py()
    rows, at = [], 0
    for section, asked in zip(requests["section"].to_pylist(), keys):
        mine = place[at : at + len(asked)]
        rows.append((section, size, of, packed(kept[mine]), packed(held[mine])))
        at += len(asked)
    if size == 1:
        token = distinct != mixed(np.array([BEGIN]))[0]
        rows.append((-1, size, of, *(np.array([n[token].sum(), (n[token] > 0).sum()]).tobytes() for n in (kept, kept + held))))
    return as_table(rows, REPLY)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers by their first bytes, second bytes and so on, so that small ones compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def as_table(rows: list[tuple], columns: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in columns.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def estimates(documents: pa.Table, replies: pa.Table, all_counts: bool, total: int):
    """Per token: its document, count, context bucket, and estimate after each length of context."""
    tokens, document, within = grams(documents)
    size, of = replies["size"].to_numpy(), replies["range"].to_numpy()
    kept, held = replies["kept"].to_pylist(), replies["held"].to_pylist()
    counts, found, bucket = [], [], np.zeros(len(tokens), np.int64)
    for length, ends, keys in keys_by_size(tokens, within):
        rows = np.flatnonzero(size == length)
        rows = rows[np.argsort(of[rows])]
        answer = np.concatenate([unpacked(kept[i]) + unpacked(held[i]) if all_counts else unpacked(kept[i]) for i in rows])
        count = np.zeros(len(tokens))
        count[ends] = answer[np.unique(keys, return_inverse=True)[1]]
        before = np.concatenate([[0.0], counts[-1][:-1]]) if counts else np.full(len(tokens), float(total))
        before[within < length - 1] = 0
        found.append(np.divide(count, before, out=np.zeros(len(tokens)), where=before > 0))
        if length > 1:
            seen = before > 0
            bucket[seen] = (length - 2) * 32 + 1 + np.minimum(30, np.log2(before[seen]).astype(np.int64))
        counts.append(count)
    real = within >= ORDER - 1
    return document[real], counts[0][real], bucket[real], [p[real] for p in found]


def predicted(kept: np.ndarray):
    """Count held-back tokens by context bucket and rounded estimates."""

    def predict(documents: pa.Table, replies: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return pa.table({"cell": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        _, _, cell, found = estimates(documents, replies, False, int(kept[0]))
        for p in found:
            step = np.where(p > 0, np.minimum(NO_ESTIMATE - 1, np.round(-STEPS * np.log2(np.where(p > 0, p, 1.0)))), NO_ESTIMATE)
            cell = cell << 7 | step.astype(np.int64)
        cells, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": cells, "n": n.astype(np.int64)})

    return predict


def mixture(cells: np.ndarray, n: np.ndarray, distinct: int) -> np.ndarray:
    """Weights of an even share and of each estimate, for every context bucket.

    Rare buckets lean on the weights of all tokens together.
    """
    steps = np.stack([cells >> 7 * (ORDER - 1 - i) & NO_ESTIMATE for i in range(ORDER)], axis=1) if len(cells) else np.zeros((0, ORDER), np.int64)
    p = np.where(steps < NO_ESTIMATE, 2.0 ** (-steps / STEPS), 0.0)
    p = np.column_stack([np.full(len(cells), 1 / (distinct + 1)), p])
    bucket, buckets = cells >> 7 * ORDER, 32 * (ORDER - 1) + 1
    shared = np.full(ORDER + 1, 1 / (ORDER + 1))
    weights = np.tile(shared, (buckets, 1))
    usable = np.ones((buckets, ORDER + 1))
    usable[0, 2:] = 0  # no context was seen
    for _ in range(60):
        parts = weights[bucket] * p
        parts *= (n / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        shared = (parts.sum(axis=0) + 1) / (n.sum() + ORDER + 1)
        expected = np.stack([np.bincount(bucket, parts[:, i], buckets) for i in range(ORDER + 1)], axis=1)
        weights = (expected + 10 * shared) * usable
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def scoring(totals: np.ndarray, weights: np.ndarray):
    def score(documents: pa.Table, replies: pa.Table) -> pa.Table:
        rows, (learned, distinct) = documents.num_rows, (int(x) for x in totals)
        document, count, bucket, found = estimates(documents, replies, True, learned)
        mix = weights[bucket, 0] / (distinct + 1) + sum(weights[bucket, i + 1] * p for i, p in enumerate(found))
        base = np.log10((count + 1) / (learned + distinct + 1))
        sums = [np.bincount(document, x, rows) for x in (np.ones(len(document)), count > 0, base, np.log10(mix))]
        return pa.table({
            "doc_id": documents["doc_id"], "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
            "train_tokens": np.full(rows, learned), "base_score": sums[2], "score": sums[3],
        })

    return score
