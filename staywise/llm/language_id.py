"""Language identification by prediction by partial matching (PPM).

For each language a byte context tree counts which byte follows the last four, three,
two, one and none.  A byte that a context hasn't seen costs an escape to the next
shorter context, without the bytes that the longer one would have coded.  A text's
language is the one whose frozen counts code it in the fewest bits.

Bytes are taken as they are, and only contexts that occur are stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from staywise.llm.word_hashes import slices, texts_of

#: Documents of each language that the trees are fitted on, about.
SAMPLE_DOCUMENTS = 4000
UNDETERMINED = "und"

#: Bytes in the longest context, and bytes of text coded at a time.
ORDER, PIECE = 4, 1 << 22


def low(count: int) -> int:
    """A mask for the last bytes of a code."""
    return (1 << 8 * count) - 1


def contexts(text: bytes) -> np.ndarray:
    """Codes of every byte with the ones before it; a text begins as after blanks."""
    data = np.frombuffer(b" " * ORDER + text, dtype=np.uint8)
    codes = np.zeros(len(text), dtype=np.int64)
    for i in range(ORDER + 1):
        codes = codes << 8 | data[i : i + len(text)]
    return codes


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted values, and whether they hold what is wanted."""
    if not len(values):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


class Level:
    """Contexts of one length, with the bytes seen after them.

    ``rest`` and ``rest_kinds`` are what the next shorter context has left after the
    bytes that this one codes.
    """

    def __init__(self, order: int, codes: np.ndarray, counts: np.ndarray) -> None:
        self.order = order
        self.grams, place = np.unique(codes & low(order + 1), return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.grams))
        self.contexts, self.starts = np.unique(self.grams >> 8, return_index=True)
        self.kinds = np.diff(np.append(self.starts, len(self.grams)))
        self.total = np.add.reduceat(self.counts, self.starts) if len(self.starts) else self.counts

    def link(self, shorter: Level) -> None:
        parent, _ = find(shorter.contexts, self.contexts & low(shorter.order))
        same, _ = find(shorter.grams, self.grams & low(shorter.order + 1))
        coded = np.add.reduceat(shorter.counts[same], self.starts) if len(self.starts) else self.total
        self.rest, self.rest_kinds = shorter.total[parent] - coded, shorter.kinds[parent] - self.kinds


class Tree:
    """The frozen counts of one language."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.levels = [Level(order, codes, counts) for order in range(ORDER, -1, -1)]
        for longer, shorter in zip(self.levels, self.levels[1:]):
            longer.link(shorter)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Exact code length of the last byte of each code."""
        out, left = np.zeros(len(codes)), np.arange(len(codes))
        escaped, rest, rest_kinds = np.zeros(len(codes), dtype=bool), np.zeros(len(codes)), np.zeros(len(codes))
        for level in self.levels:
            if not len(level.grams):
                continue
            wanted = codes[left]
            at, known = find(level.contexts, wanted >> 8 & low(level.order))
            total = np.where(escaped, rest, np.where(known, level.total[at], 0))
            kinds = np.where(escaped, rest_kinds, np.where(known, level.kinds[at], 0))
            gram, seen = find(level.grams, wanted & low(level.order + 1))
            out[left] += np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.where(seen, level.counts[gram], np.maximum(kinds, 1))), 0)
            left, at, escaped = left[~seen], at[~seen], known[~seen]
            if level.order:
                rest, rest_kinds = level.rest[at], level.rest_kinds[at]
        out[left] += np.log2(max(1, 256 - len(self.levels[-1].grams)))
        return out


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> tuple[list[str], list[Tree]]:
    """Languages and their context trees.

    Uses about ``SAMPLE_DOCUMENTS`` whole documents of each language, chosen by a
    hash of the key.  Rows without text or language are left out.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    languages = sorted(sizes)
    below = F.create_map(*[F.lit(x) for name in languages for x in (name, int(min(1.0, SAMPLE_DOCUMENTS / sizes[name]) * (1 << 30)))])
    place = {name: i for i, name in enumerate(languages)}

    def counts(batches):
        for batch in batches:
            for start, stop in slices(batch, "text"):
                texts, names = texts_of(batch, "text", start, stop), batch["lang"].slice(start, stop - start).to_pylist()
                for name in set(names):
                    codes, n = np.unique(np.concatenate([contexts(t) for t, other in zip(texts, names) if other == name]), return_counts=True)
                    yield pa.record_batch([pa.array(np.full(len(codes), place[name], dtype=np.int32)), pa.array(codes), pa.array(n)], ["language", "code", "n"])

    sampled = labelled.where(F.col("draw") < below[F.col("lang")]).select("text", "lang")
    total = sampled.mapInArrow(counts, "language int, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n")).toArrow()
    language, code, n = (total[c].to_numpy() for c in ("language", "code", "n"))
    return languages, [Tree(code[language == i], n[language == i]) for i in range(len(languages))]


def with_language(documents: DataFrame, languages: list[str], trees: list[Tree], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability by code lengths alone.

    The result is ``und`` with score 0 for a null text, one without a letter, and
    where no language was learned.  Ties go to the first language by name.  Columns of
    the added names are replaced; all others are kept, whatever they are called.
    """
    kept = documents.drop("lang_pred", "score")
    names = list(kept.columns)
    letters = "_".join(["has_letter", *names])  # no column can have this name

    def predict(batches):
        for batch in batches:
            best, score = [], []
            for start, stop in slices(batch, text):
                readable = batch[letters].slice(start, stop - start).to_pylist()
                lengths = code_lengths([t if r else b"" for t, r in zip(texts_of(batch, text, start, stop), readable)], trees)
                for total, known in zip(lengths, readable):
                    if not known or not languages:
                        best.append(UNDETERMINED)
                        score.append(0.0)
                        continue
                    i = int(total.argmin())
                    best.append(languages[i])
                    score.append(float(1 / np.exp2(np.maximum(total[i] - total, -1000)).sum()))
            columns = [batch[n] for n in names]
            yield pa.record_batch([*columns, pa.array(best, pa.string()), pa.array(score, pa.float64())], [*names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.withColumn(letters, has_letter(F.col(text))).mapInArrow(predict, schema)


def code_lengths(texts: list[bytes], trees: list[Tree]) -> np.ndarray:
    """Bits that each language needs for each whole text."""
    out = np.zeros((len(texts), len(trees)))
    codes = np.concatenate([np.zeros(0, dtype=np.int64), *map(contexts, texts)])
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    for start in range(0, len(codes), PIECE):
        distinct, place = np.unique(codes[start : start + PIECE], return_inverse=True)
        for i, tree in enumerate(trees):
            out[:, i] += np.bincount(owners[start : start + PIECE], tree.bits(distinct)[place], len(texts))
    return out


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
