"""Toxicity of texts that may hide their words.

Words written with digits and signs for letters, with letters repeated, or with gaps
between letters are read as the output of a noisy channel.  Every character of such
a word opens a few readings; the Viterbi algorithm finds the sequence of letters that
is likeliest under a character model of ordinary words and the channel.  A doubled
letter or a closing sign may be meant as it stands, so such a word is also read with
all its letters.  Words that allow one reading only, and numbers, are left as they
are.  The restored words are then scored by a model of the words that mark toxic
documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staywise.workspace import materialize

#: Labelled documents that marker words are learned from, at most about, and words whose
#: restored form a Python worker remembers.
SAMPLE_DOCUMENTS, REMEMBERED = 20_000, 200_000

#: Letters that digits and signs are written for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}

#: Cost in nats of a lookalike, of a letter written again, and of a sign between letters.
SWAPPED, REPEATED, GAP = 1.0, 0.7, 0.7

OUTER = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$!|+(") + "…“”„‚‘’«»–—¿¡"
SPACED = re.compile(r"(?<!\S)\w(?:[ .\-_*]\w){2,}(?!\S)")
LONG_RUN, DOUBLED = re.compile(r"(.)\1\1+", re.DOTALL), re.compile(r"(.)\1", re.DOTALL)
NUMBER = re.compile(r"[$+(]*\d[\d.,:/%()+!-]*")

#: Signs that stand for letters, and those among them that often just surround a word.
SIGNS, AROUND = re.compile(r"[@$!|+(]"), "!("


class Restorer:
    """Reads words through the channel, with the log-probabilities of letter triples.

    ``triples``: sorted codes and their counts.
    """

    def __init__(self, triples: tuple[np.ndarray, np.ndarray]) -> None:
        self.codes, counts = triples
        self.up_to = np.concatenate([[0], np.cumsum(counts)])
        self.costs: dict[str, float] = {}
        self.known: dict[str, tuple[str, ...]] = {}

    def words(self, text: str | None) -> set[str]:
        """Distinct restored words of a text, in lower case."""
        text = (text or "").lower()
        found = set(text.split())
        found.update(re.sub(r"[ .\-_*]", "", m[0]) for m in SPACED.finditer(text))
        if len(self.known) > REMEMBERED:
            self.known, self.costs = {}, {}
        for word in found.difference(self.known):
            self.known[word] = self.readings(word)
        return set().union(*(self.known[w] for w in found)) - {""}

    def readings(self, word: str) -> tuple[str, ...]:
        """What a word may stand for, mostly one reading."""
        word = word.strip(OUTER)
        if word.isalpha() and not DOUBLED.search(word) or NUMBER.fullmatch(word):
            return (word,)
        word = LONG_RUN.sub(r"\1\1", word)
        found = set()
        for form in {word, word.strip(AROUND)}:
            if form.isalpha():
                found.add(form)
            else:
                found.add(self.decoded(form, repeats=False, gaps=False))
            if DOUBLED.search(form):
                found.add(self.decoded(form, gaps=False))
            if SIGNS.search(form):
                found.add(self.decoded(form))
        return tuple(found)

    def decoded(self, word: str, repeats: bool = True, gaps: bool = True) -> str:
        """Viterbi over states of the last two letters read.

        ``repeats`` lets a letter written again be dropped, ``gaps`` a sign that could
        be a letter.  Other signs are always dropped.
        """
        best: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
        for sign in word:
            letters = [(sign, 0.0)] if sign.isalpha() else [(x, SWAPPED) for x in LOOKALIKES.get(sign, "")]
            gap = not sign.isalnum() and (gaps or not letters)
            if len(best) == 1 and len(letters) < 2 and not (gap and letters):
                (state, (cost, read)), = best.items()
                letter = letters[0][0] if letters else sign
                if gap:
                    continue
                if not (repeats and read and letter == read[1]):  # the only way on, whatever it costs
                    best = {state[1] + letter: (cost, (read, letter))}
                    continue
            reached: dict[str, tuple[float, tuple | None]] = {}

            def offer(state: str, cost: float, read: tuple | None) -> None:
                if state not in reached or cost < reached[state][0]:
                    reached[state] = (cost, read)

            for state, (cost, read) in best.items():
                for letter, extra in letters:
                    offer(state[1] + letter, cost + extra + self._cost(state, letter), (read, letter))
                    if repeats and read and letter == read[1]:
                        offer(state, cost + extra + REPEATED, read)
                if gap:
                    offer(state, cost + GAP, read)
                elif not letters:
                    offer(state[1] + sign, cost + self._cost(state, sign), (read, sign))
            best = reached
        read = min((cost + self._cost(state, "$"), state, read) for state, (cost, read) in best.items())[2]
        letters = []
        while read:
            read, letter = read
            letters.append(letter)
        return "".join(reversed(letters))

    def _cost(self, state: str, letter: str) -> float:
        triple = state + letter
        if triple not in self.costs:
            code = triple_code(triple)
            first = code >> 21 << 21
            start, at, after, end = self.up_to[np.searchsorted(self.codes, np.array([first, code, code + 1, first + (1 << 21)]))].tolist()
            self.costs[triple] = -math.log((after - at + 0.01) / (end - start + 1)) if end > start else 6.0
        return self.costs[triple]


def triple_code(triple: str) -> int:
    return ord(triple[0]) << 42 | ord(triple[1]) << 21 | ord(triple[2])


def triple_counts(words: Counter) -> pa.RecordBatch:
    """How often each letter triple occurs in the ordinary ones of some words."""
    kept = [(w, n) for word, n in words.items() if (w := word.strip(OUTER)).isalpha() and not LONG_RUN.search(w)]
    signs = np.frombuffer("".join(f"^^{w}$" for w, _ in kept).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    within = (signs[:-2] != ord("$")) & (signs[1:-1] != ord("$"))
    codes, place = np.unique((signs[:-2] << 42 | signs[1:-1] << 21 | signs[2:])[within], return_inverse=True)
    times = np.repeat(np.array([n for _, n in kept], dtype=np.int64), np.array([len(w) + 1 for w, _ in kept], dtype=np.int64))
    return pa.record_batch([pa.array(codes), pa.array(np.bincount(place, times, len(codes)).astype(np.int64))], ["triple", "n"])


def fit(documents: DataFrame, labels: DataFrame) -> dict:
    """Letter triples, marker words with their weights, and a logistic curve.

    ``documents``: ``doc_id, text``; ``labels``: ``doc_id, toxic``.  Letter triples are
    counted in all documents.  For the rest, about ``SAMPLE_DOCUMENTS`` of the labelled
    ones are used, chosen by a hash, half of them toxic if there are as many.  Scores still go by
    the share of toxic rows among all labels.  Without both classes every score is that share.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in labels.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
    below = [int(min(1.0, SAMPLE_DOCUMENTS / 2 / max(1, total.get(toxic, 0))) * (1 << 30)) for toxic in (0, 1)]
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.when(F.col("toxic") > 0, below[1]).otherwise(below[0])
    sample = documents.select("doc_id", "text").join(F.broadcast(labels.where(drawn)), "doc_id")  # about SAMPLE_DOCUMENTS ids
    sample = materialize(sample.select("text", "toxic"), "labelled-sample")

    def letters(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(set((text.as_py() or "").lower().split()))
                if len(seen) > REMEMBERED:
                    yield triple_counts(seen)
                    seen = Counter()
        yield triple_counts(seen)

    counted = documents.select("text").mapInArrow(letters, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow().sort_by("triple")
    triples = counted["triple"].to_numpy(), counted["n"].to_numpy()

    def words(batches):
        restorer, seen = Restorer(triples), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen[int(toxic > 0)].update(restorer.words(text.as_py()) | {""})
        for toxic, n in seen.items():
            yield pa.record_batch([pa.array(list(n), pa.string()), pa.array([toxic] * len(n), pa.int32()), pa.array(list(n.values()), pa.int64())], ["word", "toxic", "n"])

    both = sample.mapInArrow(words, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")
    )
    sums = both.where("word = ''").first()
    bad, good = (sums["bad"], sums["good"]) if sums else (0, 0)
    share = (bad + 0.5) / (bad + good + 1)
    if not bad or not good:
        return {"triples": triples, "weights": {}, "curve": [math.log(share / (1 - share)), 0.0, 0.0]}
    odds = F.log(((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1)))
    seen = F.col("bad") + F.col("good")
    surprise = F.col("bad") * F.log(F.col("bad") / (seen * share)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (seen * (1 - share)))).otherwise(0.0)
    marks = both.where("word <> '' and bad >= 5").select("word", odds.alias("odds"), (2 * surprise).alias("sure")).where("sure > 20 and odds > 1")
    weights = {r["word"]: r["odds"] for r in marks.orderBy("word").collect()}

    def features(batches):
        restorer = Restorer(triples)
        for batch in batches:
            rows = np.array([signals(restorer.words(t.as_py()), weights) for t in batch["text"]]).reshape(-1, 2)
            yield pa.record_batch([pa.array(rows[:, 0]), pa.array(rows[:, 1]), batch["toxic"]], ["strongest", "several", "toxic"])

    groups = sample.mapInArrow(features, "strongest double, several double, toxic int").groupBy("strongest", "several").agg(F.count("*").alias("n"), F.sum((F.col("toxic") > 0).cast("int")).alias("bad")).toPandas()
    curve = logistic(groups)
    curve[0] += math.log(total[1] / total[0]) - math.log(bad / good)
    return {"triples": triples, "weights": weights, "curve": curve.tolist()}


def signals(words: set[str], weights: dict[str, float]) -> tuple[float, float]:
    """The weight of the strongest marker word, and how many there are, up to 3.

    Readings that differ in doubled letters only count as one word.
    """
    found = words.intersection(weights)
    return round(max((weights[w] for w in found), default=0.0), 1), float(min(3, len({DOUBLED.sub(r"\1", w) for w in found})))


def logistic(groups) -> np.ndarray:
    """Logistic regression on grouped rows by Newton steps."""
    inputs = np.column_stack([np.ones(len(groups)), groups["strongest"], groups["several"]])
    n, bad, curve = groups["n"].to_numpy(float), groups["bad"].to_numpy(float), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (bad - n * p) - 0.01 * curve
        curve += np.linalg.solve(inputs.T @ (inputs * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(3), slope)
    return curve


def with_toxicity(documents: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a document is toxic, in place of such a column.

    A null or empty text has no marker words and gets the score of such documents.
    """
    kept = documents.drop("score")
    names = list(kept.columns)

    def score(batches):
        restorer, curve = Restorer(model["triples"]), np.array(model["curve"])
        for batch in batches:
            rows = np.array([signals(restorer.words(t.as_py()), model["weights"]) for t in batch[text]]).reshape(-1, 2)
            odds = curve[0] + rows @ curve[1:]
            yield pa.record_batch([*(batch[n] for n in names), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], [*names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
