"""Byte-level BPE with a transducer of frequent words.

The frequent words of a corpus are encoded once and compiled into a minimal
acyclic automaton: words share beginnings and endings, and the numbers on a word's
arcs add up to its place in a table of ids.  The automaton is one array file, which
Spark copies to every executor and all its Python workers map into memory.  Words
outside it are merged exactly, many at a time.  Which words it holds changes the
speed, never the ids.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from staywise.llm.word_hashes import slices

#: Words in the automaton.
LEXICON_WORDS = 32_768

#: Bytes of text encoded at a time, and documents decoded at a time.  Larger steps take more memory and no less time.
ENCODED_BYTES, DECODED_ROWS = 1 << 19, 200

#: Parts of texts outside the automaton whose ids a Python worker remembers.
REMEMBERED_PARTS = 500_000

#: The pieces that a text falls into before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Before a space after anything but white space a new piece always begins.
NEW_PIECE = r"(?= )(?<=[^\s\x1c-\x1f\x85\p{Z}])"

#: Which bytes are ASCII letters, and which are printable ASCII signs.
LETTERS = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
SIGNS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


class Vocabulary:
    """Ids, merges and special tokens of a byte-level ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str) -> None:
        content = json.loads(tokenizer_json)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        letters = byte_letters()
        back = {letter: byte for byte, letter in enumerate(letters)}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.bytes[i] = bytes(back[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.of_byte = np.array([ids[c] for c in letters], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        codes = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, sorted(self.special, key=len, reverse=True)))})") if self.special else None
        self.pieces = regex.compile(PIECES)
        self.remembered: dict[bytes, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Pieces of a text, special tokens whole."""
        if not self.special or not any(x in text for x in self.special):
            return [text] if text.isascii() and text.removeprefix(" ").isalpha() else self.pieces.findall(text)
        return [p for part in self.cut.split(text) for p in ([part] if part in self.special else self.pieces.findall(part))]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each has.

        In every step each word merges its pair of lowest rank, wherever it occurs.
        """
        symbols = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_owner = [], []
        while len(symbols):
            code = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            rank = np.where((self.codes[at] == code) & (owner[:-1] == owner[1:]), self.order[at], len(self.codes))
            rank = np.append(rank, len(self.codes))
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_ = lowest < len(self.codes)
            done_symbols.append(symbols[~open_])
            done_owner.append(owner[~open_])
            hit = (rank == lowest) & open_
            if (hit[1:] & hit[:-1]).any():  # as in "aaa": from the left, every other pair
                place = np.arange(len(hit))
                since = np.maximum.accumulate(np.where(hit, -1, place))
                hit &= (place - since) % 2 == 1
            symbols = np.where(hit, self.merged[np.minimum(rank, len(self.codes) - 1)], symbols)
            left = open_ & ~np.append(False, hit[:-1])
            symbols, owner = symbols[left], owner[left]
        symbols, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_symbols, done_owner))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


@lru_cache(maxsize=4)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    return Vocabulary(tokenizer_json)


def piece_counts(documents: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``word, n``: how often each piece occurs in all texts, in UTF-8.

    Texts are cut at spaces first, so that each different part is split into pieces once.
    """

    def split(batches):
        known = vocabulary(tokenizer_json)
        for batch in batches:
            counts = Counter()
            for part, n in zip(batch["part"].to_pylist(), batch["count"].to_pylist()):
                for piece in known.split(part):
                    counts[piece] += n
            yield pa.record_batch([pa.array([w.encode() for w in counts], pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    parts = documents.select(F.explode(F.split(text, NEW_PIECE)).alias("part")).groupBy("part").count()
    return parts.mapInArrow(split, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(documents: DataFrame, tokenizer_json: str, text: str = "text") -> list[bytes]:
    """The commonest pieces of all texts."""
    counted = piece_counts(documents, tokenizer_json, text).orderBy(F.desc("n"), "word")
    return [bytes(r["word"]) for r in counted.limit(LEXICON_WORDS).select("word").collect()]


def compile_automaton(words: list[bytes], known: Vocabulary) -> dict[str, np.ndarray]:
    """Minimal acyclic automaton over sorted distinct words.

    ``next`` and ``skip`` have a row for each state and a column for each byte in
    use; ``skip`` counts the words that sort before those behind the arc.  State 0
    is a dead end, ``start`` the first state.
    """
    words = sorted({w for w in words if w and w.decode("utf-8", "replace") not in known.special})
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = [(False, ())]
    path: list[list] = [[False, []]]  # final, arcs of the states along the last word

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in register:
                register[state] = len(states)
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], register[state])

    before = b""
    for word in words:
        shared = len(os.path.commonprefix([before, word]))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, 0))
            path.append([False, []])
        path[-1][0] = True
        before = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    column = np.zeros(256, dtype=np.int32)
    used = sorted({b for w in words for b in w})
    column[used] = np.arange(1, len(used) + 1)
    following, skip = (np.zeros((len(states), len(used) + 1), dtype=np.int32) for _ in range(2))
    behind = np.zeros(len(states), dtype=np.int64)
    for i, (final, arcs) in enumerate(states):  # a state's arcs lead to earlier states
        total = int(final)
        for byte, to in arcs:
            following[i, column[byte]], skip[i, column[byte]] = to, total
            total += int(behind[to])
        behind[i] = total
    ids, sizes = known.merge(words)
    return {
        "next": following, "skip": skip, "final": np.array([f for f, _ in states]), "column": column,
        "ids": ids.astype(np.int32), "offsets": np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
    }


def distribute(automaton: dict[str, np.ndarray], documents: DataFrame) -> str:
    """Send the automaton to all executors as one file; returns its name there.

    Its size is bounded by ``LEXICON_WORDS``.  The first bytes say where each array lies.
    """
    layout, at = {}, 4096
    for name, values in automaton.items():
        layout[name] = [at, values.dtype.str, list(values.shape)]
        at += -(-values.nbytes // 64) * 64
    with tempfile.NamedTemporaryFile(prefix="bpe-automaton-", suffix=".bin", delete=False) as file:
        file.write(json.dumps(layout).encode().ljust(4096))
        for name, values in automaton.items():
            file.seek(layout[name][0])
            file.write(values.tobytes())
        file.truncate(at + 64)
    documents.sparkSession.sparkContext.addFile(file.name)
    return os.path.basename(file.name)


@lru_cache(maxsize=4)
def mapped(name: str) -> dict[str, np.ndarray]:
    path = SparkFiles.get(name)
    with open(path, "rb") as file:
        layout = json.loads(file.read(4096))
    return {k: np.memmap(path, dtype=kind, mode="r", offset=at, shape=tuple(shape)) if 0 not in shape else np.zeros(shape, kind) for k, (at, kind, shape) in layout.items()}


def look_up(words: list[bytes], automaton: dict[str, np.ndarray]) -> np.ndarray:
    """Each word's place in the automaton, or -1; all words take a step at a time."""
    data = automaton["column"][np.frombuffer(b"".join(words), dtype=np.uint8)]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    state = np.full(len(words), len(automaton["final"]) - 1)
    place = np.zeros(len(words), dtype=np.int64)
    active = np.flatnonzero(lengths)
    step = 0
    while len(active):
        byte = data[starts[active] + step]
        place[active] += automaton["skip"][state[active], byte]
        state[active] = automaton["next"][state[active], byte]
        step += 1
        active = active[(lengths[active] > step) & (state[active] > 0)]
    return np.where(automaton["final"][state], place, -1)


def parts_of(texts: pa.StringArray, special: Iterable[str] = ()) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut into parts, and where each text's parts end.

    A new piece begins at every space after a printable ASCII character, and at every
    sign after an ASCII letter, so parts may be split by themselves.  Where ``special``
    tokens occur, texts are cut at spaces only.
    """
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    letters = np.frombuffer(data, dtype=np.uint8)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (letters[1:] == 0x20) & (letters[:-1] > 0x20) & (letters[:-1] < 0x7F)
    if not any(token.encode() in data for token in special):
        cut[1:-1] |= LETTERS[letters[:-1]] & SIGNS[letters[1:]]
    cut[ends] = True
    bounds = np.flatnonzero(cut)
    parts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    return parts, np.searchsorted(bounds, ends)


def encode_texts(texts: pa.StringArray | list[str | None], known: Vocabulary, automaton: dict[str, np.ndarray]) -> pa.ListArray:
    """Ids of each text; null is an empty text.

    Each different part is looked up in the automaton; only the others are split into pieces.
    """
    texts = pa.array(texts, pa.string()).fill_null("")
    if any(" " in token for token in known.special):  # a cut could part such a token
        return encode_parts(texts.to_pylist(), known, automaton)
    parts, ends = parts_of(texts, known.special)
    parts = parts.dictionary_encode()
    words, code = parts.dictionary.cast(pa.binary()).to_pylist(), parts.indices.to_numpy()
    place = look_up(words, automaton)
    found, others = place >= 0, np.flatnonzero(place < 0)
    rest = remembered_parts([words[i] for i in others], known, automaton)
    ids = np.concatenate([automaton["ids"], np.frombuffer(b"".join(rest), dtype=np.int32)])
    starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    starts[found] = automaton["offsets"][place[found]]
    counts[found] = automaton["offsets"][place[found] + 1] - starts[found]
    counts[others] = np.fromiter(map(len, rest), dtype=np.int64, count=len(rest)) // 4
    starts[others] = len(automaton["ids"]) + np.cumsum(counts[others]) - counts[others]
    joined, stops = gathered(ids, starts[code], counts[code])
    return pa.ListArray.from_arrays(pa.array(stops[ends].astype(np.int32)), pa.array(joined))


def gathered(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``ids`` in turn, and where each begins and the last one ends."""
    stops = np.append(0, np.cumsum(counts))
    at = np.repeat(starts - stops[:-1], counts)
    at += np.arange(len(at))
    return ids[at], stops


def remembered_parts(parts: list[bytes], known: Vocabulary, automaton: dict[str, np.ndarray]) -> list[bytes]:
    """Ids of different parts as 32-bit integers; those of earlier calls are remembered within a bound."""
    missing = [p for p in parts if p not in known.remembered]
    if len(known.remembered) + len(missing) > REMEMBERED_PARTS:
        known.remembered, missing = {}, parts
    lists = encode_parts([p.decode() for p in missing], known, automaton)
    data, ends = lists.values.to_numpy().tobytes(), (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
    known.remembered.update(zip(missing, (data[a:b] for a, b in zip(ends, ends[1:]))))
    return [known.remembered[p] for p in parts]


def encode_parts(parts: list[str], known: Vocabulary, automaton: dict[str, np.ndarray]) -> pa.ListArray:
    """Ids of each part, each different piece looked up once."""
    split = [known.split(part) for part in parts]
    flat = list(chain.from_iterable(split))
    number = {piece: i for i, piece in enumerate(dict.fromkeys(flat))}
    pieces, code = list(number), np.fromiter(map(number.__getitem__, flat), dtype=np.int64, count=len(flat))
    words = [p.encode() for p in pieces]
    place = look_up(words, automaton)
    for i, piece in enumerate(pieces if known.special else ()):
        if piece in known.special:
            place[i] = -2
    unseen = np.flatnonzero(place == -1)
    merged, sizes = known.merge([words[i] for i in unseen])
    special = np.flatnonzero(place == -2)
    ids = np.concatenate([automaton["ids"], merged, [known.special[pieces[i]] for i in special]]).astype(np.int32)
    starts, counts = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    found = place >= 0
    starts[found] = automaton["offsets"][place[found]]
    counts[found] = automaton["offsets"][place[found] + 1] - starts[found]
    starts[unseen], counts[unseen] = len(automaton["ids"]) + np.cumsum(sizes) - sizes, sizes
    starts[special] = len(automaton["ids"]) + len(merged) + np.arange(len(special))
    joined, stops = gathered(ids, starts[code], counts[code])
    lines = np.concatenate([[0], np.cumsum([len(line) for line in split])]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(stops[lines].astype(np.int32)), pa.array(joined))


def few_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of ``DECODED_ROWS`` rows, so that few texts are in memory at once."""
    return (batch.slice(start, DECODED_ROWS) for start in range(0, batch.num_rows, DECODED_ROWS))


def decode_texts(lists: pa.ListArray, known: Vocabulary) -> pa.StringArray:
    """The text of each list of ids; null is an empty list."""
    piece = known.bytes.__getitem__
    found = (x.as_py() if x.values is None else x.values.to_numpy().tolist() for x in lists)
    return pa.array([b"".join(map(piece, ids or ())).decode("utf-8", "replace") for ids in found], pa.string())


def encoded(documents: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add the ids of every whole text as ``token_ids``, in place of a column of that name.

    They are those of the ``tokenizers`` library without added special tokens.  A
    null or empty text has none.
    """
    file = distribute(compile_automaton(frequent_words(documents, tokenizer_json, text), vocabulary(tokenizer_json)), documents)
    kept = documents.drop("token_ids")
    names = list(kept.columns)

    def encode(batches):
        known, automaton = vocabulary(tokenizer_json), mapped(file)
        for batch in batches:
            for start, stop in slices(batch, text, ENCODED_BYTES):
                rows = batch.slice(start, stop - start)
                yield pa.record_batch([*(rows[n] for n in names), encode_texts(rows[text], known, automaton)], [*names, "token_ids"])

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def decoded(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add the text that ``token_ids`` stand for as ``decoded_text``; special tokens stay."""
    kept = rows.drop("decoded_text")
    names = list(kept.columns)

    def decode(batches):
        known = vocabulary(tokenizer_json)
        for part in chain.from_iterable(map(few_rows, batches)):
            yield pa.record_batch([*(part[n] for n in names), decode_texts(part["token_ids"], known)], [*names, "decoded_text"])

    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded_text", StringType())]))
