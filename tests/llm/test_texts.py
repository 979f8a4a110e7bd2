"""Duplicates, passages and tokens against plain Python and the tokenizers library."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staywise.llm import byte_bpe, near_duplicates, repeated_passages, token_files
from staywise.llm.queries import tokenizer_file
from tests.llm.conftest import ODD


def sentences(count, words, seed=3):
    draw = random.Random(seed)
    return [" ".join(draw.choice("abcdefghij") + str(draw.randrange(300)) for _ in range(words)) for _ in range(count)]


def linked(rows, size):
    """Smallest reachable id of each row by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    parent = {i: i for i, _ in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(s), top(i)) for (i, _), s in zip(rows, sets)}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(documents, size):
    base, passage = sentences(40, 80), sentences(1, 60, seed=9)[0]
    draw, rows = random.Random(1), [(i, t) for i, t in enumerate(base)]
    for i in range(60):  # near copies of one text, in one long chain of edits
        words = (rows[-1][1] if i else base[0]).split()
        words[draw.randrange(len(words))] = f"new{i}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, passage + " " + t) for i, t in enumerate(sentences(60, 25, seed=4))]
    rows += [(300, "a b c d e f"), (301, "a b c d e"), (302, "x"), (303, "X"), (304, None), (305, ""), (306, "a b c d e g")]
    rows += [(310, "k l m n o p"), (311, "k l m n o p q"), (312, "r s t u v w x y z"), (313, "r s t u v w x y z j")]  # 5 and 6 shingles
    found = near_duplicates.near_duplicates(documents(rows), shingle_words=size)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == linked(rows, size)


def test_near_duplicates_with_unlike_sketches(documents):
    """Nine tenths of the words are shared, but few of those with the smallest hashes."""
    words = [f"w{i}" for i in range(300)]
    words.sort(key=lambda w: near_duplicates.shingle_sets([w.encode()], 1)[0][0])
    rows = [(1, " ".join(words[:28:2] + words[28:])), (2, " ".join(words[1:28:2] + words[28:]))]
    found = near_duplicates.near_duplicates(documents(rows), shingle_words=1)
    assert {r.component_id for r in found.collect()} == {1}


def test_near_duplicates_of_odd_and_no_rows(documents):
    found = near_duplicates.near_duplicates(documents(ODD).withColumnRenamed("n_chars", "sketch")).collect()
    assert len(found) == sum(i is not None for i, _ in ODD)
    assert all(r.kept for r in found)
    assert near_duplicates.near_duplicates(documents(ODD).where("false")).count() == 0


@pytest.mark.parametrize("held_bytes", [repeated_passages.HELD_BYTES, 1])
def test_repeated_passages_match_a_scan(spark, documents, held_bytes):
    texts, shared = sentences(30, 70, seed=7), sentences(3, 40, seed=8)
    rows = [(i * 3, t + " " + shared[i % 3] + " " + t[: 90 + i]) for i, t in enumerate(texts)]
    rows += [(500, rows[4][1]), (501, "go " * 45), (502, " ".join(shared[0].split()[:19])), (503, " ".join(shared[0].split()[:20]))]
    seen, want = set(), {}
    for i, text in rows:
        words = text.split()
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone[at : at + 20] |= window in seen
            seen.add(window)
        want[i] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 3)
    try:
        found = repeated_passages.without_repeats(documents(rows).repartition(2), held_bytes=held_bytes).collect()
    finally:
        spark.conf.set(batch, before)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def test_repeated_passages_keep_odd_rows(documents):
    found = repeated_passages.without_repeats(documents(ODD).withColumnRenamed("source", "text_key")).collect()
    assert len(found) == len(ODD)
    assert {r.n_removed for r in found if r.doc_id != 8} == {0}
    assert repeated_passages.without_repeats(documents(ODD).where("false")).count() == 0


def test_byte_bpe_equals_the_library(documents):
    rows = ODD + [(20, "aaaaaa  aaa\n\n  I'll we've 123abc…  "), (21, " wide\x1cspace\x85 日本語 🙂🙂 é")]
    content = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    for r in byte_bpe.decoded(byte_bpe.encoded(documents(rows), content), content).collect():
        assert r.token_ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == tokenizer.decode(r.token_ids, skip_special_tokens=False)
    assert byte_bpe.encoded(documents(ODD).where("false"), content).count() == 0


def test_byte_bpe_tells_pieces_with_a_null_character_apart():
    """Random texts made up for the test, encoded together."""
    draw = random.Random(4)
    texts = ["A clean text. It ends.", "One .\x00 two", *("".join(draw.choice("ab .\x00\x01é\n1") for _ in range(40)) for _ in range(300))]
    content = tokenizer_file("byte_bpe_50k.json")
    known, tokenizer = byte_bpe.vocabulary(content), Tokenizer.from_str(content)
    ids = byte_bpe.encode_texts(texts, known, byte_bpe.compile_automaton([b"clean", b"."], known)).to_pylist()
    assert ids == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_hold_the_library_ids_in_order(spark, documents, tmp_path):
    rows = [r for r in ODD if r[0] is not None] + [(30, "The END, the end. it's <|ENDOFTEXT|> <|endoftext|> a.b. c.,")]
    content = tokenizer_file("word_bpe_49k.json")
    tokenizer, path = Tokenizer.from_str(content), os.path.join(tmp_path, "ids")
    token_files.write_token_files(documents(rows), path, content, end_id=1)
    start = 0
    for r, (i, text) in zip(token_files.read_token_files(spark, path).orderBy("start").collect(), sorted(rows, key=lambda r: r[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        start += len(ids)
    sums = token_files.with_checksums(token_files.read_token_files(spark, path)).where("doc_id = 2").first()
    assert sums.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_plain_words_skip_normalizing_and_keep_their_ids():
    """Random words made up for the test."""
    draw = random.Random(5)
    letters = [chr(c) for c in range(0x21, 0x250)]
    texts = [" ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 3))) for _ in range(30)) for _ in range(200)]
    content = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = token_files.PieceEncoder(content), Tokenizer.from_str(content)
    plain = [w for text in texts for w in text.split() if token_files.is_plain_word(w)]
    assert plain and [np.frombuffer(x, "<i4").tolist() for x in encoder.encode_words([w.encode() for w in plain])] == [tokenizer.encode(w, add_special_tokens=False).ids for w in plain]
    assert [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_remembered_once_whatever_follows_them():
    """Random texts made up for the test."""
    content = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = token_files.PieceEncoder(content), Tokenizer.from_str(content)
    encoder.encode(["Word word, word. word!", None])
    assert [piece for piece in encoder.known if b"word" in piece] == [b"word"]
    draw = random.Random(5)
    parts = ["a", "B", "é", "e\u0301", "\u0338", "=", ".", "'", "'S", "'ll", "-", "1", "…", "\0", " ", "\n", "\x1c", "\u3000", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(5000)]
    assert [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_decoding_holds_few_texts_at_once(spark):
    parts = list(byte_bpe.few_rows(pa.record_batch([pa.array(range(1001))], ["doc_id"])))
    assert max(p.num_rows for p in parts) <= 200 and sum((p["doc_id"].to_pylist() for p in parts), []) == list(range(1001))
    content = tokenizer_file("byte_bpe_50k.json")
    rows = spark.range(1001, numPartitions=1).selectExpr("id as doc_id", "concat('text ', id) as text")
    assert all(r.text == r.decoded_text for r in byte_bpe.decoded(byte_bpe.encoded(rows, content), content).collect())


def test_byte_bpe_of_parts_equals_that_of_whole_texts(monkeypatch):
    """Random texts made up for the test."""
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PARTS", 50)
    content = tokenizer_file("byte_bpe_50k.json")
    known, tokenizer = byte_bpe.Vocabulary(content), Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    automaton = byte_bpe.compile_automaton([b" the", b"'s", b"."], known)
    draw = random.Random(3)
    for extra in ([], ["<|endoftext|>"]):
        letters = ["a", "b", "é", "1", ".", "'s", "'", " ", " ", " ", "\n", "\x1c", "\x7f", "\x85", "\u3000", "\xa0", "\0", "日", " the", *extra]
        texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(14))) for _ in range(3000)] + [None]
        assert byte_bpe.encode_texts(texts, known, automaton).to_pylist() == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    byte_bpe.encode_texts(["quux, quux. (quux) quux!"], known, automaton)
    assert {p for p in known.remembered if b"quux" in p} == {b"quux", b" quux", b" (quux"}


def test_documents_are_found_by_id_without_a_shuffle_of_texts(spark):
    source = spark.range(-2000, 2000).selectExpr("id as doc_id", "concat('text ', id) as text")
    found = near_duplicates.documents_of(source, source.where("doc_id % 50 = 0").select("doc_id"))
    ids = {r.doc_id for r in found.collect()}
    assert ids >= set(range(-2000, 2000, 50)) and len(ids) < 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(r"hashpartitioning\(doc_id", plan)


def test_the_automaton_holds_the_commonest_pieces_of_all_texts(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    rows = spark.range(40_000, numPartitions=4).selectExpr("cast(id % 20000 + 10000 as string) as text")
    assert set(byte_bpe.frequent_words(rows, content)) == {str(i).encode() for i in range(10_000, 30_000)}


def test_pieces_are_counted_as_texts_are_split(documents):
    """Random texts made up for the test."""
    draw = random.Random(5)
    letters = ["a", "é", "1", ".", "'s", " ", " ", " ", "\n", "\x1c", "\x85", "\u3000", "\0", "<|endoftext|>"]
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(12))) for _ in range(5000)]
    content = tokenizer_file("byte_bpe_50k.json")
    want = Counter(p.encode() for text in texts for p in byte_bpe.vocabulary(content).split(text) if p)
    rows = documents([*enumerate(texts), (-1, None)])
    assert {bytes(r.word): r.n for r in byte_bpe.piece_counts(rows, content).where("word <> X''").collect()} == want
