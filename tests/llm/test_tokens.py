import hashlib
import os
import random
import struct
import time

import tiktoken

from salescope.llm import bpe, token_counts
from salescope.llm.queries import byte_vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference(vocabulary):
    return tiktoken.Encoding("plain", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)})


def test_encoder_equals_the_tokenizer_library_on_random_texts():
    vocabulary = byte_vocabulary()
    rng = random.Random(3)
    letters = ["'", "s", "t", "re", "ve", "ll", "m", "d", "é", "S", " ", "  ", "\n", "\t", "\r", "7",
               "٣", ".", "!?", "漢", "\U0001F600", " ", "\x00", "Ᲊ", "<|endoftext|>"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(20_000)]
    ids, begins = bpe.Encoder(vocabulary).encode(texts)
    expected = reference(vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [
        expected.encode_ordinary(t) for t in texts]


def test_very_long_words():
    vocabulary = byte_vocabulary()
    rng = random.Random(4)
    texts = ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in (499, 500, 3000, 1_000_000)]
    texts += ["a" * 2001, "short words", "é漢" * 700, "=" * 999]
    started = time.monotonic()
    ids, begins = bpe.Encoder(vocabulary).encode(texts)
    assert time.monotonic() - started < 60
    expected = reference(vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [
        expected.encode_ordinary(t) for t in texts]


def test_digests_of_whole_documents_with_odd_rows(spark):
    vocabulary = byte_vocabulary()
    texts = [None, "", " ", "It's here", "x" * 5000, "word " * 300_000, "It's here"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens string")
    expected = reference(vocabulary)
    got = {r.doc_id: r for r in bpe.encoding_digests(docs, vocabulary).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = expected.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encoding_digests(docs.limit(0), vocabulary).count() == 0


def test_token_ends_cut_the_text(spark):
    vocabulary = byte_vocabulary()
    row = bpe.encode_documents(spark.createDataFrame([(1, "naïve café!")], "doc_id long, text string"),
                               vocabulary).first()
    ends = struct.unpack(f"<{row.n_tokens}I", row.token_ends)
    ids = struct.unpack(f"<{row.n_tokens}I", row.token_ids)
    data = "naïve café!".encode()
    assert [data[a:b] for a, b in zip((0, *ends), ends)] == [vocabulary.tokens[i] for i in ids]


def test_limit_curve_against_brute_force(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1023, 1024, 1025, 5000, 5000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)],
                                      "n_tokens long, documents long")
    rows = token_counts.limit_curve(histogram).orderBy("from_limit").collect()
    assert [r.from_limit for r in rows] == sorted(set(lengths))
    for limit in (0, 1, 4, 5, 900, 1024, 4999, 5000, 9999):
        row = next(r for r in rows if r.from_limit <= limit and (r.to_limit is None or limit <= r.to_limit))
        fits = [n for n in lengths if n <= limit]
        assert (row.documents_within, row.tokens_within) == (len(fits), sum(fits))
        assert row.tokens_within + limit * row.documents_longer == sum(min(n, limit) for n in lengths)
        assert abs(row.share_within - len(fits) / len(lengths)) < 1e-12
    assert token_counts.limit_curve(histogram.limit(0)).count() == 0


def test_limits_below_the_shortest_document(spark):
    histogram = spark.createDataFrame([(5, 2), (9, 1)], "n_tokens long, documents long")
    rows = token_counts.limit_curve(histogram).orderBy("from_limit").collect()
    assert [(r.from_limit, r.to_limit, r.documents_within, r.documents_longer, r.tokens_longer) for r in rows] == [
        (0, 4, 0, 3, 19), (5, 8, 2, 1, 9), (9, None, 3, 0, 0)]


def test_length_histogram(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",), ("c d",)], "text string")
    got = token_counts.length_histogram(docs, byte_vocabulary(os.environ["TOKENIZER_DIR"])).collect()
    assert {(r.n_tokens, r.documents) for r in got} == {(0, 2), (2, 2)}
