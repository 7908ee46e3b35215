"""Byte-level BPE encoding and decoding of whole documents.

Text is cut into words the way the vocabulary's split pattern does::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without running a regular expression over the text. Each code point is mapped to a small
class, each class is a transition function of one finite automaton, and functions compose
associatively: blocks of text are composed side by side, the blocks are chained, and every
position's state follows in one lookup. The resulting slices are distinct-counted by Arrow and
each distinct word is merged once per task.

Token ids are kept packed (little-endian unsigned 32-bit), next to the byte position where each
token ends in its document.
"""

from __future__ import annotations

import base64
import bisect
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.workers import ship_by_value

ship_by_value(__name__)

# Characters handled together; longer documents form a chunk of their own.
CHUNK_CHARS = 500_000
# Distinct words remembered per task before the memory is emptied.
CACHE_WORDS = 150_000
# Words of at least this many bytes are merged one at a time.
LONG_WORD = 500

# Character classes. The letters that can end a contraction have classes of their own.
OTHER, APOSTROPHE, SPACE, WHITE, NUMBER, LETTER, ONE, R_OR_V, L, E = range(10)
N_CLASSES = 10
_CONTRACTION_LETTERS = {"s": ONE, "t": ONE, "m": ONE, "d": ONE, "r": R_OR_V, "v": R_OR_V,
                        "l": L, "e": E}

# Automaton states: what the token being read looks like so far.
(IN_WORD, IN_NUMBER, IN_OTHER, ONE_SPACE, SPACES, ONE_WHITE, WHITES, QUOTE, QUOTE_RV, QUOTE_L,
 CONTRACTED) = range(11)
N_STATES = 11
# What reading a character tells about token starts: at this character, at the one before.
HERE, BEFORE = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings by token id (the id is also the merge rank), and the class of every code
    point by the tokenizer library's own Unicode tables."""

    tokens: list[bytes]
    classes: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return Vocabulary(tokens, codepoint_classes())


@cache
def codepoint_classes() -> np.ndarray:
    """Class of each code point, asked once from the library whose results must be matched."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", WHITE)):
        matcher = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes,
                                    special_tokens={})
        found = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")], classes[ord("'")] = SPACE, APOSTROPHE
    for letter, kind in _CONTRACTION_LETTERS.items():
        classes[ord(letter)] = kind
    return classes


# ------------------------------------------------------------------ finding token starts

def _begin(kind: int) -> int:
    """State after a token starts with a character of this class."""
    return {OTHER: IN_OTHER, APOSTROPHE: QUOTE, SPACE: ONE_SPACE, WHITE: ONE_WHITE,
            NUMBER: IN_NUMBER}.get(kind, IN_WORD)


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and token starts found when ``kind`` is read in ``state``."""
    letter, white = kind >= LETTER, kind in (SPACE, WHITE)
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return CONTRACTED, 0
        after, starts = _step(IN_WORD, kind)  # no contraction: the letter began a word
        return after, starts | BEFORE
    if state == QUOTE:
        if kind in (OTHER, APOSTROPHE):
            return IN_OTHER, 0
        follow = {ONE: CONTRACTED, R_OR_V: QUOTE_RV, L: QUOTE_L}.get(kind)
        return (follow, 0) if follow is not None else (_begin(kind), HERE)
    if state in (ONE_SPACE, SPACES, ONE_WHITE, WHITES):
        if white:
            return (SPACES if kind == SPACE else WHITES), 0
        last = BEFORE if state in (SPACES, WHITES) else 0  # the run's last character splits off
        if state in (ONE_SPACE, SPACES):  # and a space joins the word after it
            return (IN_WORD if letter else IN_NUMBER if kind == NUMBER else IN_OTHER), last
        return _begin(kind), last | HERE
    same = (state == IN_WORD and letter or state == IN_NUMBER and kind == NUMBER
            or state == IN_OTHER and kind in (OTHER, APOSTROPHE))
    return (state, 0) if same else (_begin(kind), HERE)


def _first(state: int, kind: int) -> tuple[int, int]:
    """The same for the first character of the next document."""
    return _begin(kind), HERE | (BEFORE if state in (QUOTE_RV, QUOTE_L) else 0)


@cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the automaton over 2 x N_CLASSES inputs (the second half: first character of
    a document): the function of each input, the composition of any two functions, each
    function's value by state, and the token starts by state and input."""
    moves = [[_step(s, k) for s in range(N_STATES)] for k in range(N_CLASSES)]
    moves += [[_first(s, k) for s in range(N_STATES)] for k in range(N_CLASSES)]
    functions = [tuple(range(N_STATES))]  # the identity, then all that compositions can give
    number = {functions[0]: 0}
    inputs = []
    for move in moves:
        f = tuple(after for after, _ in move)
        if f not in number:
            number[f] = len(functions)
            functions.append(f)
        inputs.append(number[f])
    at = 0
    while at < len(functions):
        for i in set(inputs):
            g = tuple(functions[i][s] for s in functions[at])
            if g not in number:
                number[g] = len(functions)
                functions.append(g)
        at += 1
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions],
                       np.uint16)
    starts = np.array([[move[s][1] for move in moves] for s in range(N_STATES)], np.uint8)
    return np.array(inputs, np.uint16), compose, np.array(functions, np.uint8), starts


def token_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a token starts at each character, given input classes with document starts
    marked by ``+ N_CLASSES``."""
    inputs, compose, value, starts = automaton()
    n = len(kinds)
    width = max(1, int(np.sqrt(n / 4)))  # characters per block; blocks advance side by side
    blocks = -(-n // width)
    padded = np.zeros(blocks * width, np.uint8)
    padded[:n] = kinds
    columns = np.ascontiguousarray(padded.reshape(blocks, width).T)
    flat, size = compose.ravel(), compose.shape[1]
    prefix = np.empty((width, blocks), np.uint16)
    running = np.zeros(blocks, np.int64)
    for j in range(width):
        running = flat.take(running * size + inputs.take(columns[j])).astype(np.int64)
        prefix[j] = running
    entry, state = np.empty(blocks, np.uint8), 0
    for b, whole in enumerate(running.tolist()):
        entry[b] = state
        state = value[whole, state]
    after = value.ravel().take(prefix.astype(np.int32) * N_STATES + entry).T.ravel()[:n]
    before = np.empty(n, np.uint8)
    before[0], before[1:] = 0, after[:-1]
    found = starts.ravel().take(before.astype(np.int32) * (2 * N_CLASSES) + kinds)
    out = (found & HERE).astype(bool)
    out[:-1] |= found[1:] >= BEFORE
    return out


# ------------------------------------------------------------------ merging and packing

class PairMerger:
    """Byte-pair merging: the leftmost adjacent pair of lowest rank in a word is joined until no
    pair is a token. Short words are merged side by side, one pair of each per round."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: i for i, token in enumerate(tokens)}
        self.none = len(tokens)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        joins = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.keys = np.array([key for key, _ in joins], np.int64)
        self.ranks = np.array([rank for _, rank in joins], np.int64)
        every = np.arange(1 << 16)
        self.of_bytes = self.rank(self.bytes[every >> 8], self.bytes[every & 255])

    @cached_property
    def joined(self) -> dict[int, int]:
        """Rank by pair, as ``keys`` and ``ranks`` hold them; few tasks need it."""
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``none`` if the pair is no token."""
        wanted = left << 32 | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, self.ranks[at], self.none)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (non-empty) words in order, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ids = self.bytes[data]
        pairs = np.append(self.of_bytes[data[:-1] << 8 | data[1:]], self.none)
        pairs[np.cumsum(sizes) - 1] = self.none  # the last id of a word has no partner
        left = np.arange(len(words))  # words that may still have pairs to join
        count, done = sizes.copy(), []
        while len(left):
            least = np.minimum.reduceat(pairs, np.cumsum(sizes) - sizes)
            live = least < self.none
            if not live.all():
                alive = np.repeat(live, sizes)
                done.append((np.repeat(left[~live], sizes[~live]), ids[~alive]))
                ids, pairs, left, sizes, least = (ids[alive], pairs[alive], left[live],
                                                  sizes[live], least[live])
                if not len(left):
                    break
            word = np.repeat(np.arange(len(left)), sizes)
            hits = np.flatnonzero(pairs == least[word])
            at = hits[np.append(True, np.diff(word[hits]) > 0)]  # the leftmost in each word
            ids[at] = least  # a token's id is its rank
            after = at[word[np.minimum(at + 2, len(ids) - 1)] == word[at]]
            after = after[after + 2 < len(ids)]
            pairs[at] = self.none
            pairs[after] = self.rank(ids[after], ids[after + 2])
            before = at[(at > 0) & (word[at - 1] == word[at])]
            pairs[before - 1] = self.rank(ids[before - 1], ids[before])
            rest = np.ones(len(ids), bool)
            rest[at + 1] = False
            ids, pairs, sizes = ids[rest], pairs[rest], sizes - 1
            count[left] = sizes
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([i for _, i in done])[order].astype(np.uint32), count


    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word. A heap yields the next pair to join, so the time hardly
        grows faster than the word's length."""
        ids = self.bytes[np.frombuffer(word, np.uint8)]
        ranks = np.append(self.rank(ids[:-1], ids[1:]), self.none)
        places = np.flatnonzero(ranks < self.none)
        heap = np.sort(ranks[places] << 32 | places).tolist()  # a sorted list is a heap
        ids, ranks, end = ids.tolist(), ranks.tolist(), len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))

        def pair(left: int, right: int) -> None:
            ranks[left] = rank = self.joined.get(ids[left] << 32 | ids[right], self.none)
            if rank < self.none:
                heapq.heappush(heap, rank << 32 | left)

        while heap:
            rank, at = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[at] != rank:
                continue  # one of the two was joined with another neighbour
            gone, ids[at] = after[at], rank
            ranks[gone] = ranks[at] = self.none
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
                pair(at, after[at])
            if at:
                pair(before[at], at)
        at, out = 0, []
        while at < end:
            out.append(ids[at])
            at = after[at]
        return np.array(out, np.uint32)


class Encoder:
    """Encodes chunks of documents; remembers merged words between them."""

    def __init__(self, vocabulary: Vocabulary):
        self.classes, self.tokens = vocabulary.classes, vocabulary.tokens
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.merger = PairMerger(self.tokens)
        self.forget()

    def forget(self) -> None:
        """Remember only the vocabulary: a word that is a token stays whole."""
        self.known = {token: i for i, token in enumerate(self.tokens)}
        self.ids = np.arange(len(self.tokens), dtype=np.uint32)
        self.counts = np.ones(len(self.tokens), np.int64)

    def merged(self, words: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The ids of every remembered word, and where in that list each of ``words`` is."""
        if len(self.known) > CACHE_WORDS:
            self.forget()
        if new := [w for w in words if w not in self.known]:
            new.sort(key=len)
            long = bisect.bisect_left(new, LONG_WORD, key=len)
            merged = [self.merger.merge_long(w) for w in new[long:]]
            ids, counts = self.merger.merge(new[:long]) if long else (self.ids[:0], self.counts[:0])
            ids, counts = np.concatenate([ids, *merged]), np.append(counts, [len(m) for m in merged]).astype(np.int64)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        offsets = np.append(0, np.cumsum(self.counts))
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(self.ids))
        return lists, np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The slices of all texts in order, and the slice at which each text begins."""
        data = "".join(texts)
        points = np.frombuffer(data.encode("utf-32-le"), np.uint32)
        begins = np.cumsum([0, *map(len, texts)])
        kinds = np.append(self.classes.take(points), np.uint8(0))  # one more "document" at the end
        kinds[np.unique(begins)] += N_CLASSES
        at = np.flatnonzero(token_starts(kinds))
        width = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
        ends = np.append(0, np.cumsum(width, dtype=np.int64))
        slices = pa.Array.from_buffers(
            pa.large_binary(), len(at) - 1,
            [None, pa.py_buffer(ends[at]), pa.py_buffer(data.encode())])
        return slices, np.searchsorted(at, begins)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the id at which each text begins (one more
        entry than texts)."""
        if not any(texts):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        slices, begins = self.words(texts)
        coded = slices.dictionary_encode()
        lists, where = self.merged(coded.dictionary.to_pylist())
        taken = lists.take(pa.array(where[coded.indices.to_numpy()]))
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[begins]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null: empty) of about CHUNK_CHARS bytes, with the first one's row."""
    sizes = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False),
                      dtype=np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_CHARS, "right")))
        yield start, [t or "" for t in texts.slice(start, end - start).to_pylist()]
        start = end


def _packed(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """One binary value per document holding its 32-bit numbers."""
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [
        None, pa.py_buffer((begins * 4).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(values, np.uint32))])


TOKEN_FIELDS = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()),
                T.StructField("token_ends", T.BinaryType())]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Encode every whole text: (key, n_tokens, token_ids, token_ends).

    ``token_ids`` packs the ids and ``token_ends`` the byte position after each token, both as
    little-endian unsigned 32-bit integers. A null or empty text has no tokens. Repeated keys
    give repeated rows; other columns are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # about 2 MB
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    schema = T.StructType([rows.schema[0], *TOKEN_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for start, texts in text_chunks(batch.column(1)):
                ids, begins = encoder.encode(texts)
                counts = np.diff(begins)
                ends = np.append(0, np.cumsum(encoder.lengths.take(ids)))
                in_document = ends[1:] - np.repeat(ends[begins[:-1]], counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()),
                     _packed(ids, begins), _packed(in_document, begins)], schema.names)

    return rows.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary,
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Turn packed ``token_ids`` back into bytes: the kept columns and ``decoded`` (binary).

    Documents are cut out of the joined tokens at their retained ``token_ends``.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    rows = encoded.select(*keep, "token_ids", "token_ends")
    schema = T.StructType([*rows.schema[:len(keep)], T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            packed, ends = batch.column(len(keep)), batch.column(len(keep) + 1)
            for start in range(0, len(packed), 1000):
                part = packed.slice(start, 1000).to_pylist()
                joined = tokens.take(pa.array(np.frombuffer(b"".join(part), np.uint32)))
                last = [int.from_bytes(e[-4:], "little")
                        for e in ends.slice(start, 1000).to_pylist()]
                bounds = np.cumsum([0, *last]).astype(np.int32)
                data = joined.buffers()[2] or pa.py_buffer(b"")
                texts = pa.Array.from_buffers(pa.binary(), len(part),
                                              [None, pa.py_buffer(bounds), data])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(start, 1000) for i in range(len(keep))), texts],
                    schema.names)

    return rows.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: token count and SHA-256 of its packed ids and of the bytes they decode to."""
    encoded = encode_documents(docs, vocabulary).withColumn(
        "ids_sha256", F.sha2("token_ids", 256))
    return (decode_documents(encoded, vocabulary, ("doc_id", "n_tokens", "ids_sha256"))
            .select("doc_id", "n_tokens", "ids_sha256",
                    F.sha2("decoded", 256).alias("decoded_sha256")))
