import hashlib
import random

from salescope.llm.conversation_trie import ending_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, words string"


def expected(conversations):
    """Nodes by listing every beginning of every conversation ((role, text) pairs by conv_id)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for start in members:
        if start:
            children.setdefault(start[:-1], []).append(start)
    below, rows = {}, {}
    for start in sorted(members, key=len, reverse=True):
        own, next_ = members[start], children.get(start, [])
        words = len(start[-1][1].split()) if start else 0
        below[start] = (sum(below[c][0] for c in next_) or 1,
                        sum(below[c][1] for c in next_) + (len(own) - 1) * words)
        parent = min(members[start[:-1]]) if start else None
        rows[min(own), len(start)] = (parent, len(own), len(next_), *below[start])
    return rows


def nodes(trie):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words)
            for r in trie.nodes.collect()}


def test_trie_equals_brute_force(spark):
    # Made-up chat turns.
    rng = random.Random(4)
    conversations = {}
    for conv_id in range(150):
        start = conversations[rng.randrange(conv_id)] if conv_id and rng.random() < 0.8 else []
        conversations[conv_id] = start[:rng.randint(0, 14)] + [
            (rng.choice(("user", "assistant", "")), rng.choice(("", "yes", "no no", "a\tb  c")))
            for _ in range(rng.choice((0, 0, 1, 2, 9)))]
    conversations[500] = conversations[501] = [("user", f"turn {i % 3}") for i in range(2500)]
    conversations[502] = conversations[500][:2100] + [("user", "other end")]
    rows = [(c, i * 3 - 5, r or None, t or None, 1, "extra") for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 1, ""))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert nodes(trie) == expected(conversations)
    ends = {(r.conv_id, r.depth): r.ends_sha256 for r in ending_digests(trie.endings).collect()}
    by_node = {}
    for conv_id, turns in conversations.items():
        by_node.setdefault(tuple(turns), []).append(conv_id)
    assert ends == {(min(c for c, t in conversations.items() if tuple(t[:len(turns)]) == turns), len(turns)):
                    hashlib.sha256(",".join(map(str, sorted(own))).encode()).hexdigest()
                    for turns, own in by_node.items()}


def test_turns_without_a_number_come_first_and_repeated_rows_count(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "b", 0, ""), (1, None, "user", "a", 0, ""), (2, 7, "user", "a", 0, ""),
            (2, 8, "user", "b", 0, ""), (2, 8, "user", "b", 0, "")]
    a, b = ("user", "a"), ("user", "b")
    assert nodes(prefix_trie(spark.createDataFrame(rows, TURNS))) == expected({1: [a, b], 2: [a, b, b]})


def test_no_conversations_or_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert nodes(prefix_trie(none)) == {}
    assert nodes(prefix_trie(none, spark.range(3, 6).withColumnRenamed("id", "conv_id"))) == {
        (3, 0): (None, 3, 0, 1, 0)}


def test_digest_of_many_endings(spark):
    ends = spark.range(20_000).selectExpr("id * 3 as conv_id", "0L as node_conv_id", "2L as depth")
    want = hashlib.sha256(",".join(str(i * 3) for i in range(20_000)).encode()).hexdigest()
    assert [tuple(r) for r in ending_digests(ends).collect()] == [(0, 2, want)]
