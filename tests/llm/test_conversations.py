"""The prefix trie of conversations against a brute-force version, on made-up turns."""

import hashlib
import random
from collections import defaultdict

from ledgerline.llm.conversations import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, without_turns=()):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in own.items()} | dict.fromkeys(without_turns, ())
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        children[node[:-1]] += bool(node)
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node in members:
        if not children[node]:
            for d in range(len(node) + 1):
                leaves[node[:d]] += 1
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(frame):
    return sorted((tuple(r) for r in frame.select(*COLUMNS).collect()), key=str)


def test_nodes_of_made_up_conversations(spark):
    draw = random.Random(4)
    rows = []
    for c in range(150):
        for turn in range(draw.randint(1, 7)):
            rows.append((c, turn, draw.choice(("user", None)), draw.choice(("hi", "hé", "", None))))
    rows += [(3, None, "user", "before all"), (None, 1, "user", "nobody's"), (7, 90, "u", "x" * 100_000), (12, 95, "u", "again"), (12, 95, "u", "again")]
    rows += [(c, turn, "user", "asked by many") for c in range(5000, 14000) for turn in (1, 2)]  # their ids fill several blocks
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    clashing = frame.selectExpr("*", "1 as depth", "2 as a", "3 as n_convs").repartition(5)
    ids = spark.createDataFrame([(2,), (200,), (201,)], "conv_id long")
    assert found(prefix_trie(clashing, ids)) == brute_force(rows, without_turns=(200, 201))
    assert found(prefix_trie(clashing)) == brute_force(rows)
    assert prefix_trie(frame.limit(0)).count() == 0
