"""The prefix tree against one built in a dictionary. All conversations are made up."""

import hashlib
import random
import re
from collections import defaultdict

from demandcast.llm import conversation_trie


def plain(chats):
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below[path] = (sum(below[k][0] for k in children[path]) or 1,
                       (len(members[path]) - 1) * words + sum(below[k][1] for k in children[path]))
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below[p], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(chats[c]) == len(p)).encode()).hexdigest()) for p, m in members.items()}


def test_nodes_against_a_dictionary(spark):
    rng = random.Random(4)
    texts = ["yes", "yes and no", "", None, " \n", "a b\tc\x0bd", "no"]
    rows = []
    for c in range(-5, 60):
        length = rng.choice([1, 2, 3, 8, 9, 17, 40])
        chat = [(rng.choice(["user", None]) if rng.random() < 0.1 else "user", texts[0] if rng.random() < 0.7 else rng.choice(texts))
                for _ in range(length)]
        rows += [(c, None if t == 0 else t, role, text) for t, (role, text) in enumerate(chat)]
    rows += rows[:7] + [(None, 1, "user", "nobody's")]
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    silent = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id long")
    chats = {900: (), 901: ()}
    for c, _, role, text in sorted((r for r in rows if r[0] is not None),
                                   key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[c] = (*chats.get(c, ()), (role or "", text or ""))
    got = conversation_trie.build_trie(turns, silent).collect()
    assert {tuple(r) for r in got} == plain(chats) and len(got) == len(plain(chats))
    assert conversation_trie.build_trie(turns.limit(0)).count() == 0
