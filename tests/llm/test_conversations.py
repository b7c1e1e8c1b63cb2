"""Conversation operators against brute-force versions. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

from pasarlytics.llm.chat_format import CONTROLS, format_chats, read_chats, to_turns
from pasarlytics.llm.conversation_repair import align, repair_conversations
from pasarlytics.llm.prefix_trie import prefix_trie

ROWS = "conv_id long, turn long, role string, text string, audit string, n_convs long"


def test_records_of_all_layouts_give_their_turns(spark):
    lines = [
        '{"conv_id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": null, "content": null}], "layout": 7}',
        '{"conv_id": 2, "system": "be kind", "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"conv_id": 3, "instruction": "add", "input": "1 2", "output": "3", "turns": "x"}',
        '{"conv_id": 4, "prompt": "p", "response": null}', '{"conv_id": 4, "prompt": "p", "response": null}',
        '{"conv_id": 5, "question": "q", "answer": "a", "prompt": "both"}', '{"conv_id": 6, "messages": []}', '{"conv_id": null}']
    records = spark.read.json(spark.createDataFrame([(x,) for x in lines], "value string").rdd.map(lambda r: r.value))
    got = sorted((r.conv_id or 0, r.layout, r.turns and [tuple(t) for t in r.turns]) for r in to_turns(records).collect())
    assert got == [
        (0, None, None), (1, "messages", [("user", "hi"), ("", "")]),
        (2, "exchange", [("system", "be kind"), ("user", "a"), ("assistant", "b")]),
        (3, "instruction", [("user", "add\n\n1 2"), ("assistant", "3")]),
        (4, "prompt and response", [("user", "p"), ("assistant", "")]), (4, "prompt and response", [("user", "p"), ("assistant", "")]),
        (5, None, None), (6, "messages", [])]
    assert to_turns(records.where("false")).count() == 0
    assert to_turns(records.select("conv_id")).where("turns is null").count() == len(lines)


def test_chats_with_control_strings_are_read_back(spark):
    pick = random.Random(3)
    parts = [*CONTROLS, *[c[:1] + "\\" * n + c[1:] for c in CONTROLS for n in (1, 2)], "<", "[", "\\", "|im_end|>", "$1", "\n", "é"]
    text = lambda: "".join(pick.choices(parts, k=pick.randrange(9)))
    chats = [(i, [(pick.choice(["user", "assistant", text()]), text()) for _ in range(pick.randrange(5))]) for i in range(200)]
    chats.append((200, [("assistant", "long " * 200_000)]))
    df = spark.createDataFrame([*chats, (201, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    formatted = format_chats(df)
    for r in formatted.where("conv_id < 200").collect():
        assert sum(r.formatted.count(c) for c in CONTROLS) == 3 * len(chats[r.conv_id][1])
    back = {r.conv_id: r for r in read_chats(formatted).collect()}
    assert back[201].turns is None
    for i, turns in chats:
        assert [tuple(t) for t in back[i].turns] == turns
        assert back[i].loss_text == "".join(t for role, t in turns if role == "assistant")


def trie(conversations):
    """Every node, its members found by comparing all beginnings."""
    members, children = defaultdict(set), defaultdict(set)
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(key)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
               sum(not children[b] for b in below), sum((len(members[b]) - 1) * words(b) for b in below),
               hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


def test_tree_of_beginnings(spark):
    pick = random.Random(5)
    turns = {i: [("user" if d % 2 else None, pick.choice(["a", "b c", ""])) for d in range(pick.choice([1, 2, 3, 9, 20]))] for i in range(70)}
    turns |= {i: turns[4][:17] for i in range(1000, 1600)}  # many copies, and more turns than a row of ids holds
    rows = [(i, d, role, text or None, "x", 1) for i, ts in turns.items() for d, (role, text) in enumerate(ts)]
    rows.append((None, 0, "user", "lost", "x", 1))
    turns |= {-5: [], 80: []}
    ids = spark.createDataFrame([(-5,), (80,), (3,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, ROWS), ids).collect()]
    want = trie({i: [(role or "", text) for role, text in ts] for i, ts in turns.items()})
    assert sorted(got, key=str) == sorted(want, key=str)
    assert prefix_trie(spark.createDataFrame([], ROWS)).count() == 0


def cheapest(codes):
    """The best of all edits, tried for every length that the result can have."""
    def to(pattern):
        @cache
        def rest(i, j):
            ways = [(0, "")] if i == len(codes) and j == len(pattern) else []
            if i < len(codes):
                ways.append((4 + rest(i + 1, j)[0], "D" + rest(i + 1, j)[1]))
            if j < len(pattern) and pattern[j] != "s":
                ways.append((3 + rest(i, j + 1)[0], "I" + rest(i, j + 1)[1]))
            if i < len(codes) and j < len(pattern) and codes[i] != "x":
                fits = codes[i].lower() == pattern[j]
                if fits or pattern[j] != "s":
                    after = rest(i + 1, j + 1)
                    ways.append((after[0] + 3 * codes[i].isupper() + 3 * (not fits), ("K" if fits else "R") + after[1]))
            return min(ways, default=(10**9, ""))
        return rest(0, 0)
    return min(to("s" * odd + "ua" * n) for n in range(len(codes) // 2 + 3) for odd in (0, 1) if n or not odd)


def test_cheapest_edits():
    pick = random.Random(7)
    for _ in range(3000):
        codes = "".join(pick.choices("uuuaaasoxUAS", k=pick.randrange(9)))
        assert align(codes) == cheapest(codes)
    for _ in range(20):
        codes = "".join(pick.choices("uauauasoxUA", k=50))
        assert align(codes) == cheapest(codes)


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, None, "user", " \t"), (2, 4, "user", "Hello! "), (2, 4, "user", "Hello! "), (2, 7, "user", "and"),
        (3, 0, "assistant", None), (3, 0, None, "What?"), (None, 0, "user", "lost")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(df).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]),
        2: (2, 1, 1, 1, 3, 14, "DKDR", [("user", "Hello! "), ("assistant", "and")]),
        3: (0, 1, 0, 0, 1, 8, "DD", [])}
    assert repair_conversations(df.where("false")).count() == 0
