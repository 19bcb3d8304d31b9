"""The filter audit, the trie of conversation beginnings and whole-document packing, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rostrum.llm import filter_audit, packing, prefix_trie, whole_packing


def _failures(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }
    return {name for name, fails in failed.items() if fails}


def _audited(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    first, parts = {}, defaultdict(list)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang in rows:
        copied = doc_id is not None and first[text or ""] < doc_id
        parts[lang or ""].append((_failures(text or "") | ({"E"} if copied else set()), labels.get(doc_id, (0, 0))))
    out, shapley = [], Counter()
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                gone = [marks for failed, marks in docs if name in failed and not failed & before]
                shapley[part, name] += len(gone)
                kept = sum(not failed & {*before, name} for failed, _ in docs)
                redundant = sum(name in failed and bool(failed & before) for failed, _ in docs)
                unique = sum(failed == {name} for failed, _ in docs)
                lost = [sum(marks[i] == 1 for marks in gone) for i in (0, 1)]
                out.append((part, "".join(order), step, kept, len(gone), redundant, unique, *lost, name))
    return {(*row[:-1], shapley[row[0], row[-1]]) for row in out}


def test_filter_audit_counts_every_order(spark, odd_documents, no_documents):
    more = [(300, "LOUD " * 120, "en"), (301, "a#b", "fr"), (302, "a#b", None), (303, " ".join(f"w{i}" for i in range(150)), "fr")]
    docs = odd_documents.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    marks = {3: (1, 1), 100: (1, 0), 204: (0, 1), 300: (None, 1), 303: (1, None), 999: (1, 1)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filter_orders(filter_audit.failure_cells(docs, labels)).collect()
    expected = _audited([tuple(r) for r in docs.collect()], marks)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert filter_audit.audit_filter_orders(filter_audit.failure_cells(no_documents, labels)).count() == 0


def _trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[n] for n in below)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
        if node:
            children[node[:-1]].append(node)
    return out


@pytest.mark.parametrize("crowded_nodes, queue_messages", [(1, 2), (20, 3), (4096, 200_000)])
def test_trie_of_conversation_beginnings(spark, crowded_nodes, queue_messages):
    # Made-up turns; few different ones, so that beginnings repeat.
    rng = random.Random(4)
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no é", "why?"])) for _ in range(rng.randrange(1, 7))] for i in range(200)}
    talks |= {i: [("user", "hello")] * 3 for i in range(200, 300)} | {300: [("user", "x" * 1000)] * 60, 301: []}
    rows = [(c, turn, role, text or None, 1) for c, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rows = [(c, None if turn == 0 else turn, *rest) for c, turn, *rest in rows] + [(None, 0, "user", "lost", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.conversation_trie(turns, ids, crowded_nodes, queue_messages).collect()
    expected = _trie(talks)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("most", [2, 7, 1000])
def test_queue_gives_items_in_order_while_it_spills(most):
    rng, queue, expected = random.Random(most), prefix_trie.SpillingQueue(most), []
    for number in range(500):
        item = (rng.randrange(100), number)
        queue.push(item)
        expected.append(item)
        assert len(queue.heap) <= most
        if rng.random() < 0.4:
            expected.sort()
            assert queue.first() == expected[0] == queue.pop()
            del expected[0]
    assert [queue.pop() for _ in range(len(expected))] == sorted(expected) and queue.first() is None


def test_whole_documents_are_packed(odd_documents, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = packing.vocabulary()
    rows = whole_packing.pack_whole_documents(odd_documents, ranks, group_pieces=40).collect()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048
    expected = Counter()
    for doc_id, text in odd_documents.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = piece = 0
        while start < len(ids):
            length = len(ids) % 2048 if not piece and len(ids) % 2048 else 2048
            digest = zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
            expected[(doc_id, piece, start, length, digest)] += 1
            start, piece = start + length, piece + 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    assert whole_packing.pack_whole_documents(no_documents, ranks).count() == 0


def test_each_piece_goes_where_the_sum_of_squares_is_smallest():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 21) for _ in range(400)]
    gaps: list[int] = []
    total = lambda: sum(n * n for gap, n in Counter(gaps).items() if gap)
    for length in lengths:
        options = [(gaps.index(g), g) for g in sorted({g for g in gaps if g >= length})] + [(len(gaps), 20)]
        sums = []
        for at, gap in options:
            before = list(gaps)
            gaps[at : at + 1] = [gap - length]
            sums.append(total())
            gaps = before
        at, gap = options[sums.index(min(sums))]
        gaps[at : at + 1] = [gap - length]
    full, left = whole_packing.sum_of_squares(lengths, 20)
    found = Counter(20 - sum(lengths[i] for i in s) for s in [*full, *left])
    assert found == Counter(gaps)


def test_little_space_is_lost():
    rng = random.Random(3)
    lengths = [min(2047, 1 + int(rng.lognormvariate(6, 1))) for _ in range(3000)]
    sequences = whole_packing.packed_group(lengths, 2048)
    assert sorted(i for s in sequences for i in s) == list(range(3000))
    assert len(sequences) <= -(-sum(lengths) // 2048) + 2
