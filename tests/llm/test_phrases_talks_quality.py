"""Phrase mining and the conversation trie against brute force; quality scores on held-out labels."""

import collections
import hashlib
import random
import re
import zlib

import pytest

from skyfold.llm import conversation_trie, phrases, quality
from skyfold.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string"


def _best_phrases(rows, limit, least, covered=50):
    times, n, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    times[lang][tuple(words[i : i + size])] += 1
    for lang, f in times.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= covered * f[q]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:limit], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("limit", [3, 40, 10_000])
def test_phrases_equal_brute_force(spark, limit, monkeypatch):
    """Small limits take several rounds of growing; small portions cut long texts."""
    monkeypatch.setattr(phrases, "PORTION", 200)
    draw = random.Random(limit)
    words = ["the", "The", "a", "of", "ÿ", "é", "new", "york", "city", "x", "#1", "no-one"]
    text = lambda size: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(size))
    rows = [(k, text(draw.choice([0, 1, 5, 80, 900])), draw.choice(["en", "de", None])) for k in range(60)]
    rows += [(60, None, "en"), (60, "", "en"), (61, "New York City. " * 50, "en"), (61, "New York City. " * 50, "en")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS a", "2 AS score")
    got = [tuple(r) for r in phrases.top_phrases(docs, limit, least=3).collect()]
    assert sorted(got) == sorted(_best_phrases(rows, limit, 3))


def test_phrases_of_nothing(spark):
    assert phrases.top_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.top_phrases(spark.createDataFrame([(1, None, None), (2, "one two", "en")], DOCS)).count() == 0


def _nodes(talks):
    members = collections.defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    out = []
    for node, ids in members.items():
        children = [other for other in below(node) if len(other) == len(node) + 1]
        leaves = [a for a in below(node) if not any(b[: len(a)] == a and b != a for b in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below(node) if other)
        ends = ",".join(map(str, sorted(c for c in ids if talks[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_brute_force(spark, monkeypatch):
    """Made-up chats: shared beginnings, copies, one without turns, role and text that run together."""
    monkeypatch.setattr(conversation_trie, "PART", 3)
    draw = random.Random(1)
    talks = {k: tuple((draw.choice(["user", "bot"]), draw.choice(["hi", "ok", "", "é😀"])) for _ in range(draw.choice([1, 2, 2, 3, 5]))) for k in range(80)}
    talks |= {k: (("user", "same"), ("bot", "copy")) for k in range(100, 120)} | {200: (), 201: (("us", "er"),), 202: (("use", "r"),)}
    rows = [(k, [{"role": r, "text": t} for r, t in turns]) for k, turns in talks.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>").repartition(5)
    got = [tuple(r) for r in conversation_trie.trie_digest(conversation_trie.build_trie(table)).collect()]
    assert sorted(got, key=repr) == sorted(_nodes(talks), key=repr)
    assert conversation_trie.build_trie(table.limit(0)).nodes.count() == 0


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "b", "two"), (1, None, "a", None), (1, 1, None, "one"), (None, 1, "a", "x")]
    got = conversation_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("a", ""), ("", "one"), ("b", "two")])]


def test_quality_of_held_out_documents(spark):
    folder = f"{data_root()}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    odd = spark.createDataFrame([(-1, None), (-1, ""), (-2, "word " * 200_000)], "doc_id long, text string")
    got = quality.score_quality(docs.select("doc_id", "text").unionByName(odd), labels).collect()
    assert len(got) == docs.count() + 3 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    known = {r.doc_id: r.quality for r in labels.collect()}
    good, bad = ([r.predicted for r in got if r.held_out and known.get(r.doc_id) == k] for k in (1, 0))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.15


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, none).collect()] == [0, 0]
    assert quality.score_quality(docs.limit(0), none).count() == 0
