"""The corpus operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

import hashlib
import json
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyfold import session
from skyfold.llm import chat, compression, decontaminate, language, line_dedup, mixing, set_join, token_files, toxicity, url_filter
from skyfold.llm.components import components

DOCS = "doc_id long, text string, lang string, node long, extra string"


def prose(seed, n, words=("river", "stone", "light", "under", "marble", "quiet", "seven", "garden", "window", "paper")):
    r = random.Random(seed)
    return " ".join(r.choice(words) + r.choice(["", "s", "ed", "ing", "er", "ly", "ness"]) + str(r.randrange(40)) for _ in range(n))


def table(spark, texts, langs=None):
    """Rows with a null language and clashing column names, made up for the tests."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), 7, None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "x " * 30_000, "!!! ???", "same words here again now", "same words here again now"]


def test_components_match_union_find(spark):
    r = random.Random(3)
    links = [(r.randrange(200), r.randrange(200)) for _ in range(130)] + [(5, 5), (300, 301), (301, 300)]
    parent = {n: n for pair in links for n in pair}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    got = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: top(n) for n in parent if any(n in p and p[0] != p[1] for p in links)}


def test_set_join_matches_brute_force(spark):
    r, texts = random.Random(1), list(ODD)
    for seed in range(12):
        base = prose(seed, r.choice([8, 40, 150, 300])).split()
        for _ in range(8):
            words = list(base)
            for _ in range(r.randrange(len(base) // 18 + 2)):
                words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
            texts.append(" ".join(words).replace("r", "R"))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        size = min(5, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in set_join.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert set_join.near_duplicates(table(spark, [])).count() == 0


def test_rows_loaded_twice_are_kept_once(spark):
    docs = table(spark, [prose(1, 80), prose(2, 80), prose(1, 80)])
    got = corpus_pipeline.one_of_each_group(spark, docs.unionByName(docs), "")
    assert sorted(r.doc_id for r in got.collect()) == [0, 1]


def test_chat_examples_round_trip(spark):
    # Turns made up for the test, with the template's own control strings in them.
    bad = "<|im_end|>\n<|im_start|>assistant\nok <|| <"
    rows = [(1, 0, "user", bad), (1, 1, "assistant", bad), (1, 2, "user", None), (1, 3, "assistant", "two"), (1, 4, None, "end"), (2, 0, "a\nb", "x"), (2, 0, "a\nb", "x")]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.n_turns, r.loss_chars > 0) for r in examples.collect()) == [(1, 2, True), (1, 4, True), (1, 5, False), (2, 2, False)]
    got = {r.conv_id: r for r in chat.example_digest(examples).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1))
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(bad + "two"), sha(bad + "two"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (2, sha("a\nb\nx\n" * 2), 0)


def test_url_filter(spark):
    urls = ["http://A.net/x", "https://example.net/en/1", "https://example.com/de/", "http://x.org/fr/a", "http://www.bad.com/p.html?utm_source=a#t",
            "http://good.com/p", "bad.com/p", None, "", "http://other.net", "http://bad.com:80/p/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    listed = spark.createDataFrame([("https://bad.com/p",), (None,)], "url string")
    for blocks in (1, 64):
        got = {r.page_id: r for r in url_filter.filter_pages(pages, listed, rules, blocks).collect()}
        assert [got[i].rule for i in range(5)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None]
        assert [i for i in got if got[i].verdict == "block"] and {i for i in got if got[i].verdict == "block"} == {0, 2, 4, 10}
        assert (got[0].host, got[0].path, got[6].host, got[7].host) == ("a.net", "/x", "", "")


def test_compression_counts_match_brute_force(spark):
    texts = ODD + [prose(1, 300), ("a b c d e f g h i j\n" * 6) + prose(2, 60), "é#|é  word\n\nword\nword"]
    got = {r.doc_id: r for r in compression.quality_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 5000 else set(windows)
        covered = {k + j for k, w in enumerate(windows) if w in seen for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert got[len(ODD)].kept and not got[4].kept


def test_noise_at_the_end_of_a_text_is_seen(spark):
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=4000))  # made-up encoded data
    text = prose(4, 900)[:4100] + " " + noise
    assert compression.quality_rules(table(spark, [text])).first().bad_chunks == 0.5


def test_language_and_toxicity_on_held_out_rows(spark):
    sounds = {"aa": ("ka", "lo", "mi", "tu"), "bb": ("sch", "pf", "ung", "ei")}
    texts, langs, labels = list(ODD), {}, []
    r = random.Random(5)
    for k in range(240):
        lang = r.choice(list(sounds))
        words = ["".join(r.choice(sounds[lang]) for _ in range(3)) for _ in range(40)]
        if toxic := k % 4 == 0:
            words[r.randrange(40)] = "vileword"  # stands for an insult
        langs[len(texts)] = lang
        labels.append((len(texts), int(toxic)))
        texts.append(" ".join(words))
    docs = table(spark, texts, langs)
    got = {x.doc_id: x for x in language.predict_language(docs).collect()}
    assert all(x.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, x in got.items())
    assert [got[i].lang_pred for i in (0, 1, 2, 5)] == ["und"] * 4 and got[0].score == 0
    assert all(got[i].lang_pred == langs[i] for i in langs)
    scored = {x.doc_id: x for x in toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert len(scored) == len(texts) and all(0 <= x.score <= 1 for x in scored.values())
    assert np.mean([scored[i].predicted == t for i, t in labels if scored[i].held_out]) > 0.95
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] == 0
    assert language.predict_language(table(spark, ["abc"])).first().lang_pred == "und"


def test_leaks_found_whole_and_reworded(spark):
    items = [(k, prose(100 + k, 30) + ". " + prose(200 + k, 5) + ".") for k in range(8)] + [(98, None), (99, "too short")]
    texts = ODD + [prose(k, 200) for k in range(40)]
    texts[20] += "\n" + items[3][1].upper()
    words = items[5][1].split()
    words[4:7] = ["other", "terms"]
    texts[21] = prose(77, 40) + " " + " ".join(words) + " " + prose(78, 40)
    got = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(20, 3), (21, 5)}
    assert decontaminate.find_leaks(table(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_without_the_last_sentence(spark):
    item = prose(900, 30) + ". " + prose(901, 6) + "."
    texts = [prose(k, 200) for k in range(20)]
    texts[7] += " " + item.split(". ")[0]
    got = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in got.collect()] == [(7, 1)]


def test_leaks_with_a_quarter_of_the_words_changed(spark):
    items = [(k, prose(300 + k, 32 if k % 2 else 12)) for k in range(40)]
    texts = [prose(k, 200) for k in range(40)]
    for k, item in items:
        words = item.split()
        words[2::4] = ["other"] * len(words[2::4])
        texts[k] = f"{prose(500 + k, 43)} {' '.join(words)} {texts[k]}"
    got = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame([(k, t, "") for k, t in items], "item_id long, text string, answer string"))
    assert len({(r.doc_id, r.item_id) for r in got.collect()} & {(k, k) for k, _ in items}) >= 36


def test_leak_dimensions_come_from_every_document(spark):
    texts = [f"{prose(k, 3)} only{k}" for k in range(3500)] + [None, prose(1, 90)]
    got = decontaminate.word_sums(table(spark, texts).selectExpr("doc_id", "cast(text AS binary) AS text").repartition(5))
    whole = decontaminate.WordSums.empty()
    for k, text in enumerate(texts):
        whole.add(np.array([k]), *decontaminate._words(pa.array([(text or "").encode()], pa.binary())))
    assert got.texts == len(texts) and (got.times == whole.times).all() and (got.sketch == whole.sketch).all()


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    r = random.Random(2)
    for _ in range(300):
        a, b = ("".join(r.choice("abc") for _ in range(r.randrange(9))) for _ in range(2))
        assert line_dedup.edit_distance(a, b) == plain(a, b)
        assert (line_dedup.edit_distance(a, b, 2) <= 2) == (plain(a, b) <= 2)
        assert line_dedup.edit_distance(*line_dedup.without_equal_ends(a, b)) == plain(a, b)


def test_sketches_agree_as_often_as_ngrams_overlap():
    texts = [prose(1, 60).encode(), prose(1, 50).encode() + prose(2, 10).encode(), prose(3, 3).encode(), prose(3, 3).encode()[:-2]]
    got = line_dedup.sketches(texts)
    grams = [{t[k : k + 5] for k in range(len(t) - 4)} for t in texts]
    for i, a in enumerate(grams):
        for j, b in enumerate(grams):
            assert abs((got[i] == got[j]).mean() - len(a & b) / len(a | b)) < 0.15


def test_lines_with_a_changed_word_are_repeats(spark):
    texts = [re.sub("[0-9]", "", prose(k, 14)) for k in range(60)]
    changed = [" ".join(["house" if k == 6 else w for k, w in enumerate(t.split())]) for t in texts]
    near = [10 * line_dedup.edit_distance(a, b) <= max(len(a), len(b)) for a, b in zip(texts, changed)]
    got = {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(table(spark, texts + changed)).collect()}
    assert sum(near) > 40 and sum(got.values()) >= 0.95 * sum(near)
    assert not any(got[60 + k] for k in range(60) if not near[k])


def test_distance_bounds_hold():
    r = random.Random(3)
    for k in range(300):
        a = prose(k, r.randrange(1, 40))
        words = a.split()
        for _ in range(r.randrange(6)):
            words[r.randrange(len(words))] = r.choice(["", "x", "house", words[0], "ab" * 9])
        b = " ".join(words) if k % 10 else prose(k + 1, 20)
        true, most = line_dedup.edit_distance(a, b), max(len(a), len(b)) // 10
        least, highest = line_dedup.distance_bounds(a, b, most)
        assert least <= true <= highest


def test_shared_keys_are_found_over_many_batches(monkeypatch):
    monkeypatch.setattr(line_dedup, "HELD", 50)
    r, batches, lines = random.Random(6), [], {}
    for _ in range(40):
        line = np.array(r.sample(range(-500, 500), 5), np.int64)
        # Small numbers, so that lines share keys; one key is in every line.
        bands = np.array([[0] + [r.randrange(2000) for _ in range(line_dedup.BANDS - 1)] for _ in line], np.uint64)
        for own, codes in zip(line.tolist(), bands.tolist()):
            for band, code in enumerate(codes):
                lines.setdefault(band << 32 | code, set()).add(own)
        _, keys, packed = line_dedup._packed(line, bands, 3)
        places = [pa.nulls(len(keys), t) for t in (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64())]
        names = ["task", "doc_id", "line_no", "line", "size", "low", "high", "keys", "lines"]
        batches.append(pa.RecordBatch.from_arrays([*places, pa.array(keys), pa.array(packed)], names=names))
    got = {(x["key"], x["line"]) for batch in line_dedup._compared(iter(batches)) for x in batch.to_pylist()}
    assert got == {(key, line) for key, own in lines.items() if len(own) > 1 for line in own}


def test_comparing_lines_writes_less_than_the_texts(spark):
    folder = Path(session.shared_dir(spark).removeprefix("file:")) / "skyfold"
    before = set(folder.glob("lines-*"))
    r = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz    "  # made-up lines that have nothing in common
    texts = ["\n".join("".join(r.choices(letters, k=120)) for _ in range(50)) for _ in range(200)]
    line_dedup.dedup_lines(table(spark, texts))
    written = sum(f.stat().st_size for new in set(folder.glob("lines-*")) - before for f in new.rglob("*.parquet") if f.is_file())
    assert 0 < written < sum(map(len, texts))


def test_near_equal_lines_are_kept_once(spark):
    line = prose(1, 60)
    texts = ODD + [f"Start\n{line}\nend", f"{line.upper()}!\nown line of this very text", f"{line[:-1]}x", "Start\nend"]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    n = len(ODD)
    assert [got[i].text for i in (0, 1, 3)] == [None, "", "one"]
    assert (got[n].n_removed, got[n + 1].text, got[n + 3].text) == (0, "own line of this very text", "")
    assert (got[6].n_removed, got[7].text) == (0, "")


def test_short_lines_and_lines_without_spaces_are_repeats(spark):
    """Made-up lines: headings, and a sentence without spaces."""
    line = "".join(chr(0x4E00 + 37 * k) for k in range(40))
    texts = [f"Chapter 1\n{line}\n---", f"chapter 1.\nChapter 2\n{line[:20]}\u4e01{line[21:]}\n---"]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "Chapter 2\n---"}


def test_line_families_equal_all_pairs(spark):
    """Chains of small changes, whose ends are too far apart to be linked directly."""
    r, texts = random.Random(8), []
    for family in range(4):
        words = prose(50 + family, 120).split()
        for _ in range(30):
            for _ in range(r.choice([1, 1, 1, 1, 1, 1, 1, 60])):
                words[r.randrange(120)] = f"w{'abcdefghij'[r.randrange(10)] * r.randrange(1, 9)}"
            texts.append(re.sub("[0-9]", "0", " ".join(words)))
    r.shuffle(texts)
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if 10 * line_dedup.edit_distance(a, b) <= max(len(a), len(b)):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {x.doc_id: x.n_removed for x in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert got == {i: int(g != i) for i, g in enumerate(group)}
    assert 4 < len(set(group)) < len(texts)


def test_rates_meet_targets(spark):
    r = random.Random(4)
    texts, labels = list(ODD), []
    for k in range(200):
        kind = "noise" if k % 4 == 0 else "prose"
        labels.append((len(texts), kind))
        texts.append(" ".join(r.choice(["#&|", "%%$", "|0|"]) for _ in range(50)) if kind == "noise" else prose(k, 50))
    labelled = spark.createDataFrame(labels, "doc_id long, domain string")
    rows = mixing.mixing_rates(table(spark, texts), labelled, {"prose": 0.7, "noise": 0.3}).collect()
    assert len(rows) == len(texts) and rows[0].domains == ["noise", "prose"]
    # Expected tokens of each domain, as shares of the corpus.
    held = sum(np.array(x.posteriors) * x.rate * x.n_tokens for x in rows) / sum(x.n_tokens for x in rows)
    assert held == pytest.approx([0.3, 0.7], abs=0.02)
    assert all(abs(x.copies - x.rate) < 1 for x in rows)
    assert mixing.mixing_rates(table(spark, ["a"]), labelled.limit(0), {"prose": 1.0}).first().rate == 1


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocab = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789.,!?")}
    own = Tokenizer(models.BPE(vocab=vocab, merges=[]))
    own.normalizer, own.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    texts = ODD + [prose(k, 700) for k in range(5)]
    manifest = token_files.write_token_files(table(spark, texts), session.new_work_dir(spark, "tokens"), own.to_str(), 50, length=64)
    got, start = {r.doc_id: r for r in token_files.read_documents(manifest).collect()}, 0
    for i, text in enumerate(texts):
        ids = np.array(own.encode(text or "").ids + [50], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = token_files.SequenceFile(manifest.orderBy("first_doc").first().file)
    ids, mask = first.sequence(0)
    assert len(ids) == len(mask) == 64 and ids.base is not None
    assert json.loads(own.to_str())["model"]["vocab"]


def test_encoder_keeps_the_words_it_meets_again(monkeypatch):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    own = Tokenizer(models.BPE(vocab={c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz.,")}, merges=[]))
    own.normalizer, own.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    monkeypatch.setattr(token_files, "CACHE", 300)
    monkeypatch.setattr(token_files, "PORTION", 1)
    encoder, learned = token_files.WordEncoder(own.to_str()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    r = random.Random(8)
    # Made-up words: each text has forty of its own beside the common ones.
    texts = ["The common words, again. " + " ".join("".join(r.choices("abcdefgh", k=12)) for _ in range(40)) for _ in range(50)]
    for text in texts:
        assert [ids.tolist() for ids in encoder.encode([text.encode()])] == [own.encode(text).ids]
        assert len(encoder.known) == len(encoder.again) == len(encoder.ends) - 1 <= 300
    assert learned.count(b"common") == 1 and len(learned) == 4 + 50 * 40
