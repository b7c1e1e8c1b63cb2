"""Text operators against brute-force versions on small made-up documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from pasarlytics.llm.components import components
from pasarlytics.llm.context_tree import kt_log, score_texts, weigh
from pasarlytics.llm.licenses import NOTICES, find_licenses
from pasarlytics.llm.outliers import judge_texts
from pasarlytics.llm.simhash import near_duplicates

WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def repeat_counts(text):
    words = re.findall(WORD, text)
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered, seen, again = Counter(grams), set(), set(), 0
    for i, g in enumerate(grams):
        covered.update(range(i, i + 8) if times[g] > 1 else ())
    for line in text.split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_text_counts_and_base_rules(odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    judged = judge_texts(odd_docs).collect()
    assert len(judged) == odd_docs.count()
    for r in judged:
        want = repeat_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    assert judge_texts(no_docs).count() == 0


def test_only_odd_texts_are_rejected(spark, prose):
    rows = [(i, prose(60 + i % 40, i), "en", "web" if i % 2 else None) for i in range(400)]
    rows += [(1000 + i, prose(80, i).replace(" ", "### "), "en", "web") for i in range(20)]  # symbols behind each word, made up
    judged = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(judged[i] == (i < 1000) for i in judged)


def test_a_source_with_much_junk_loses_it(spark, prose):
    rows = [(i, prose(60 + i % 40, i), "en", "web") for i in range(300)]
    rows += [(1000 + i, prose(80, i).replace(" ", "### "), "en", "web") for i in range(200)]  # symbols behind each word, made up
    judged = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(judged[i] == (i < 1000) for i in judged)


def test_fingerprints_and_groups(odd_docs, no_docs):
    def bits(text):
        words = re.findall(WORD, lower(text))
        grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {r.doc_id: bits(r.text) for r in odd_docs.collect()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", root[r.doc_id]) for r in found)
    assert near_duplicates(no_docs).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199), (200, 199)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 200: 199}


def test_license_places_and_labels(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(
        [(1, "The MIT License, mit LICENSE; Apache-License"), (2, "Licensed under CC BY-NC 4.0."), (3, "general public  license"),
         (4, None), (5, "mit"), (5, "mit")], "doc_id long, text string")
    found = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (7, 3, 1, 5, "apache,mit")
    assert (found[2].n_base, found[2].base_labels, found[2].labels) == (0, "", "cc-by-nc")
    assert (found[3].n_base, found[3].labels, found[3].score) == (1, "gpl", 1.0)
    assert (found[4].n_words, found[4].first_word, found[4].score) == (0, None, 0.0)
    assert find_licenses(docs).count() == 6
    assert find_licenses(odd_docs).count() == odd_docs.count() and find_licenses(no_docs).count() == 0


def test_license_names_and_verified_notices(spark):
    apache = next(text for label, text in NOTICES if label == "apache")
    words = apache.split()
    texts = ["Under the BSD 3-Clause License.", "GNU GPL v3", "Mozilla Public License 2.0", f"x {apache} y", " ".join(words[:10]),
             " ".join([*words[:9], "really", *words[9:]]), "a copy of the license at " * 9, "public license of mozilla"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.n_base) for r in find_licenses(docs).collect()}
    assert [found[i] for i in range(8)] == [(label, 0) for label in ("bsd", "gpl", "mpl", "apache", "", "apache", "", "")]


def test_word_scores_and_learned_bytes(spark, odd_docs, no_docs, prose):
    held_out = F.col("doc_id") % 3 == 0
    texts = [(r.doc_id, lower(r.text)) for r in odd_docs.collect()]
    known = Counter(w for i, t in texts if i % 3 for w in [*re.findall(WORD, t), None])
    total = sum(known.values())
    scored = score_texts(odd_docs, held_out).collect()
    assert len(scored) == len(texts)
    for r in scored:
        words = [*re.findall(WORD, dict(texts)[r.doc_id]), None]
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(known[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score_texts(no_docs, held_out).count() == 0
    docs = spark.createDataFrame([(i, prose(200, i)) for i in range(60)], "doc_id long, text string")
    new = score_texts(docs, held_out).where("held_out").agg(F.sum("score")).first()[0]
    size = sum(len(prose(200, i)) + 1 for i in range(0, 60, 3))
    assert -new / size * math.log2(10) < 2.5


def test_weights_follow_the_sequential_estimate():
    assert math.isclose(math.exp(kt_log(np.array(2.0), np.array(1.0))), 1 / 2 * 3 / 4 * 1 / 6)
    mixed, _ = weigh(np.array([0x6161616161, 0x6262626162], np.uint64), np.array([50.0, 0.0]), 0)
    assert mixed[0].prod() > 0.7 and mixed[1].prod() < 0.3
