"""Token ids against the tokenizers library, exact round trips of files, and packed sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pasarlytics.llm.bpe import Bpe, decode_ids, encode_texts, load_bpe
from pasarlytics.llm.packing import Limits, fill_sequences, pack_documents
from pasarlytics.llm.rollup import commit_batch, count_tokens, read_totals, signed_totals
from pasarlytics.llm.simple8b import pack, read_token_files, unpack, write_token_files

ODD_PARTS = ["a", "Bc", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "İ", "Σ", "'s", "'", "'LL", "'re", "12", "³", "漢", "😀",
             "<|endoftext|>", ".", "!!", "́", "　", "\x00", "<|"]


def odd_texts(n):
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(ODD_PARTS, rng.integers(0, 15))) for _ in range(n)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(tokenizers_dir, file):
    path = os.path.join(tokenizers_dir, file)
    library, texts = Tokenizer.from_file(path), [*odd_texts(4000), "ab" * 400, "the cat's hat " * 3]
    ids, ends = load_bpe(path).encode(texts)
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_words_merge_like_short_ones(tokenizers_dir):
    bpe = Bpe(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    for word in (b"thethethe", b"aaaaaaaaaaaaa", b"in the beginning", b"q"):
        assert bpe.merge_long(word) == bpe.merge_short([word])[0]


def test_decoding_gives_the_text_back(spark, odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    for docs in (odd_docs, no_docs):
        back = decode_ids(encode_texts(docs, path), path)
        assert sorted((r.doc_id, r.text) for r in back.collect()) == sorted((r.doc_id, r.text or "") for r in docs.collect())


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 50000, 2**63])
def test_words_of_ids_round_trip(n, top):
    rng = np.random.default_rng(n)
    values = rng.integers(0, top, n, dtype=np.uint64) >> rng.integers(0, 30, n, dtype=np.uint64)
    assert (unpack(pack(values), n) == values).all()


def test_token_files_keep_order_and_ids(spark, odd_docs, no_docs, tokenizers_dir, tmp_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    write_token_files(odd_docs, path, 2, f"{tmp_dir}/ids")
    rows = sorted(read_token_files(spark, f"{tmp_dir}/ids").collect(), key=lambda r: r.start)
    docs = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()))
    start = 0
    for row, (doc_id, text) in zip(rows, docs, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(no_docs, path, 2, f"{tmp_dir}/none")
    assert read_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_sequences_respect_every_limit():
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 101, 500)
    loss = (tokens * rng.random(500)).astype(int)
    limits = Limits(100, 4, 60)
    fits = loss <= 60
    dealt = fill_sequences(tokens[fits], loss[fits], limits)
    assert sorted(i for s in dealt for i in s) == list(range(fits.sum()))
    for s in dealt:
        assert tokens[fits][s].sum() <= 100 and len(s) <= 4 and loss[fits][s].sum() <= 60
    assert len(dealt) < 1.15 * max(tokens[fits].sum() / 100, loss[fits].sum() / 60, fits.sum() / 4) + 1


def test_packed_pieces_hold_every_id_once(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs.distinct(), path, 1).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    bpe = load_bpe(path)
    for r in odd_docs.distinct().collect():
        held = [i for _, ids in sorted(pieces[r.doc_id]) for i in ids]
        assert held == [*bpe.encode([r.text or ""])[0].tolist(), 1]
    for held in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 2048
        assert ends[-1] == 2048 or ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(no_docs, path, 1).count() == 0


def test_limits_on_loss_and_segments_hold(spark, prose, tokenizers_dir):
    """Made-up instructions with answers: no limit is passed, every id is placed once and nothing needs padding."""
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = [(i, f"{prose(1 + i * 7 % 90, i)}é:", prose(i * 13 % 300, 900 + i)) for i in range(150)] + [(500 + i, "a", "b") for i in range(300)]
    rows += [(900, prose(2000, 7), "short"), (901, "", prose(2000, 8)), (902, "only asked", "")]
    docs = spark.createDataFrame([(i, p + a, len(p) if i % 5 else None) for i, p, a in rows], "doc_id long, text string, asked int")
    bpe, limits, places, held = load_bpe(path), Limits(512, 16, 128), defaultdict(list), defaultdict(list)
    loss = defaultdict(int)
    for r in pack_documents(docs, path, 1, limits, F.col("asked")).collect():
        places[r.doc_id].append((r.start, r.length))
        held[r.sequence_id].append((r.length, r.loss_tokens))
        loss[r.doc_id] += r.loss_tokens
    for i, prompt, answer in rows:
        ids = bpe.encode([prompt + answer])[0].tolist()
        ends = np.cumsum([len(bpe.tokens[t]) for t in ids])
        bare = int((ends <= len(prompt.encode())).sum()) if i % 5 else 0
        assert loss[i] == len(ids) + 1 - bare
        spans = sorted(places[i])
        assert [s for s, _ in spans] == np.cumsum([0, *(n for _, n in spans)])[:-1].tolist() and sum(n for _, n in spans) == len(ids) + 1
    for pieces in held.values():
        total = sum(n for n, _ in pieces)
        assert total <= 512 and total & (total - 1) == 0 and len(pieces) <= 16 and sum(n for _, n in pieces) <= 128


def test_totals_follow_inserts_deletes_and_revisions(spark, odd_docs, tokenizers_dir, tmp_dir):
    counts = count_tokens(odd_docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), "v1").cache()
    table = f"{tmp_dir}/totals"
    sums = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in read_totals(spark, table).collect()}
    assert sums() == {}
    assert commit_batch(signed_totals(inserted=counts), table, "one")
    first = sums()
    assert sum(d for d, _ in first.values()) == odd_docs.count()
    assert not commit_batch(signed_totals(inserted=counts), table, "one")
    assert sums() == first
    old = counts.where("doc_id = 8")
    new = old.withColumn("n_tokens", old["n_tokens"] + 7)
    commit_batch(signed_totals(inserted=new, deleted=old), table, "revised")
    assert sum(t for _, t in sums().values()) == sum(t for _, t in first.values()) + 7
    commit_batch(signed_totals(deleted=counts.where("doc_id != 8").union(new)), table, "gone")
    assert sums() == {}
