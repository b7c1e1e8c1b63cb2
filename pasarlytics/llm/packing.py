"""Pack examples into training sequences under limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasarlytics.llm.bpe import load_bpe, small_batches


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def fill_sequences(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> list[list[int]]:
    """Deal whole items over sequences; each item must fit an empty one.

    A sequence is filled by the item, among those that still fit, whose demand has the largest dot product
    with the room left. Demand and room are shares of the limits, so a scarce limit weighs little and
    an item that uses what is plentiful comes first. Items of equal size count as one kind.
    """
    size = np.stack([tokens, np.ones_like(tokens), loss], 1)
    kinds, kind_of = np.unique(size, axis=0, return_inverse=True)
    members = np.split(np.argsort(kind_of, kind="stable"), np.cumsum(np.bincount(kind_of))[:-1]) if len(tokens) else []
    left = np.array([len(m) for m in members])
    most = np.array(limits)
    demand = kinds / most
    out: list[list[int]] = []
    total = int(left.sum()) if len(members) else 0
    while total:
        room, chosen = most.copy(), []
        while True:
            fits = np.flatnonzero((left > 0) & (kinds <= room).all(1))
            if not len(fits):
                break
            best = fits[np.argmax(demand[fits] @ (room / most))]
            left[best] -= 1
            chosen.append(int(members[best][left[best]]))
            room -= kinds[best]
        total -= len(chosen)
        out.append(chosen)
    return out


def in_powers(held: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence of (item, start, length) into sequences whose lengths are powers of two, longest first."""
    total, out = sum(p[2] for p in held), []
    rest = held[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out.append([])
        while room:
            item, start, length = rest.pop()
            taken = min(room, length)
            out[-1].append((item, start, taken))
            room -= taken
            if taken < length:
                rest.append((item, start + taken, length - taken))
    return out


def cut_to_fill(tokens: np.ndarray, free: np.ndarray, limits: Limits) -> list[list[tuple[int, int, int]]]:
    """Deal items that may be cut over sequences of (item, start, length); the first `free` ids of an item bear no loss.

    Sequences are filled as in `fill_sequences`; room that stays open takes the front of items from the last
    sequences, as far as all limits allow. What is still not full is cut into powers of two, which are
    stored without padding.
    """
    loss_of = lambda item, start, length: max(0, start + length - max(start, int(free[item])))
    dealt = [[(i, 0, int(tokens[i])) for i in s] for s in fill_sequences(tokens, tokens - free, limits)]
    dealt.sort(key=lambda s: -sum(p[2] for p in s))
    first, last = 0, len(dealt) - 1
    while first < last:
        room = limits.tokens - sum(p[2] for p in dealt[first])
        item, start, length = dealt[last][-1]
        loss_room = limits.loss_tokens - sum(loss_of(*p) for p in dealt[first])
        taken = min(room, length, max(0, int(free[item]) - start) + loss_room)
        if not taken or len(dealt[first]) >= limits.segments:
            first += 1
            continue
        dealt[last].pop()
        dealt[first].append((item, start, taken))
        if taken < length:
            dealt[last].append((item, start + taken, length - taken))
        if not dealt[last]:
            dealt.pop()
            last -= 1
    return [part for s in dealt for part in ([s] if sum(p[2] for p in s) == limits.tokens else in_powers(s))]


def cut_to_fit(total: np.ndarray, free: np.ndarray, limits: Limits) -> np.ndarray:
    """Rows (document, start, length, ids without loss at the front), each of which fits an empty sequence."""
    whole = (total <= limits.tokens) & (total - free <= limits.loss_tokens)
    at = np.flatnonzero(whole)
    rows = []
    for doc in np.flatnonzero(~whole).tolist():
        start, size, bare = 0, int(total[doc]), int(free[doc])
        while start < size:
            end = min(size, start + limits.tokens, max(start, bare) + limits.loss_tokens)
            rows.append((doc, start, end - start, min(max(0, bare - start), end - start)))
            start = end
    return np.concatenate([np.stack([at, np.zeros_like(at), total[at], free[at]], 1), np.array(rows, np.int64).reshape(-1, 4)])


PIECE = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
         "loss_tokens bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   loss_from: Column | None = None) -> DataFrame:
    """Pack the ids of all texts, each followed by `end_id`, into sequences; one row per piece of a document.

    `loss_from` is the number of characters at the start of a text that bear no loss, such as an instruction
    before its answer (null or absent: none; it needs a byte-level tokenizer). An id that reaches beyond them bears
    loss; `loss_tokens` counts those of a piece, which are its last ones. All limits must be at least 1.

    A document beyond a limit is cut where it reaches one. Pieces as long as a sequence stand alone; the others
    share sequences. Each task packs what it reads, so nothing is shuffled and no sequence waits for another
    task. `ids` holds little-endian unsigned 32-bit integers. A null or empty text has `end_id` alone; rows that
    share a doc_id are packed apart; other columns are ignored; an empty table gives no pieces.
    """
    if min(limits) < 1:
        raise ValueError(f"a sequence must hold at least one of everything: {limits}")
    partly = loss_from is not None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, sequence = load_bpe(tokenizer), TaskContext.get().partitionId() << 36
        for batch in small_batches(batches, 1):
            ids, ends = bpe.encode(batch.column(1).fill_null("").to_pylist())
            free = np.zeros(len(ends) - 1, np.int64)
            if partly:
                sizes = np.append(0, np.cumsum([len(bpe.tokens[i]) for i in ids.tolist()], dtype=np.int64))
                bare = sizes[ends[:-1]] + batch.column(2).to_numpy(zero_copy_only=False)
                free = np.clip(np.searchsorted(sizes, bare, "right") - 1 - ends[:-1], 0, np.diff(ends))
            ids = np.insert(ids, ends[1:], end_id)
            first = ends + np.arange(len(ends))
            total = np.diff(first)
            fit = cut_to_fit(total, free, limits)
            full = fit[:, 2] == limits.tokens
            doc, start, length, bare = fit[full].T
            pieces = [np.stack([doc, start, length, np.arange(len(doc)), np.zeros_like(doc)], 1)]
            rest = fit[~full]
            rows = []
            for number, held in enumerate(cut_to_fill(rest[:, 2], rest[:, 3], limits), len(doc)):
                offset = 0
                for item, begin, length in held:
                    rows.append((rest[item, 0], rest[item, 1] + begin, length, number, offset))
                    offset += length
            table = np.concatenate([*pieces, np.array(rows, np.int64).reshape(-1, 5)])
            doc, start, length, number, offset = table.T
            loss = np.maximum(0, start + length - np.maximum(start, free[doc]))
            held = ids.astype("<u4").tobytes()
            begin = 4 * (first[doc] + start)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)),
                 *(pa.array(np.ascontiguousarray(c)) for c in (start, length, total[doc], sequence + number, offset, loss)),
                 pa.array([held[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"])
            sequence += int(number.max()) + 1 if len(number) else 0

    bare = F.coalesce(F.octet_length(F.left(docs["text"], loss_from)), F.lit(0)) if partly else F.lit(0)
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"], bare.alias("bare")).mapInArrow(pack, PIECE)
