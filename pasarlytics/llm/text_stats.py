"""Counts that describe the shape of a text: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pasarlytics.llm.blocks import (
    NOT_SPACE, Block, byte_table, gram_hashes, mix, span_hashes, text_blocks, within_rows, word_spans,
)

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_distinct_words")

_SYMBOL = ~byte_table(SYMBOLS)
_LETTER = byte_table(bytes(b for b in range(0xC0) if not (b < 0x80 and chr(b).isalpha())))
"""ASCII letters and the first byte of what lies outside ASCII."""
_FIRST_BYTE = byte_table(bytes(range(0x80, 0xC0)))
_NOT_NEWLINE = byte_table(b"\n")


def _per_row(flags: np.ndarray, block: Block) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return sums[block.offsets[1:]] - sums[block.offsets[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that occur more than once, and of those that equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    later[order[1:][same]] = True
    return several, later


def block_counts(block: Block) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text of a block."""
    words = word_spans(block, NOT_SPACE)
    hashes = span_hashes(block.data, words.start, words.end)
    salt = mix(np.arange(1, block.rows + 1, dtype=np.uint64))
    grams, at = gram_hashes(hashes, words.row, WINDOW)
    several, _ = _repeats(grams ^ salt[words.row[at]])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[several], 1)
    np.add.at(cover, at[several] + WINDOW, -1)
    lines = word_spans(block, _NOT_NEWLINE)
    held = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row = lines.row[held]
    _, again = _repeats(span_hashes(block.data, lines.start[held], lines.end[held]) ^ salt[line_row])
    _, known = _repeats(hashes ^ salt[words.row])
    in_words = NOT_SPACE[block.data]
    return {
        "n_words": within_rows(words.row, block.rows)[0],
        "word_chars": _per_row(in_words & _FIRST_BYTE[block.data], block),
        "n_symbols": _per_row(_SYMBOL[block.data], block),
        "n_dup_lines": np.bincount(line_row[again], minlength=block.rows),
        "n_repeat_words": np.bincount(words.row[np.cumsum(cover[:-1]) > 0], minlength=block.rows),
        "n_letters": _per_row(_LETTER[block.data], block),
        "n_distinct_words": np.bincount(words.row[~known], minlength=block.rows),
    }


def text_counts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The `keys` columns of `docs` with the whole text's counts as longs; a null text has none of anything."""
    chosen = docs.select(*keys, docs[text].alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]] + [f"{c} long" for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [block_counts(b) for b in text_blocks(batch.column(len(keys)))]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(keys)], *(pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS)],
                    names=[*keys, *COUNTS])

    return chosen.mapInArrow(count, schema)
