"""Counts that describe a text: words, lines, repetition and kinds of characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from adfold.llm.textblocks import TextBlock, blocks, mix, ngrams, owners

WINDOW_WORDS = 5
_U = np.uint64


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_CHARACTERS = ~_table(bytes(range(0x80, 0xC0)))  # bytes that begin a code point
_KINDS = {
    "n_symbols": _table(b"#*$%&|<>"), "n_upper": _table(bytes(range(65, 91))), "n_digits": _table(b"0123456789"),
    "n_marks": _table(b"!?.,:;"),
}


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values that belong to texts: how often each occurs in its text, and whether it is the first there."""
    _, first, inverse, counts = np.unique(mix(values + owner.astype(_U)), return_index=True, return_inverse=True,
                                          return_counts=True)
    is_first = np.zeros(len(values), bool)
    is_first[first] = True
    return counts[inverse], is_first


def _block_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    n, data, bounds = block.n, block.data, block.bounds
    starts, ends, first = block.words()
    owner, words = owners(first), block.hashes(starts, ends)
    out = {"n_words": np.diff(first), "n_chars": block.per_text(_CHARACTERS[data])}
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CHARACTERS[data], out=characters[1:])
    lengths = characters[ends] - characters[starts]
    out["word_chars"] = np.bincount(owner, lengths, n).astype(np.int64)
    out["word_chars_squared"] = np.bincount(owner, lengths.astype(float) ** 2, n)
    out |= {name: block.per_text(table[data]) for name, table in _KINDS.items()}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_starts
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    _, is_first = _repeats(line_owner, block.hashes(line_starts, line_ends))
    out["n_lines"] = np.bincount(line_owner, minlength=n)
    out["n_dup_lines"] = np.bincount(line_owner[~is_first], minlength=n)

    windows, at = ngrams(words, owner, WINDOW_WORDS)
    often = at[_repeats(owner[at], windows)[0] > 1]
    change = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
    np.add.at(change, often, 1)
    np.add.at(change, often + WINDOW_WORDS, -1)
    covered = np.cumsum(change)[:len(words)] > 0
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=n)
    out["n_distinct_words"] = np.bincount(owner[_repeats(owner, words)[1]], minlength=n)
    return out


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """One array for each count, with a value for every text; a null counts as empty.

    n_symbols counts ``#*$%&|<>``; n_dup_lines the lines with a word that equal an
    earlier one; n_repeat_words the words in five-word windows that the text has
    twice or more, the first included.
    """
    parts = [_block_statistics(b) for b in blocks(texts)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (whole + 1))


#: What the columns of ``features`` measure
FEATURES = ("words", "word length", "spread of word lengths", "symbols", "capitals", "digits", "marks", "repeated lines",
            "repeated windows", "repeated words", "lines", "white space")


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics on scales where ordinary texts spread evenly: a row for each text, a column for each of FEATURES."""
    if not s:
        return np.zeros((0, len(FEATURES)))
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["n_chars"], 1)
    mean = s["word_chars"] / words
    return np.column_stack([
        np.log1p(s["n_words"]), mean, np.sqrt(np.maximum(0, s["word_chars_squared"] / words - mean**2)),
        _share(s["n_symbols"], words), _share(s["n_upper"], chars), _share(s["n_digits"], chars),
        _share(s["n_marks"], words), _share(s["n_dup_lines"], s["n_lines"]), _share(s["n_repeat_words"], words),
        _share(words - s["n_distinct_words"], words), _share(s["n_lines"], words), _share(chars - s["word_chars"], chars)])


def to_column(rows: np.ndarray) -> pa.Array:
    """Feature rows as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), pa.float64()))


def from_column(column: pa.Array) -> np.ndarray:
    """Feature rows from an Arrow column of lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
