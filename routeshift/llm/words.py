"""Convert batches of texts to NumPy arrays of code points and word tokens."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeshift.llm.ragged import Ragged

# Thai and Lao, Myanmar, Khmer, Hiragana and Katakana, and the CJK ideograph blocks.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


@cache
def categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    names = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(names.encode(), "S2")


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose category starts with any of the prefixes, such as ``L`` or ``Lu``."""
    return np.any(
        [np.strings.startswith(categories(), prefix.encode()) for prefix in prefixes],
        axis=0,
    )


@cache
def _alphanumeric_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping letters, marks and digits to lowercase, and all other code points to zero."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32) * in_categories(
        "L", "M", "N"
    )
    uppercase = np.flatnonzero(in_categories("Lu", "Lt"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


@cache
def _unspaced_script_mask() -> np.ndarray:
    """Return a mask of the code points that belong to scripts written without spaces."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for first, last in _UNSPACED_BLOCKS:
        mask[first : last + 1] = True
    return mask


def to_code_points(texts: pa.Array) -> Ragged:
    joined = Ragged.of_bytes(texts).values.tobytes().decode()
    return Ragged.of_lengths(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def _encode_utf8(characters: Ragged) -> pa.Array:
    widths = sum(
        (characters.values >= threshold).view(np.uint8)
        for threshold in (0, 0x80, 0x800, 0x10000)
    )
    data = np.frombuffer(
        characters.values.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return Ragged.of_lengths(data, Ragged(widths, characters.bounds).sums()).to_binary()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so that per-word computations run once per distinct word.

    Attributes:
        vocabulary: The distinct words as strings.
        ids: The words of each text as indices into ``vocabulary``.
        starts: Start offset of each word in the source batch, in bytes or code points.
        ends: Exclusive end offset of each word.
    """

    vocabulary: pa.Array
    ids: Ragged
    starts: np.ndarray
    ends: np.ndarray


def dictionary_encode_runs(
    units: Ragged, mask: np.ndarray, split_offsets: np.ndarray | None = None
) -> tuple[pa.Array, Ragged, np.ndarray, np.ndarray]:
    """Dictionary-encode the maximal runs of code units selected by ``mask``.

    Runs are also split before each of ``split_offsets``. Returns the fields of :class:`Words`, with the runs as bytes.
    """
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[
        (
            units.bounds
            if split_offsets is None
            else np.append(units.bounds, split_offsets)
        )
    ] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    encoded = (
        Ragged.of_lengths(units.values[mask], ends - starts)
        .to_binary()
        .dictionary_encode()
    )
    return (
        encoded.dictionary,
        Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, units.bounds)),
        starts,
        ends,
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalizing the words."""
    data = Ragged.of_bytes(texts)
    is_whitespace = (data.values == 0x20) | (
        (data.values >= 0x09) & (data.values <= 0x0D)
    )
    vocabulary, *fields = dictionary_encode_runs(data, ~is_whitespace)
    return Words(vocabulary.view(pa.string()), *fields)


def _find_unspaced_boundaries(characters: np.ndarray) -> np.ndarray:
    """Return the offsets before and after each character of an unspaced script, keeping combining marks attached."""
    candidates = np.flatnonzero(characters >= _UNSPACED_BLOCKS[0][0])
    offsets = candidates[_unspaced_script_mask()[characters[candidates]]]
    boundaries = np.append(offsets, offsets + 1)
    return boundaries[~in_categories("M")[characters.take(boundaries, mode="clip")]]


def tokenize_alphanumeric(characters: Ragged, *, cut_unspaced: bool = False) -> Words:
    """Tokenize into lowercase runs of letters, marks and digits, so that case and punctuation are ignored.

    With ``cut_unspaced``, each character of a script written without spaces becomes a separate word.
    """
    lowercased = characters.translate(_alphanumeric_lowercase_table())
    split_offsets = (
        _find_unspaced_boundaries(characters.values) if cut_unspaced else None
    )
    vocabulary, *fields = dictionary_encode_runs(
        lowercased, lowercased.values != 0, split_offsets
    )
    return Words(
        _encode_utf8(Ragged.of_bytes(vocabulary, "<u4")).view(pa.string()), *fields
    )


@dataclass(frozen=True)
class Compounds:
    """Spans of words separated only by symbols, such as ``id!ot`` or ``he'll``. Spans may overlap.

    Attributes:
        vocabulary: The distinct spans in lowercase, including their symbols.
        ids: Index of each span in ``vocabulary``.
        first: Index of each span's first word among all words in the batch.
        last: Index of each span's last word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_compounds(characters: Ragged, words: Words, max_symbols: int) -> Compounds:
    """Find spans of multiple :func:`tokenize_alphanumeric` words with no whitespace and up to ``max_symbols`` symbols."""
    is_space = in_categories("Z", "Cc")
    candidates = np.flatnonzero(~is_space[characters.values[words.ends[:-1]]])
    first = np.repeat(candidates, max_symbols)
    last = (candidates[:, None] + np.arange(1, max_symbols + 1)).ravel()
    in_same_text = last < words.ids.bounds[words.ids.owners_of(first) + 1]
    eligible = (
        in_same_text
        & ~is_space[characters.values[words.starts.take(last, mode="clip") - 1]]
    )
    first, last = first[eligible], last[eligible]
    spans = Ragged.of_ranges(
        words.starts[first], words.ends[last] - words.starts[first]
    ).translate(characters.values)
    lowercased = _alphanumeric_lowercase_table()[spans.values]
    valid = (spans.translate(is_space).sums() == 0) & (
        Ragged(lowercased == 0, spans.bounds).sums() <= max_symbols
    )
    span_texts = _encode_utf8(
        Ragged(np.where(lowercased, lowercased, spans.values), spans.bounds)
    ).view(pa.string())
    encoded = span_texts.filter(valid).dictionary_encode()
    return Compounds(
        encoded.dictionary, encoded.indices.to_numpy(), first[valid], last[valid]
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finalizer. It is bijective, so distinct keys never collide."""
    mixed = keys.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, eight bytes at a time. Hashes are stable across processes."""
    data = Ragged.of_bytes(strings)
    padded = np.append(data.values, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data.values) + 1, "<u8", padded, strides=(1,))
    lanes = Ragged.of_ranges(np.zeros(len(data), np.int64), (data.lengths + 7) // 8)
    remaining = np.repeat(data.lengths, lanes.lengths) - 8 * lanes.values
    starts = np.repeat(data.bounds[1:], lanes.lengths) - remaining
    # Shift out the bytes that belong to the next string.
    lane_values = uint64_windows[starts] << (8 * np.maximum(8 - remaining, 0)).view(
        np.uint64
    )
    return mix64(
        Ragged(
            mix64(lane_values + mix64(remaining)).view(np.int64), lanes.bounds
        ).sums()
    )
