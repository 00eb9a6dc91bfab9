"""Three n-gram views of a text: spelling (character n-grams), order (word n-grams) and commonness (word unigrams).

The spelling view uses the raw code points of every word. The order and commonness views keep each language's most
frequent words and replace all others with their *word shape*: script, case and class of the last character.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeshift.llm.batches import Columns
from routeshift.llm.kneser_ney import FOLDS, NGrams, HashArray
from routeshift.llm.ragged import Ragged, split_into_lists
from routeshift.llm.tallies import aggregate_counts
from routeshift.llm.words import (
    Words,
    tokenize_whitespace,
    to_code_points,
    hash_strings,
    in_categories,
    mix64,
)
from routeshift.primitives.groups import over

VIEWS = ("spelling", "order", "commonness")
PENDING_NGRAMS_SCHEMA = "array<struct<hash long, view byte, fold byte>>"

# Size of the window (a word and those preceding it) that is hashed to assign the word to a fold.
FOLD_WORDS = 4
# Character classes used in word shapes. Class 0 covers all other characters.
_LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _KINDS = range(1, 7)
# Scripts are approximated by blocks of 128 code points. Everything from the ideographs onward shares one block.
_NUM_UNICODE_BLOCKS = 0x3400 // 128 + 1
NUM_SHAPES = _NUM_UNICODE_BLOCKS * _KINDS**2


@cache
def _build_char_class_table() -> np.ndarray:
    masks = in_categories("Lu", "Lt"), in_categories("L", "M"), in_categories("N")
    classes = np.select(masks, [_CAPITAL, _LETTER, _DIGIT])
    classes[list(map(ord, ".!?。"))], classes[list(map(ord, ",;:，、"))] = _STOP, _PAUSE
    return classes.astype(np.uint8)


def compute_word_shapes(code_points: Ragged) -> np.ndarray:
    """Return the shape id of each non-empty word, from 1 to ``NUM_SHAPES``."""
    first = code_points.values[code_points.bounds[:-1]]
    last = code_points.values[code_points.bounds[1:] - 1]
    classes = _build_char_class_table()
    return (
        1
        + (np.minimum(first >> 7, _NUM_UNICODE_BLOCKS - 1) * _KINDS + classes[first])
        * _KINDS
        + classes[last]
    )


def _hash_with_language(hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Combine hashes with language ids into 40-bit keys.

    Forty bits are enough to distinguish the few frequent words from all others, and reduce shuffle size.
    """
    return (hashes + mix64(languages) >> 24).view(np.int64)


def _index_word_language_pairs(
    words: Words, languages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return the word and language ids of each distinct pair, and each text as indices into those pairs."""
    unique_langs, lang_indices = np.unique(languages, return_inverse=True)
    vocab_size = max(len(words.vocabulary), 1)
    keys = np.repeat(lang_indices * vocab_size, words.ids.lengths) + words.ids.values
    if len(unique_langs) * vocab_size > 4 * len(keys):
        pairs, ids = np.unique(keys, return_inverse=True)
    else:
        seen = np.zeros(len(unique_langs) * vocab_size, bool)
        seen[keys] = True
        pairs = np.flatnonzero(seen)
        ids = (np.cumsum(seen, dtype=np.int32) - 1)[keys]
    return (
        pairs % vocab_size,
        unique_langs[pairs // vocab_size].astype(np.int64),
        Ragged(ids, words.ids.bounds),
    )


def _count_words(texts: pa.Array, languages: pa.Array) -> Iterator[Columns]:
    words = tokenize_whitespace(texts)
    word_ids, lang_ids, ids = _index_word_language_pairs(words, languages.to_numpy())
    for hashes in (
        hash_strings(words.vocabulary),
        mix64(compute_word_shapes(to_code_points(words.vocabulary))),
    ):
        yield {
            "hash": _hash_with_language(hashes[word_ids], lang_ids),
            "language": lang_ids,
            "n": np.bincount(ids.values),
        }


class _View(NamedTuple):
    """The n-grams of one view. Each *step* of a text indexes a row of n-grams in ``rows`` and has a fold in ``folds``."""

    grams: NGrams
    rows: Ragged
    steps: Ragged
    folds: np.ndarray

    @classmethod
    def of_single_grams(
        cls, ngrams: NGrams, steps: Ragged, folds: np.ndarray
    ) -> "_View":
        offsets = np.arange(len(ngrams.hashes) + 1)
        return cls(ngrams, Ragged(offsets[:-1], offsets), steps, folds)


@dataclass(frozen=True)
class ProseModel:
    """Ranks of the ``frequent`` words and shapes per language (ids from 1), plus character and word n-gram orders."""

    frequent: HashArray
    languages: int
    size: int
    spelling_order: int
    word_order: int

    @classmethod
    def of(
        cls,
        corpus: DataFrame,
        languages: int,
        vocab_size: int,
        spelling_order: int,
        word_order: int,
    ) -> Self:
        """Build a model by ranking the words of each ``language`` by exact frequency. Language 0 is excluded."""
        labelled = corpus.filter("language > 0").select("text", "language")
        counts = aggregate_counts(
            labelled, _count_words, "hash long, language long", ["n"]
        )
        ranked = counts.selectExpr(
            "hash", f"row_number() {over(['language'], ['-n', 'hash'])} AS rank"
        )
        hashes, ranks = (
            values.to_numpy()
            for values in ranked.filter(f"rank <= {vocab_size}").toArrow().columns
        )
        return cls(
            HashArray.of(hashes, ranks.astype(np.float32)),
            languages,
            vocab_size,
            spelling_order,
            word_order,
        )

    def ranks(self, hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
        return self.frequent.get(_hash_with_language(hashes, languages))[:, 0]

    def settle(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Replace language id 0 with the text's most likely language under Zipf's law. Ties go to the lowest id."""
        resolved = languages.to_numpy().copy()
        unknown_rows = np.flatnonzero(resolved == 0)
        words = tokenize_whitespace(texts.take(unknown_rows))
        best_scores = np.full(len(unknown_rows), -1.0)
        feature_hashes = hash_strings(words.vocabulary), mix64(
            compute_word_shapes(to_code_points(words.vocabulary))
        )
        for language in range(1, self.languages + 1) if len(unknown_rows) else ():
            ranks = np.array(
                [self.ranks(hashes, np.array([language])) for hashes in feature_hashes]
            )
            scores = words.ids.translate(
                np.nansum(np.log(2 * self.size / ranks), axis=0)
            ).sums()
            resolved[unknown_rows[scores > best_scores]], best_scores = (
                language,
                np.maximum(scores, best_scores),
            )
        return resolved

    def _views(self, words: Words, languages: np.ndarray) -> Iterator[_View]:
        """Yield the spelling, order and commonness views.

        A repeated passage always gets the same folds, so exact and near duplicates cannot leak into its score.
        """
        hashes, (word_ids, lang_ids, ids) = hash_strings(
            words.vocabulary
        ), _index_word_language_pairs(words, languages)
        code_points = to_code_points(words.vocabulary.take(word_ids))
        folds = assign_word_folds(words.ids.translate(hashes))
        char_ngrams = NGrams(
            Ragged(code_points.values + 1, code_points.bounds),
            lang_ids * len(VIEWS),
            self.spelling_order,
        )
        yield _View(char_ngrams, char_ngrams.ids, ids, folds)

        ranks = self.ranks(hashes[word_ids], lang_ids)
        symbols = ids.translate(
            np.where(
                np.isnan(ranks), compute_word_shapes(code_points), NUM_SHAPES + ranks
            ).astype(np.int32)
        )
        # The end-of-text marker adds one step, in the same fold as the last word.
        last_folds = np.append(folds, 0)[
            np.where(ids.lengths > 0, ids.bounds[1:] - 1, -1)
        ]
        folds = np.insert(folds, ids.bounds[1:], last_folds)
        word_ngrams = NGrams(symbols, languages * len(VIEWS) + 1, self.word_order)
        yield _View.of_single_grams(word_ngrams, word_ngrams.ids, folds)

        # There are so few unigrams that it is faster to enumerate them all, with the end-of-text marker last.
        (unique_langs, lang_indices), end_id = (
            np.unique(languages, return_inverse=True),
            NUM_SHAPES + self.size + 1,
        )
        alphabets = Ragged.of_ranges(
            np.ones(len(unique_langs), int), np.full(len(unique_langs), end_id - 1)
        )
        unigrams = NGrams(alphabets, unique_langs * len(VIEWS) + 2, 1)
        indices = np.insert(symbols.values, ids.bounds[1:], end_id) + np.repeat(
            lang_indices * end_id - 1, word_ngrams.ids.lengths
        )
        yield _View.of_single_grams(
            unigrams,
            Ragged(unigrams.ids.values[indices], word_ngrams.ids.bounds),
            folds,
        )

    def count(
        self, words: Words, languages: np.ndarray, train_mask: np.ndarray
    ) -> Iterator[Columns]:
        """Yield n-gram counts for each view. Only texts selected by ``train_mask`` contribute training weight."""
        for ngrams, rows, steps, folds in self._views(words, languages):
            buckets = np.where(np.repeat(train_mask, steps.lengths), folds, len(FOLDS))
            counts = (
                np.bincount(3 * steps.values + buckets, minlength=3 * len(rows))
                .reshape(-1, 3)
                .T.astype(float)
            )
            weights = (
                np.repeat(row_counts, rows.lengths)
                for row_counts in (counts[0], counts[1], counts.sum(axis=0))
            )
            yield ngrams.counts(
                *(
                    np.bincount(rows.values, weight, len(ngrams.hashes))
                    for weight in weights
                )
            )

    def score(
        self, words: Words, languages: np.ndarray, surprisals: HashArray
    ) -> Columns:
        """Return each text's total surprisal per view, and list n-grams missing from ``surprisals`` as ``pending``."""
        totals, pending = {}, []
        for view, (ngrams, rows, steps, folds) in enumerate(
            self._views(words, languages)
        ):
            fold_scores = surprisals.get(ngrams.hashes)
            held_out = np.column_stack(
                [
                    rows.translate(np.nan_to_num(fold_scores[:, 1 - fold])).sums()
                    for fold in FOLDS
                ]
            )
            totals[VIEWS[view]] = Ragged(
                held_out.take(2 * steps.values + folds), steps.bounds
            ).sums()
            missing = rows.translate(np.isnan(fold_scores[:, 0]))
            n_missing = missing.sums()
            step = np.flatnonzero((n_missing > 0)[steps.values])
            ranges = Ragged.of_ranges(
                *(
                    values[steps.values[step]]
                    for values in (np.cumsum(n_missing) - n_missing, n_missing)
                )
            )
            step, hashes = (
                step[ranges.owners],
                ngrams.hashes[rows.values[missing.values]][ranges.values],
            )
            pending.append(
                [
                    steps.owners_of(step),
                    hashes,
                    np.full(len(step), view, np.int8),
                    1 - folds[step],
                ]
            )
        text_ids, *fields = map(np.concatenate, zip(*pending))
        order = np.argsort(text_ids, kind="stable")
        structs = pa.StructArray.from_arrays(
            [values[order] for values in fields], ["hash", "view", "fold"]
        )
        return totals | {
            "pending": split_into_lists(
                structs, np.searchsorted(text_ids[order], np.arange(len(languages) + 1))
            )
        }


def assign_word_folds(hashes: Ragged) -> np.ndarray:
    """Assign each word to a fold by combining the word hashes in its trailing window."""
    padded = np.insert(hashes.values, np.repeat(hashes.bounds[:-1], FOLD_WORDS - 1), 0)
    window_hashes = padded.copy()
    for lag in range(1, FOLD_WORDS):
        window_hashes[lag:] += padded[:-lag] * (2 * lag + 1)
    positions = np.arange(len(hashes.values)) + (FOLD_WORDS - 1) * (hashes.owners + 1)
    return (window_hashes[positions] >> 63).astype(np.int8)
