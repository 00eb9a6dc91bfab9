"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, xxhash64

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    batch_column,
    column,
    map_slices,
    sanitize_text_column,
    select_with_results,
)
from routeshift.llm.fuzzy_lexicon import EDIT_LENGTHS, MAX_EDITS, FuzzyLexicon
from routeshift.llm.ragged import Ragged, split_into_lists
from routeshift.llm.word_cache import WordCache
from routeshift.llm.words import (
    Words,
    tokenize_alphanumeric,
    to_code_points,
    find_compounds,
    hash_strings,
)
from routeshift.primitives.groups import summarize
from routeshift.workspace import stage, temporary_staging

# Cue words indicating that a nearby term is reported speech or is directed at the reader, in English, French,
# German and Spanish.
REPORTING_WORDS = tuple(
    """said says wrote writes quote quoted reported called word term phrase slur
    dit écrit cité mot terme sagte schrieb zitat zitiert nannte wort begriff
    dijo escribió cita llamó palabra término""".split()
)
SECOND_PERSON_WORDS = tuple(
    "you your yourself tu toi vous bist dich dir dein tú eres usted".split()
)

# Matches a single-line span in quotation marks, or an email-style quoted line.
_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"[^"\n]+"|(?<!\w)'[^'\n]+'(?!\w)|“[^“”\n]+”|‘[^‘’\n]+’|„[^„“\n]+“|«[^«»\n]+»|^> .*""",
    re.MULTILINE,
)

# Sliding window sizes in words (roughly a paragraph and a page). A text is scored on its most toxic window of each.
EVIDENCE_WINDOW_SIZES = (64, 512)
# Default intercept and per-window coefficients, used until the model is calibrated on labels.
_PRIOR_COEFFICIENTS = (-4.0, 4.0, 4.0)
# Expected fraction of a toxic term's occurrences that fall in documents labelled toxic.
_TERM_PURITY = 0.9
_MIN_TERM_WEIGHT = 0.3
_CALIBRATION_FOLDS = 4

_HITS_SCHEMA = """array<struct<
    start long, end long, position long, word string, term string, distance long, quoted boolean, weight double>>"""


@dataclass(frozen=True)
class ContextRules:
    """Rules for adjusting a hit's weight based on its context.

    Attributes:
        window: Number of words on each side of a hit to search for cue words.
        quoted: Multiplier for a hit inside a quotation.
        reported: Multiplier for a hit with one of the ``reporting_words`` in its window.
        addressed: Multiplier for a hit with one of the ``addressing_words`` in its window, unless quoted or reported.
        misspelled: Multiplier applied once per edit between the word and its matched term.
        edit_lengths: Minimum term lengths for allowing one and two edits, respectively.
    """

    window: int = 5
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.5
    misspelled: float = 0.7
    edit_lengths: tuple[int, ...] = EDIT_LENGTHS
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = SECOND_PERSON_WORDS


class TermFinder:
    """Finds and weights occurrences of ``terms``, a mapping of lowercase single-word terms to base weights.

    ``innocent`` is an allowlist of words that are never treated as misspellings, regardless of edit distance. Words
    shorter than ``shortest_misspelling`` are also exempt; lower it only if the allowlist covers common short words.
    """

    def __init__(
        self,
        terms: Mapping[str, float],
        innocent: Iterable[str] = (),
        rules: ContextRules = ContextRules(),
        shortest_misspelling: int = 4,
    ) -> None:
        self.terms = dict(
            sorted(terms.items(), key=lambda entry: (-entry[1], entry[0]))
        )
        self.innocent = pa.array(sorted(set(innocent) - set(terms)), pa.string())
        self.rules = rules
        self.shortest_misspelling = shortest_misspelling
        self._lexicon = FuzzyLexicon(list(self.terms), rules.edit_lengths)
        self._matches = WordCache()

    def match(self, words: pa.Array) -> pa.StructArray:
        """Return each word's matching ``term`` (an index into ``terms``, or -1 if none) and edit ``distance``."""
        code_points = to_code_points(words)
        term_ids, distances = self._lexicon.nearest(code_points)
        term_ids[
            (distances > 0) & (code_points.lengths < self.shortest_misspelling)
        ] = -1
        term_ids[pc.is_in(words, self.innocent).to_numpy(zero_copy_only=False)] = -1
        return pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), distances.astype(np.int8)], ["term", "distance"]
        )

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of weighted hits for each text."""
        code_points = to_code_points(texts)
        words = tokenize_alphanumeric(code_points)
        matches = self._locate(code_points, words)
        first, last, term_ids, distances = (
            matches[name].to_numpy() for name in ("first", "last", "term", "distance")
        )
        rows = words.ids.owners_of(first)
        starts = Ragged(
            words.starts[first] - code_points.bounds[rows],
            np.searchsorted(first, words.ids.bounds),
        )
        quoted = _flag_quoted_positions(texts, starts)
        reported = self._has_cue(words, first, last, self.rules.reporting_words)
        addressed = (
            self._has_cue(words, first, last, self.rules.addressing_words)
            & ~quoted
            & ~reported
        )
        multipliers = (
            self.rules.quoted**quoted
            * self.rules.reported**reported
            * self.rules.addressed**addressed
        )
        match_weights = (
            np.array(list(self.terms.values()), float)[term_ids]
            * self.rules.misspelled**distances
        )
        hits = {
            "start": starts.values,
            "end": words.ends[last] - code_points.bounds[rows],
            "position": first - words.ids.bounds[rows],
            "word": matches["word"],
            "term": pa.array(self.terms.keys(), pa.string()).take(term_ids),
            "distance": distances.astype(np.int64),
            "quoted": quoted,
            "weight": match_weights * multipliers,
        }
        return split_into_lists(pa.record_batch(hits).to_struct_array(), starts.bounds)

    def _locate(self, code_points: Ragged, words: Words) -> pa.RecordBatch:
        """Return the matching words and compounds in text order, with their ``first`` and ``last`` word indices."""
        compounds = find_compounds(code_points, words, MAX_EDITS)
        word_indices = np.arange(len(words.starts))
        matches = pa.concat_batches(
            [
                self._spellings(
                    words.vocabulary, words.ids.values, word_indices, word_indices
                ),
                self._spellings(
                    compounds.vocabulary, compounds.ids, compounds.first, compounds.last
                ),
            ]
        )
        return matches.take(
            _drop_overlapping_hits(
                *(matches[name].to_numpy() for name in ("first", "last", "distance"))
            )
        )

    def _spellings(
        self, vocabulary: pa.Array, ids: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> pa.RecordBatch:
        term_ids, distances = (
            field.to_numpy()
            for field in self._matches.get(vocabulary, self.match).flatten()
        )
        positions = np.flatnonzero(term_ids[ids] >= 0)
        word_ids = ids[positions]
        return pa.record_batch(
            [
                first[positions],
                last[positions],
                vocabulary.take(word_ids),
                term_ids[word_ids],
                distances[word_ids],
            ],
            ["first", "last", "word", "term", "distance"],
        )

    def _has_cue(
        self, words: Words, first: np.ndarray, last: np.ndarray, cues: Sequence[str]
    ) -> np.ndarray:
        is_cue = pc.is_in(words.vocabulary, pa.array(cues, pa.string())).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[words.ids.values])
        rows = words.ids.owners_of(first)
        window_start = np.maximum(first - self.rules.window, words.ids.bounds[rows])
        window_stop = np.minimum(
            last + self.rules.window + 1, words.ids.bounds[rows + 1]
        )
        return np.searchsorted(cue_positions, window_stop) > np.searchsorted(
            cue_positions, window_start
        )


def _drop_overlapping_hits(
    first: np.ndarray, last: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return indices of non-overlapping hits in text order, preferring lower edit distance, then longer spans."""
    spans = Ragged.of_ranges(first, last - first + 1)
    hits_per_word = np.bincount(spans.values)
    selected = spans.translate(hits_per_word > 1).sums() == 0
    covered = np.zeros(len(hits_per_word), bool)
    ranking = np.lexsort((first, first - last, distances))
    for hit in ranking[~selected[ranking]]:
        span = slice(first[hit], last[hit] + 1)
        if not covered[span].any():
            selected[hit] = covered[span] = True
    return np.flatnonzero(selected)[np.argsort(first[selected])]


def _flag_quoted_positions(texts: pa.Array, starts: Ragged) -> np.ndarray:
    is_quoted = np.zeros(len(starts.values), bool)
    for row in np.flatnonzero(starts.lengths):
        quote_bounds = [
            offset
            for match in _QUOTATION_PATTERN.finditer(texts[row].as_py())
            for offset in match.span()
        ]
        row_slice = slice(starts.bounds[row], starts.bounds[row + 1])
        is_quoted[row_slice] = (
            np.searchsorted(quote_bounds, starts.values[row_slice], side="right") % 2
            == 1
        )
    return is_quoted


def _features(hits: pa.ListArray) -> np.ndarray:
    """Build features: an intercept and log1p of the maximum rolling weight sum for each of ``EVIDENCE_WINDOW_SIZES``."""
    weights = Ragged(hits.values.field("weight").to_numpy(), hits.offsets.to_numpy())
    positions = (
        weights.owners.astype(np.int64) << 40 | hits.values.field("position").to_numpy()
    )
    prefix_sums = np.append(0, np.cumsum(weights.values))
    max_sums = np.zeros((len(EVIDENCE_WINDOW_SIZES), len(hits)))
    for size, maxima in zip(EVIDENCE_WINDOW_SIZES, max_sums):
        np.maximum.at(
            maxima,
            weights.owners,
            prefix_sums[np.searchsorted(positions, positions + size)]
            - prefix_sums[:-1],
        )
    return np.column_stack([np.ones(len(hits)), *np.log1p(max_sums)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A term finder and the logistic regression coefficients that convert its hits into a probability.

    To use a hand-written lexicon without labelled data: ``ToxicityModel(TermFinder({"idiot": 1.0}))``.
    """

    finder: TermFinder
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, texts: pa.Array) -> Columns:
        hits = self.finder.find(texts)
        return {"score": _logistic(_features(hits) @ self.coefficients), "hits": hits}


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's toxicity ``score`` (0 to 1) and the contributing ``hits``, without a shuffle.

    Each hit contains ``start`` and ``end`` code point offsets, the word ``position``, the lowercased ``word``, the
    matched ``term``, the edit ``distance``, a ``quoted`` flag and a ``weight``. The score is based on the windows with
    the highest total weight, so surrounding clean text never dilutes it. Null and empty texts get the same score as
    any text without hits.
    """
    schema = f"score double, hits {_HITS_SCHEMA}"
    return select_with_results(
        docs,
        keep,
        batch_column(
            docs.sparkSession,
            model.score,
            schema,
            sanitize_text_column(text),
            slice_bytes=LARGE_SLICE_BYTES,
        ),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    known_terms: Iterable[str] = (),
    rules: ContextRules = ContextRules(),
    expected_terms: int = 100,
    max_examples: int = 200_000,
    max_terms: int = 100_000,
    max_innocent_words: int = 2_000_000,
) -> ToxicityModel:
    """Learn a lexicon, an allowlist of similar non-toxic words, and scoring coefficients from 0/1 labels.

    Null ids, null labels and other label values are ignored. A document with both labels is treated as toxic. Unless
    both classes are present, only ``known_terms`` are matched. Scores are calibrated on a 25% holdout set, using a
    lexicon trained on the remaining examples. Labelled abuse is rarely misspelled, so the holdout set is augmented
    with a copy of each toxic example that has a typo in every term.

    Args:
        expected_terms: Rough estimate of the number of toxic words, which determines how much evidence a term needs.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash. The sampled ids are
            broadcast to avoid shuffling the text.
        max_terms: Maximum number of learned terms. Every word with enough evidence becomes a term, and exceeding
            this limit raises an error because the model is broadcast.
        max_innocent_words: The equivalent limit for the allowlist of non-toxic words that fuzzy-match a term.
    """
    parsed_labels = labels.select(
        column(doc_id).alias("id"), column(label).try_cast("int").alias("label")
    )
    doc_labels = summarize(
        parsed_labels.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        toxic="max(label) = 1",
    )
    sampled_labels = doc_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        column(doc_id).alias("id"), sanitize_text_column(text).alias("text")
    ).join(broadcast(sampled_labels), "id")
    known_weights = dict.fromkeys(map(str.lower, known_terms), 1.0)

    def fit_finder(word_counts: DataFrame) -> TermFinder:
        terms = (
            _learn_term_weights(
                word_counts.filter("NOT compound"), expected_terms, max_terms
            )
            | known_weights
        )
        if word_counts.filter("clean > 0").isEmpty():
            return TermFinder(terms, rules=rules)
        make_finder = partial(TermFinder, terms, rules=rules, shortest_misspelling=0)
        return make_finder(
            _learn_allowlist(word_counts, make_finder(), max_innocent_words)
        )

    with temporary_staging():
        sample = stage(
            texts.selectExpr(
                "text", "toxic", f"hash(id) % {_CALIBRATION_FOLDS} = 0 AS spare"
            ),
            "examples",
        )
        word_counts = stage(_count_word_usage(sample), "usage")
        calibration_finder = fit_finder(
            word_counts.selectExpr(
                "word", "compound", "trial_toxic AS toxic", "trial_clean AS clean"
            )
        )
        return replace(
            _calibrate(calibration_finder, sample.filter("spare")),
            finder=fit_finder(word_counts),
        )


def _extract_word_occurrences(
    slices: Iterator[Sequence[pa.Array]],
) -> Iterator[Columns]:
    for texts, toxic, holdout in slices:
        code_points = to_code_points(texts)
        words = tokenize_alphanumeric(code_points)
        compounds = find_compounds(code_points, words, MAX_EDITS)
        word_rows = words.ids.owners
        word_indices = np.arange(len(words.starts))
        # Zero-pad both ends of each text, since its first and last words are each missing a neighbour.
        padded_hashes = np.insert(
            hash_strings(words.vocabulary).astype(np.int32)[words.ids.values],
            words.ids.bounds,
            0,
        )
        for is_compound, vocabulary, ids, first, last in (
            (False, words.vocabulary, words.ids.values, word_indices, word_indices),
            (
                True,
                compounds.vocabulary,
                compounds.ids,
                compounds.first,
                compounds.last,
            ),
        ):
            rows = word_rows[first]
            in_toxic, in_holdout = (
                flags.to_numpy(zero_copy_only=False)[rows] for flags in (toxic, holdout)
            )
            toxic_idx = np.flatnonzero(in_toxic)
            clean_counts = np.bincount(ids[~in_toxic], minlength=len(vocabulary))
            train_clean_counts = np.bincount(
                ids[~in_toxic & ~in_holdout], minlength=len(vocabulary)
            )
            clean_ids = np.flatnonzero(clean_counts)
            yield {
                "word": vocabulary.take(clean_ids),
                "compound": np.full(len(clean_ids), is_compound),
                "context": pa.nulls(len(clean_ids), pa.int32()),
                "uses": clean_counts[clean_ids],
                "trial_uses": train_clean_counts[clean_ids],
            }
            yield {
                "word": vocabulary.take(ids[toxic_idx]),
                "compound": np.full(len(toxic_idx), is_compound),
                "context": padded_hashes[first[toxic_idx] + rows[toxic_idx]] * 31
                + padded_hashes[last[toxic_idx] + rows[toxic_idx] + 2],
                "uses": np.ones(len(toxic_idx), np.int64),
                "trial_uses": (~in_holdout[toxic_idx]).astype(np.int64),
            }


def _count_word_usage(sample: DataFrame) -> DataFrame:
    """Count each word or ``compound`` in ``clean`` and ``toxic`` examples, both with and without the holdout set.

    Toxic occurrences are deduplicated by their two neighbouring words. Otherwise, every rare word in a heavily
    duplicated toxic document would appear to be toxic.
    """
    schema = "word string, compound boolean, context int, uses long, trial_uses long"
    occurrences = map_slices(
        sample, _extract_word_occurrences, schema, slice_bytes=LARGE_SLICE_BYTES
    )
    return summarize(
        summarize(
            occurrences,
            ["word", "compound", "context"],
            uses="sum(uses)",
            trial_uses="sum(trial_uses)",
        ),
        ["word", "compound"],
        toxic="count(context)",
        clean="sum(if(context IS NULL, uses, 0))",
        trial_toxic="count_if(context IS NOT NULL AND trial_uses > 0)",
        trial_clean="sum(if(context IS NULL, trial_uses, 0))",
    )


def _learn_term_weights(
    word_counts: DataFrame, expected_terms: int, max_terms: int
) -> dict[str, float]:
    """Weight each word by the posterior probability that it is associated with the label rather than independent."""
    n_toxic, n_clean, vocab_size = word_counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 0)"
    ).first()
    if not n_toxic or not n_clean:
        return {}
    base_rate = n_toxic / (n_toxic + n_clean)
    purity = base_rate + _TERM_PURITY * (1 - base_rate)
    prior_odds = expected_terms / (vocab_size + 100 * expected_terms)
    log_odds = f"ln({prior_odds}D) + toxic * ln({purity / base_rate}D) + clean * ln({1 - _TERM_PURITY}D)"
    weights = word_counts.selectExpr(
        "word", f"{log_odds} AS log_odds", "1 / (1 + exp(-log_odds)) AS weight"
    )
    return dict(
        _collect_bounded(
            weights.filter(f"weight >= {_MIN_TERM_WEIGHT}").drop("log_odds"),
            max_terms,
            "max_terms",
        )
    )


def _collect_bounded(df: DataFrame, limit: int, limit_name: str) -> list[Row]:
    staged = stage(df, limit_name)
    if (row_count := staged.count()) > limit:
        raise ValueError(f"The model needs {limit_name} to be at least {row_count}")
    return staged.collect()


def _flag_fuzzy_matches(finder: TermFinder, words: pa.Array) -> Columns:
    return {"near": pc.greater_equal(finder.match(words).field("term"), 0)}


def _learn_allowlist(
    word_counts: DataFrame, finder: TermFinder, limit: int
) -> list[str]:
    is_match = batch_column(
        word_counts.sparkSession,
        partial(_flag_fuzzy_matches, finder),
        "near boolean",
        "word",
    )["near"]
    false_positives = word_counts.filter("clean > 0 AND clean >= toxic").filter(
        is_match
    )
    return [
        row.word
        for row in _collect_bounded(
            false_positives.select("word"), limit, "max_innocent_words"
        )
    ]


def _inject_typos(text: str, hits: Sequence[Mapping]) -> str:
    """Corrupt the middle character of each exact hit, cycling through doubling, masking with ``*`` and deleting it."""
    midpoints = [
        (hit["start"] + hit["end"]) // 2 for hit in hits if not hit["distance"]
    ]
    typos = [(text[offset] * 2, "*", "")[i % 3] for i, offset in enumerate(midpoints)]
    segments = (
        text[previous + 1 : current]
        for previous, current in zip([-1, *midpoints], [*midpoints, len(text)])
    )
    return "".join(segment + typo for segment, typo in zip(segments, [*typos, ""]))


def _extract_calibration_features(
    finder: TermFinder, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    for texts, toxic in slices:
        hits = finder.find(texts)
        augmented = pa.array(
            map(
                _inject_typos,
                texts.filter(toxic).to_pylist(),
                hits.filter(toxic).to_pylist(),
            ),
            pa.string(),
        )
        for batch_hits, labels in (
            (hits, toxic),
            (finder.find(augmented), toxic.filter(toxic)),
        ):
            yield {
                "features": pa.array(
                    _features(batch_hits).round(2).tolist(), pa.list_(pa.float64())
                ),
                "toxic": labels,
            }


def _calibrate(finder: TermFinder, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression by damped Newton steps, with a unit normal prior around the default coefficients."""
    schema = "features array<double>, toxic boolean"
    labelled = examples.select("text", "toxic")
    featurized = map_slices(
        labelled,
        partial(_extract_calibration_features, finder),
        schema,
        slice_bytes=LARGE_SLICE_BYTES,
    )
    groups = summarize(
        featurized, ["features"], n="count(*)", toxic="count_if(toxic)"
    ).collect()
    if not groups:
        return ToxicityModel(finder)
    features, counts, positives = map(np.array, zip(*groups))
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = _logistic(features @ coefficients)
        gradient = (
            features.T @ (counts * predicted - positives)
            + coefficients
            - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.linalg.norm(step))
    return ToxicityModel(finder, tuple(coefficients.tolist()))
