"""Quality filtering: cheap word and repetition heuristics, followed by per-language perplexity bands."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from routeshift.llm.bands import compute_perplexity_bands
from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    batch_column,
    carried,
    column,
    sanitize_text_column,
    select_with_passthrough,
)
from routeshift.llm.kneser_ney import HashArray, estimate_ngram_model
from routeshift.llm.languages import (
    MAX_LANGUAGES,
    count_top_languages,
    encode_language_label,
)
from routeshift.llm.prose_model import PENDING_NGRAMS_SCHEMA, VIEWS, ProseModel
from routeshift.llm.ragged import Ragged
from routeshift.llm.words import Words, tokenize_whitespace, mix64
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.workspace import stage

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW_WORDS = 3
_BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
_SCORE_FIELDS = (
    "n_words long, n_symbols long, n_repeat_words long, base_failed boolean, plain boolean, word_chars long,"
    f" n_dup_lines long, language int, {', '.join(f'`{view}` double' for view in VIEWS)}, pending {PENDING_NGRAMS_SCHEMA}"
)
# Unlabelled rows may be in any language, so they only count as a separate language at this corpus share or above.
_UNLABELLED_SHARE = 0.25


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for the quality filter.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated three-word windows to pass the base rules.
        max_symbol_percent: Maximum number of ``#*$%&|<>`` characters per hundred words for a passing document to
            count as plain prose. The models and bands are fitted on all plain prose.
        order: Character n-gram order of the spelling model.
        word_order: N-gram order of the word model.
        vocabulary: Vocabulary size per language in the word model. Other words are replaced with their shape.
        deviations: Half-width of a language's band, in robust standard deviations of log perplexity around the
            median of its distinct plain prose texts.
        margin: Minimum factor by which the band extends to each side of the median. Without it, a very uniform
            corpus would lose every slightly unusual text.
        disorder_margin: Equivalent of ``margin`` for the upper bound on disorder.
        min_documents: Document count at which a label becomes an established language.
        min_share: Corpus share at which a label becomes an established language. Either threshold is sufficient.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    order: int = 4
    word_order: int = 2
    vocabulary: int = 1_000
    deviations: float = 3.0
    margin: float = 2.5
    disorder_margin: float = 1.45
    min_documents: int = 200
    min_share: float = 0.05

    def __post_init__(self) -> None:
        if min(self.order, self.word_order) < 2 or not 0 < self.vocabulary <= 2**20:
            raise ValueError(
                "An n-gram needs at least two symbols, and a vocabulary between 1 and 2**20 words"
            )


def _count_repeated_words(ids: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text.

    Sorting truncated hashes rules out most windows, so only the remaining candidates are compared exactly.
    """
    text_ids = ids.owners
    index_bits = len(ids.values).bit_length()
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW_WORDS] == text_ids[_REPEAT_WINDOW_WORDS - 1 :]
    )
    hashes = mix64(text_ids[starts])
    for offset, factor in enumerate(mix64(-np.arange(1, _REPEAT_WINDOW_WORDS + 1))):
        hashes += ids.values[starts + offset].astype(np.uint64) * factor
    sorted_keys = np.sort(hashes.view(np.int64) >> index_bits << index_bits | starts)
    hash_matches = np.flatnonzero(
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    )
    starts = (
        np.union1d(sorted_keys[hash_matches], sorted_keys[hash_matches + 1])
        & (1 << index_bits) - 1
    )

    windows = np.column_stack(
        [
            text_ids[starts],
            *(ids.values[starts + offset] for offset in range(_REPEAT_WINDOW_WORDS)),
        ]
    )
    packed = Ragged(
        windows.ravel(), np.arange(len(starts) + 1) * (_REPEAT_WINDOW_WORDS + 1)
    )
    window_ids = packed.to_binary().dictionary_encode().indices.to_numpy()
    covered = np.zeros(len(text_ids), bool)
    covered[
        starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(_REPEAT_WINDOW_WORDS)
    ] = True
    return Ragged(covered, ids.bounds).sums()


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _apply_base_rules(rules: QualityRules, words: Words) -> dict[str, np.ndarray]:
    word_bytes = Ragged.of_bytes(words.vocabulary)
    n_symbols = words.ids.translate(
        word_bytes.translate(np.isin(np.arange(256), list(_SYMBOLS))).sums()
    ).sums()
    n_words = words.ids.lengths
    n_repeat_words = _count_repeated_words(words.ids)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "n_symbols": n_symbols,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "plain": ~base_failed & (100 * n_symbols <= rules.max_symbol_percent * n_words),
    }


def _count_ngrams(
    rules: QualityRules, model: ProseModel, texts: pa.Array, labels: pa.Array
) -> Iterator[Columns]:
    words = tokenize_whitespace(texts)
    return model.count(
        words, model.settle(texts, labels), _apply_base_rules(rules, words)["plain"]
    )


def _score(
    rules: QualityRules,
    model: ProseModel,
    surprises: HashArray,
    texts: pa.Array,
    labels: pa.Array,
) -> Columns:
    words = tokenize_whitespace(texts)
    languages = model.settle(texts, labels)
    return {
        **_apply_base_rules(rules, words),
        "word_chars": words.ids.translate(
            pc.utf8_length(words.vocabulary).to_numpy()
        ).sums(),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            np.int64,
        ),
        "language": languages,
        **model.score(words, languages, surprises),
    }


def _index_eligible_languages(
    docs: DataFrame, lang_col: str, rules: QualityRules, max_languages: int
) -> tuple[Column, int]:
    """Return a language id column (0 if the label is not established) and the number of established languages."""
    total, labelled = docs.select(count("*"), count(column(lang_col))).first()
    min_docs = min(rules.min_documents, rules.min_share * total)
    labels = [
        label
        for label, n_docs in count_top_languages(
            docs, lang_col, max_languages + 1
        ).items()
        if n_docs >= min_docs
    ]
    if len(labels) > max_languages:
        raise ValueError(
            f"The column {lang_col} has more than {max_languages} established labels"
        )
    if not labels:
        return lit(1), 1
    if total - labelled < _UNLABELLED_SHARE * total:
        return encode_language_label(lang_col, labels), len(labels)
    return (
        when(column(lang_col).isNull(), len(labels) + 1).otherwise(
            encode_language_label(lang_col, labels)
        ),
        len(labels) + 1,
    )


def _compute_perplexities(scored: DataFrame, surprises: DataFrame) -> DataFrame:
    """Join in the n-grams missing from the broadcast, then convert total surprisals to perplexities."""
    pending_ngrams = scored.selectExpr("row", "inline(pending)").hint("merge")
    sums = {
        f"rest{i}": f"sum(if(view = {i}, if(fold = 0, surprise0, surprise1), 0))"
        for i in range(len(VIEWS))
    }
    pending_totals = summarize(
        lookup_join(pending_ngrams, surprises, ["hash"]), ["row"], **sums
    )
    spelling, order, commonness = (
        f"(`{view}` + nvl(rest{i}, 0))" for i, view in enumerate(VIEWS)
    )
    return lookup_join(
        scored.drop("pending"),
        pending_totals,
        ["row"],
        "left",
        growth=None,
        hot_keys=False,
    ).selectExpr(
        *(name for name in scored.columns if name not in (*VIEWS, "pending", "row")),
        f"exp({spelling} / greatest(word_chars + n_words, 1)) AS perplexity",
        f"exp({order} / (n_words + 1)) AS word_perplexity",
        f"exp(({order} - {commonness}) / (n_words + 1)) AS disorder",
    )


def _compute_quality_bands(prose_docs: DataFrame, rules: QualityRules) -> DataFrame:
    disorder_scores = prose_docs.withColumn("perplexity", col("disorder"))
    bounds = compute_perplexity_bands(
        disorder_scores, rules.deviations, rules.disorder_margin
    ).selectExpr(
        "language",
        f"least(min_perplexity, sqrt(min_perplexity * max_perplexity) / {rules.margin}D) AS min_disorder",
        "max_perplexity AS max_disorder",
    )
    return compute_perplexity_bands(prose_docs, rules.deviations, rules.margin).join(
        broadcast(bounds), "language"
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    lang: str = "lang",
    keep: Sequence[str] = ("doc_id",),
    max_languages: int = MAX_LANGUAGES,
    broadcast_entries: int = 2**20,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag per document. Texts are scanned three times and never shuffled.

    Words are split on ASCII whitespace. The result includes ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` and
    ``base_failed``. A document that passes the base rules must also fit the Kneser-Ney models of its language:

    - Its per-character ``perplexity`` must be between ``min_perplexity`` and ``max_perplexity``. Lower values indicate
      repetitive text, and higher values indicate noise or another script.
    - Its ``disorder`` must be between ``min_disorder`` and ``max_disorder``. Disorder is ``word_perplexity`` divided
      by unigram perplexity, which controls for word rarity. Higher values indicate scrambled word order, and lower
      values indicate text that only fits because the model learned its script or language from that same text.

    Null and empty texts have no words and fail. Rows whose label is null or not established are scored against the
    best-fitting established language; if there is none, all rows are treated as one language. A language with no plain
    prose has null bounds and keeps no documents. Each word is scored with out-of-fold counts, which exclude every
    duplicate of its passage. Duplicates count once in the bands and get the same result. The majority of an
    established label's distinct plain prose texts defines its language, whatever they contain.

    Args:
        max_languages: Maximum number of established labels. Exceeding it is an error, as each vocabulary is broadcast.
        broadcast_entries: Maximum number of n-grams to broadcast. The rest are joined, with the same result.
    """
    language_id, n_languages = _index_eligible_languages(
        docs, lang, rules, max_languages
    )
    corpus = docs.select(
        *carried(keep),
        sanitize_text_column(text).alias("text"),
        language_id.alias("language"),
    )
    model = ProseModel.of(
        corpus, n_languages, rules.vocabulary, rules.order, rules.word_order
    )
    max_order = max(rules.order, rules.word_order)
    surprisals = estimate_ngram_model(
        corpus.select("text", "language"),
        partial(_count_ngrams, rules, model),
        max_order,
    )

    scorer = partial(
        _score, rules, model, HashArray.most_used(surprisals, broadcast_entries)
    )
    score = batch_column(
        docs.sparkSession,
        scorer,
        _SCORE_FIELDS,
        "text",
        "language",
        slice_bytes=LARGE_SLICE_BYTES,
    )
    annotated = corpus.withColumns(
        {
            "score": score,
            "digest": xxhash64("text"),
            "row": monotonically_increasing_id(),
        }
    )
    partial_scores = stage(
        annotated.selectExpr("* EXCEPT (text, language, score)", "score.*"), "surprises"
    )
    scored = stage(_compute_perplexities(partial_scores, surprisals), "perplexities")

    bands = stage(_compute_quality_bands(scored.filter("plain"), rules), "bands")
    within_bands = " AND ".join(
        f"{name} BETWEEN min_{name} AND max_{name}"
        for name in ("perplexity", "disorder")
    )
    return select_with_passthrough(
        scored.join(broadcast(bands), "language", "left"),
        keep,
        *_BASE_COLUMNS,
        f"NOT base_failed AND ({within_bands}) IS TRUE AS kept",
        *("perplexity", "min_perplexity", "max_perplexity"),
        *("word_perplexity", "disorder", "min_disorder", "max_disorder"),
    )
