"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from routeshift.llm.bands import compute_perplexity_bands
from routeshift.llm.batches import (
    Columns,
    batch_column,
    carried,
    column,
    map_slices,
    sanitize_text_column,
    select_with_passthrough,
)
from routeshift.llm.languages import (
    MAX_LANGUAGES,
    count_top_languages,
    encode_language_label,
)
from routeshift.llm.ragged import Ragged
from routeshift.llm.words import to_code_points, in_categories
from routeshift.primitives.groups import summarize
from routeshift.workspace import StagedTable, stage

UNDETERMINED = "und"

# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = 0x9E3779B9
# Running score state per text: the best language so far, its log joint probability, the total probability of all
# languages relative to the best, and the n-gram count.
_SCORE_STATE_SCHEMA = "leader string, log_joint double, mass double, n_grams long"
_INITIAL_SCORE_STATE_EXPR = f"struct('{UNDETERMINED}' AS leader, double('-inf') AS log_joint, 0D AS mass, 0L AS n_grams) AS standings"
_PREDICTION_EXPRS = (
    "standings.leader AS lang_pred",
    "nvl(try_divide(1, standings.mass), 0) AS score",
)


@dataclass(frozen=True)
class NGramFeatures:
    """Character n-grams of one to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 16

    def counts(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return a sparse matrix with one row per text (buckets and counts) and a mask of texts containing a letter.

        Texts are lowercased and padded with a space on each side. Characters other than letters and marks become
        spaces, and n-grams containing only spaces are dropped.
        """
        space = pa.scalar(" ", texts.type)
        characters = to_code_points(
            pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
        )
        has_letter = characters.translate(in_categories("L")).sums() > 0
        is_word_char = in_categories("L", "M")[characters.values]
        normalized = np.where(is_word_char, characters.values, ord(" "))
        row_keys = (
            characters.owners.astype(np.min_scalar_type(len(texts) << self.bits))
            << self.bits
        )
        hashes = np.zeros(len(normalized), np.uint32)
        has_word_char = np.zeros(len(normalized), bool)
        keys = []
        for shift in range(self.longest):
            size = max(len(normalized) - shift, 0)
            hashes = (
                (hashes[:size] >> 15 ^ hashes[:size]) + normalized[shift:]
            ) * np.uint32(_HASH_FACTOR)
            has_word_char = has_word_char[:size] | is_word_char[shift:]
            keys.append(
                (row_keys[:size] | hashes >> 32 - self.bits)[
                    has_word_char & (row_keys[:size] == row_keys[shift:])
                ]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        bounds = np.searchsorted(unique_keys >> self.bits, np.arange(len(texts) + 1))
        return (
            Ragged((unique_keys & (1 << self.bits) - 1).astype(np.int64), bounds),
            counts,
            has_letter,
        )


@dataclass(frozen=True)
class _LogProbMatrix:
    """Log priors and a bucket-by-language log probability matrix for one block of ``languages``."""

    features: NGramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def challenge(
        self,
        texts: pa.Array,
        prev_langs: pa.Array,
        log_joints: pa.Array,
        masses: pa.Array,
    ) -> Columns:
        """Update each text's score state with this block of languages. Ties go to the earlier language."""
        buckets, counts, has_letter = self.features.counts(texts)
        rows = map(slice, buckets.bounds[:-1], buckets.bounds[1:])
        log_likelihoods = np.array(
            [
                counts[row] @ self.log_probabilities.take(buckets.values[row], 0)
                for row in rows
            ]
        )
        log_joint = log_likelihoods + self.log_priors
        prev_best = log_joints.to_numpy()
        best = np.maximum(log_joint.max(axis=1), prev_best)
        mass = np.exp(log_joint - best[:, None]).sum(
            axis=1
        ) + masses.to_numpy() * np.exp(prev_best - best)
        candidate_langs = pa.array(self.languages).take(log_joint.argmax(axis=1))
        best_langs = pc.if_else(
            has_letter & (best > prev_best), candidate_langs, prev_langs
        )
        n_grams = Ragged(counts, buckets.bounds).sums()
        return {
            "leader": best_langs,
            "log_joint": best,
            "mass": mass * has_letter,
            "n_grams": n_grams,
        }


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained classifier, holding the document count and n-gram counts of each language.

    N-gram counts are stored as one staged table per block of languages, so only one block is in memory at a time.
    """

    features: NGramFeatures
    smoothing: float
    languages: Mapping[str, int]
    blocks: Mapping[tuple[str, ...], DataFrame]

    def matrix(self, block: tuple[str, ...]) -> _LogProbMatrix:
        sparse_counts = self.blocks[block].toArrow()
        counts = np.full((1 << self.features.bits, len(block)), float(self.smoothing))
        counts.flat[sparse_counts["cell"].to_numpy()] += sparse_counts["n"].to_numpy()
        priors = np.array([self.languages[language] for language in block]) / sum(
            self.languages.values()
        )
        return _LogProbMatrix(
            self.features,
            block,
            np.log(priors),
            np.log(counts / counts.sum(axis=0)).astype(np.float32),
        )


def _count_ngrams(
    features: NGramFeatures, languages: int, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    totals = np.zeros(languages << features.bits, np.int64)
    for texts, label_ids in slices:
        buckets, counts, _ = features.counts(texts)
        np.add.at(
            totals,
            buckets.values * languages
            + np.repeat(label_ids.to_numpy() - 1, buckets.lengths),
            counts,
        )
    nonzero_indices = np.flatnonzero(totals)
    yield {"cell": nonzero_indices, "n": totals[nonzero_indices]}


def train_language_classifier(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    features: NGramFeatures = NGramFeatures(),
    smoothing: float = 0.1,
    block_languages: int = 256,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageClassifier:
    """Train on the full text of every labelled document. Each task shuffles one row per language and bucket.

    Args:
        smoothing: The pseudocount added to every bucket of every language.
        block_languages: The number of languages counted or scored per scan. It affects performance but not the
            result. A broadcast has at most ``4 * block_languages * 2 ** features.bits`` bytes, 64 MiB by default.
        max_languages: The maximum number of distinct labels. Every label becomes a class, so exceeding this is
            treated as a mistake and raises ``ValueError``.
    """
    doc_counts = count_top_languages(docs, lang, max_languages + 1)
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"Column {lang} has over {max_languages} labels; raise max_languages if all are languages"
        )

    def count_block_ngrams(block: Sequence[str]) -> DataFrame:
        labelled = docs.select(
            sanitize_text_column(text),
            encode_language_label(lang, block).alias("number"),
        ).filter("number > 0")
        partial_counts = map_slices(
            labelled, partial(_count_ngrams, features, len(block)), "cell long, n long"
        )
        return stage(summarize(partial_counts, ["cell"], n="sum(n)"), "ngrams")

    blocks = {
        block: count_block_ngrams(block)
        for block in batched(doc_counts, block_languages)
    }
    return LanguageClassifier(features, smoothing, doc_counts, blocks)


def identify_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language ``lang_pred`` and its posterior probability ``score``, without a shuffle.

    Ties go to the language with more training documents, then are broken by name. Null texts and texts without letters
    get ``und`` and 0, as does every text if the training data had no labels. If the classifier has several blocks of
    languages, intermediate results are staged between blocks.
    """
    scored = _add_language_scores(
        docs.select(*carried(keep), sanitize_text_column(text).alias("text")),
        classifier,
    )
    return select_with_passthrough(scored, keep, *_PREDICTION_EXPRS)


def assess_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    *,
    text: str = "text",
    lang: str = "lang",
    keep: Sequence[str] = ("doc_id",),
    deviations: float = 3.0,
    margin: float = 2.5,
) -> DataFrame:
    """Predict languages as :func:`identify_languages` does, and flag texts ``typical`` of their predicted language.

    The posterior only compares known languages, so it is confident on long texts even in an unknown language. A text
    is typical if its per-n-gram perplexity does not exceed the band computed from the ``docs`` both labelled and
    predicted as that language. A language without such documents has no typical texts. Rows are staged, never shuffled.

    Args:
        deviations: The band's width above its median, in robust standard deviations of log perplexity.
        margin: The minimum ratio of the band's upper bound to its median.
    """
    texts = docs.select(
        *carried(keep),
        sanitize_text_column(text).alias("text"),
        column(lang).cast("string").alias("label"),
    )
    scores = _add_language_scores(texts, classifier).selectExpr(
        "* EXCEPT (text)",
        "xxhash64(text) AS digest",
        "standings.leader AS language",
        "exp(try_divide(-standings.log_joint, standings.n_grams)) AS perplexity",
    )
    staged_scores = stage(scores, "languages")
    bands = compute_perplexity_bands(
        staged_scores.filter("label = language AND standings.mass > 0"),
        deviations,
        margin,
    )
    with_bands = staged_scores.join(
        broadcast(stage(bands, "bands")), "language", "left"
    )
    return select_with_passthrough(
        with_bands,
        keep,
        *_PREDICTION_EXPRS,
        "(perplexity <= max_perplexity) IS TRUE AS typical",
    )


def _add_language_scores(texts: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    scored = texts.selectExpr("*", _INITIAL_SCORE_STATE_EXPR)
    staged = None
    for block_index, block in enumerate(classifier.blocks):
        if block_index:
            prev_staged = staged
            staged = StagedTable(scored, "standings")
            scored = staged.rows
            if prev_staged:
                prev_staged.discard()
        input_cols = (
            "text",
            "standings.leader",
            "standings.log_joint",
            "standings.mass",
        )
        score_state = batch_column(
            texts.sparkSession,
            classifier.matrix(block).challenge,
            _SCORE_STATE_SCHEMA,
            *input_cols,
        )
        scored = scored.withColumn("standings", score_state)
    return scored
