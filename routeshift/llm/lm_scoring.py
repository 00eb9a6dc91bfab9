"""Document log-likelihoods under a recurrent language model trained on the corpus.

The model is open-vocabulary and uses exact counts. The network predicts a *unit*: either a frequent word or a suffix
bucket shared by the remaining words. Corpus counts then give the probability of the word within its unit::

    P(word | history) = P(class | history) * P(unit | class, history) * (count + 1) / mass of the unit

A unit's mass is the sum of ``count + 1`` over its words, plus one for all unseen words in that suffix bucket.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    batch_column,
    carried,
    column,
    map_groups,
    map_slices,
    sanitize_text_column,
    select_with_passthrough,
)
from routeshift.llm.gru import Network, Trainer
from routeshift.llm.ragged import Ragged, split_into_lists, find_run_starts
from routeshift.llm.tallies import aggregate_counts
from routeshift.llm.words import tokenize_whitespace, mix64
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.workspace import stage

# The end-of-document token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_SUFFIX_BYTES = 3
# Longer words are replaced by their digest, so limiting the number of words also limits their total size.
_MAX_WORD_LENGTH = 64
# Per-round growth factor for the amount of training data, and decay factor for the learning rate.
_GROWTH, _COOLING = 4, 0.6
_FIRST_LANES, _MAX_LANES = 8, 512
# Maximum number of tasks whose weights are averaged in one group.
_FAN_IN = 16


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Attributes:
        hidden: Size of the recurrent hidden state.
        words: Number of most frequent words that get a dedicated unit. Cost grows with its square root.
        endings: Number of suffix buckets. All other words are hashed into these by their last three bytes.
        classes: Maximum number of classes in the output softmax.
        window: Number of steps for truncated backpropagation through time.
        updates: Approximate number of updates per task before weights are averaged.
        learning_rate: Learning rate for the first round.
        common_words: Maximum number of word counts to broadcast. The rest are looked up with a join, so this only
            affects performance, not results, as long as it is well above ``words``.
    """

    hidden: int = 16
    words: int = 2**13
    endings: int = 512
    classes: int = 72
    window: int = 16
    updates: int = 256
    learning_rate: float = 0.03
    common_words: int = 2**19
    seed: int = 0


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with their SHA-256 digest, prefixed with a space to avoid collisions with real words."""
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
    digests = [
        f" {sha256(word.encode()).hexdigest()}"
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words


def _tokens(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize texts, returning the distinct tokens and each text as indices into them."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    terminated_ids = np.insert(
        words.ids.values, words.ids.bounds[1:], len(words.vocabulary)
    )
    ids = Ragged.of_lengths(terminated_ids, words.ids.lengths + 1)
    return (
        pa.concat_arrays([_hash_long_words(words.vocabulary), pa.array([_END_TOKEN])]),
        ids,
    )


def _endings(words: pa.Array, endings: int) -> np.ndarray:
    """Hash each word into a bucket by its suffix. The end-of-document token gets an extra, dedicated bucket."""
    word_bytes = Ragged.of_bytes(words)
    data = np.append(word_bytes.values, np.uint8(0))
    lengths = word_bytes.lengths
    suffixes = np.zeros(len(words), np.int64)
    for offset in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | data.take(
            word_bytes.bounds[1:] - offset, mode="clip"
        ) * (lengths >= offset)
    return np.where(lengths > 0, mix64(suffixes) % endings, endings).astype(np.int32)


def _count_words(endings: int, texts: pa.Array) -> Iterator[Columns]:
    words, ids = _tokens(texts)
    yield {
        "word": words,
        "ending": _endings(words, endings),
        "n": np.bincount(ids.values),
    }


class _Vocabulary:
    """The common word counts that tasks hold in memory, and the units and classes derived from them."""

    def __init__(self, counts_df: DataFrame, settings: ModelSettings) -> None:
        common = _select_frequent_words(counts_df, settings.common_words).sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        buckets = summarize(
            counts_df, ["ending"], tokens="sum(n)", words="count(*)"
        ).collect()
        self.tokens = sum(bucket.tokens for bucket in buckets)
        self.distinct = sum(bucket.words for bucket in buckets)
        self._endings = settings.endings
        self._words = common["word"].combine_chunks().cast(pa.string())
        # The trailing zero is the default count for words outside the common set.
        self._counts = np.append(common["n"].to_numpy(), 0)

        top_indices = np.flatnonzero(common["ending"].to_numpy() != settings.endings)[
            : settings.words
        ]
        masses = np.append(np.ones(settings.endings + 1), self._counts[top_indices] + 1)
        for bucket in buckets:
            masses[bucket.ending] += bucket.tokens + (
                bucket.words if bucket.ending < settings.endings else 0
            )
        np.subtract.at(
            masses,
            common["ending"].to_numpy()[top_indices],
            self._counts[top_indices] + 1,
        )
        mass_order = np.argsort(-masses, kind="stable")
        self.masses = masses[mass_order]
        unit_ids = np.argsort(mass_order)
        self._ending_units = unit_ids[: settings.endings + 1]
        self._own_units = np.full(len(self._counts), -1)
        self._own_units[top_indices] = unit_ids[settings.endings + 1 :]

        # Balance classes by their sum of sqrt(mass), so frequent units end up in small classes.
        sqrt_masses = np.sqrt(self.masses)
        classes = (
            (np.cumsum(sqrt_masses) - sqrt_masses)
            * settings.classes
            // sqrt_masses.sum()
        ).astype(int)
        class_bounds = (*find_run_starts(classes).tolist(), len(classes))
        self.network = Network(
            settings.hidden, class_bounds, end=int(self._ending_units[-1])
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Encode each text as unit ids, with partial score sums and the rare words whose counts still need a lookup."""
        words, ids = _tokens(texts)
        vocab_indices = np.full(len(words), -1)
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        vocab_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        word_units = self._own_units[vocab_indices]
        units = np.where(
            word_units >= 0,
            word_units,
            self._ending_units[_endings(words, self._endings)],
        ).astype("<u2")
        rare_positions = np.flatnonzero((vocab_indices < 0)[ids.values])
        rare_bounds = np.searchsorted(rare_positions, ids.bounds)
        return {
            "units": ids.translate(units).to_binary(),
            "n_tokens": ids.lengths,
            "n_common": ids.lengths - np.diff(rare_bounds),
            "log_counts": ids.translate(
                np.log10(self._counts[vocab_indices] + 1)
            ).sums(),
            "log_masses": ids.translate(np.log10(self.masses)[units]).sums(),
            "rare": split_into_lists(
                words.take(ids.values[rare_positions]), rare_bounds
            ),
        }


_ENCODED_SCHEMA = "units binary, n_tokens long, n_common long, log_counts double, log_masses double, rare array<string>"


def _select_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent words, using a small histogram to choose the count threshold."""
    level_expr = "int(8 * log2(n))"
    histogram = sorted(
        counts_df.selectExpr(f"{level_expr} AS level")
        .groupBy("level")
        .count()
        .collect(),
        reverse=True,
    )
    running_totals = np.cumsum([size for _, size in histogram])
    threshold = max(
        (
            level
            for (level, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        default=-1,
    )
    return counts_df.filter(f"{level_expr} > {threshold}").toArrow()


def _train_shard(
    trainer: partial, lanes: int, stretch: int, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    """Train on a shard in fixed chunks of ``stretch`` tokens, so the result is independent of slice boundaries."""
    shard_trainer = trainer()
    buffer = np.zeros(0, "<u2")
    n_tokens = 0
    for shard_ids, documents in slices:
        units = Ragged.of_bytes(documents, "<u2").values
        shard_id = shard_ids[:1]
        buffer = np.append(buffer, units)
        n_tokens = n_tokens + len(units)
        while len(buffer) >= 2 * stretch:
            shard_trainer.learn(buffer[:stretch], lanes)
            buffer = buffer[stretch:]
    if n_tokens:
        shard_trainer.learn(buffer, lanes)
        yield {
            "shard": shard_id,
            "tokens": [n_tokens],
            "state": [np.append(shard_trainer.weights, shard_trainer.energy).tobytes()],
        }


def _average_weights(group: pa.Table) -> pa.Table:
    sorted_group = group.sort_by("shard")
    token_counts = sorted_group["tokens"].to_numpy()
    weighted_states = (
        np.frombuffer(state.as_py(), np.float32) * n
        for state, n in zip(sorted_group["state"], token_counts)
    )
    mean = (sum(weighted_states) / token_counts.sum()).astype(np.float32)
    return pa.table(
        {
            "shard": sorted_group["pool"][:1],
            "tokens": [token_counts.sum()],
            "state": [mean.tobytes()],
        }
    )


def _schedule_training_rounds(
    n_tokens: int, settings: ModelSettings
) -> Iterator[tuple[float, float, int, int, float]]:
    """Yield each round's ``lot`` range, shard count, lanes (parallel sequences) per shard and learning rate.

    The first rounds run as a single task with a growing number of lanes, so that all later tasks start from the same
    hidden state representation.
    """
    offset = 0
    for round_index in count():
        if offset >= n_tokens:
            return
        total_lanes = _FIRST_LANES * _GROWTH**round_index
        tokens_per_lane = settings.window * settings.updates
        size = min(total_lanes * tokens_per_lane, n_tokens - offset)
        lanes = min(total_lanes, _MAX_LANES)
        lr = settings.learning_rate * max(_COOLING**round_index, 0.1)
        yield offset / n_tokens, (offset + size) / n_tokens, math.ceil(
            size / (lanes * tokens_per_lane)
        ), lanes, lr
        offset += size


def _train(
    documents: DataFrame, vocabulary: _Vocabulary, settings: ModelSettings
) -> np.ndarray:
    """Train shards locally and average their weights by tree aggregation, collecting only the mean to the driver.

    A document's ``lot``, a hash between 0 and 1, determines its round, its shard and its order within the shard. Each
    document is trained on once, and the weights do not depend on the input partitioning.
    """
    weights = vocabulary.network.initial_weights(vocabulary.masses, settings.seed)
    optimizer_state = None
    for start, end, n_shards, lanes, lr in _schedule_training_rounds(
        vocabulary.tokens if settings.learning_rate else 0, settings
    ):
        shard_expr = f"least(int((lot - {start}D) * {n_shards / (end - start)}D), {n_shards - 1}) AS shard"
        sharded_df = documents.filter(f"lot >= {start}D AND lot < {end}D").selectExpr(
            shard_expr, "lot", "units"
        )
        trainer = partial(
            Trainer, vocabulary.network, weights, lr, settings.window, optimizer_state
        )
        schema = "shard int, tokens long, state binary"
        states_df = map_slices(
            sharded_df.repartitionById(n_shards, "shard")
            .sortWithinPartitions("lot")
            .drop("lot"),
            partial(
                _train_shard, trainer, lanes, lanes * settings.window * settings.updates
            ),
            schema,
            slice_bytes=LARGE_SLICE_BYTES,
        )
        while n_shards > 1:
            states_df = map_groups(
                states_df.selectExpr("*", f"int(shard DIV {_FAN_IN}) AS pool"),
                "pool",
                _average_weights,
                schema,
            )
            n_shards = math.ceil(n_shards / _FAN_IN)
        for row in states_df.collect():
            weights, optimizer_state = np.split(
                np.frombuffer(row.state, np.float32), [len(weights)]
            )
    return weights


def _compute_unit_log_likelihoods(
    network: Network, weights: np.ndarray, documents: pa.Array
) -> Columns:
    return {
        "log_units": network.log_likelihoods(weights, Ragged.of_bytes(documents, "<u2"))
        / math.log(10)
    }


def score_documents(
    docs: DataFrame,
    training_filter: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Train on the rows matching ``training_filter`` (all by default) and return every row's log10 ``score``.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-document token; a null or empty
    text has only that token. The result also includes ``n_tokens``, ``n_known`` (how many of them occur in training),
    ``train_tokens`` (the training token count) and ``base_score`` (an add-one unigram baseline). With no training
    rows, no token is known, the base score is 0, and the network predicts a uniform distribution over units.

    Texts are read twice and never shuffled; training and scoring read an encoded copy with two bytes per token. Counts
    are exact. Training order comes from a hash of the text and ``doc_id``, which spreads duplicates across tasks, so
    partitioning does not affect results beyond single-precision rounding.
    """
    if settings.words + settings.endings >= 2**16:
        raise ValueError("Units must fit 16 bits")
    spark = docs.sparkSession
    is_training = lit(True) if training_filter is None else training_filter
    order_hash = when(
        is_training,
        shiftrightunsigned(xxhash64(sanitize_text_column(text), column(doc_id)), 11)
        / 2**53,
    )
    corpus_df = docs.select(
        *carried(keep),
        sanitize_text_column(text).alias("text"),
        order_hash.alias("lot"),
    )
    train_df = docs.filter(is_training).select(sanitize_text_column(text))
    counts_df = stage(
        aggregate_counts(
            train_df,
            partial(_count_words, settings.endings),
            "word string, ending int",
            ["n"],
        ),
        "word-counts",
    )
    vocabulary = _Vocabulary(counts_df, settings)

    encoded_df = corpus_df.withColumns(
        {
            "row": monotonically_increasing_id(),
            "encoded": batch_column(
                spark,
                vocabulary.encode,
                _ENCODED_SCHEMA,
                "text",
                slice_bytes=LARGE_SLICE_BYTES,
            ),
        }
    )
    documents = stage(
        encoded_df.select("*", "encoded.*").drop("text", "encoded"), "units"
    )
    weights = _train(documents, vocabulary, settings)

    rare_words_df = lookup_join(
        documents.selectExpr("row", "explode(rare) AS word").hint("merge"),
        counts_df,
        ["word"],
    )
    rare_sums_df = summarize(
        rare_words_df, ["row"], n_rare="count(*)", rare_log_counts="sum(log10(n + 1))"
    )
    # Larger batches amortize the per-step cost of the longest document over more documents.
    likelihood_fn = partial(_compute_unit_log_likelihoods, vocabulary.network, weights)
    log_units = batch_column(
        spark,
        likelihood_fn,
        "log_units double",
        "units",
        slice_bytes=8 * LARGE_SLICE_BYTES,
    )
    scored_df = documents.withColumn("log_units", log_units["log_units"]).drop(
        "units", "rare", "lot"
    )
    log_counts_expr = "log_counts + nvl(rare_log_counts, 0)"
    return select_with_passthrough(
        lookup_join(scored_df, rare_sums_df, ["row"], "left", growth=None),
        keep,
        "n_tokens",
        "n_common + nvl(n_rare, 0) AS n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        f"{log_counts_expr} - n_tokens * log10({vocabulary.tokens + vocabulary.distinct + 1}) AS base_score",
        f"log_units + {log_counts_expr} - log_masses AS score",
    )
