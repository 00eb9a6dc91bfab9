"""Limit the work per hot seed, i.e. a seed shared by many benchmark items, such as a common instruction.

Items that share a hot seed mostly have the same words around it. Masking the differing words with a wildcard groups
their contexts into a few *equivalence classes*, and a document that overlaps a class overlaps all of its items. An
overlap that depends on a masked word is found through an *extended* seed, which also hashes that word and its offset.
Far fewer items share an extended seed, and the process repeats if it is still hot. No overlap is missed.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from routeshift.llm.ragged import Ragged, find_run_starts
from routeshift.llm.words import mix64

# If a seed has at most this many contexts, each is verified individually.
HOT_SEED_THRESHOLD = 16
PROBES_SCHEMA = (
    "seed long, context array<int>, length int, items array<int>, extensions int"
)
# Word hashes are odd and zero means no word, so this value cannot collide with either.
_WILDCARD = 2


def extend_seeds(seeds: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Extend each seed with each word of its context. Successive extensions are commutative."""
    factors = (mix64(-np.arange(1, contexts.shape[1] + 1)) | 1).view(np.int64)
    return seeds[:, None] + contexts * factors


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated pairs from two columns."""
    order = np.lexsort((second, first))
    unique_indices = order[
        np.union1d(find_run_starts(first[order]), find_run_starts(second[order]))
    ]
    return first[unique_indices], second[unique_indices]


def _to_ragged(rows: np.ndarray) -> Ragged:
    return Ragged.of_lengths(rows.ravel(), np.full(len(rows), rows.shape[1]))


def _kinds(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix, assigning ids in order of first appearance."""
    return _to_ragged(rows).to_binary().dictionary_encode().indices.to_numpy()


def _find_minority_words(contexts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are not in the majority at their offset.

    The mask is all false unless masking those words at least halves the cost of verifying a typical hit.
    """
    ids_by_offset = [
        _kinds(contexts[:, [offset]]) for offset in range(contexts.shape[1])
    ]
    support = np.column_stack(
        [np.bincount(word_ids)[word_ids] for word_ids in ids_by_offset]
    )
    is_minority = (2 * support <= len(contexts)) & (contexts != 0)
    cost_before = _kinds(contexts).max() + 1
    cost_after = (
        _kinds(np.where(is_minority, _WILDCARD, contexts)).max()
        + 1
        + support[is_minority].sum() / len(contexts)
    )
    return is_minority & (
        cost_before > HOT_SEED_THRESHOLD and 2 * cost_after <= cost_before
    )


def _iter_probe_levels(
    seeds: np.ndarray, contexts: np.ndarray, lengths: np.ndarray, items: np.ndarray
) -> Iterator[pa.Table]:
    rows = np.arange(len(seeds))
    for level in count(1):
        seeds, rows = distinct_pairs(seeds, rows)
        level_contexts = contexts[rows]
        bounds = np.append(find_run_starts(seeds), len(seeds))
        wildcard_mask = np.zeros(level_contexts.shape, bool)
        extensions = np.zeros(len(rows), np.int32)
        for hot_group in np.flatnonzero(np.diff(bounds) > HOT_SEED_THRESHOLD):
            members = slice(bounds[hot_group], bounds[hot_group + 1])
            wildcard_mask[members] = _find_minority_words(level_contexts[members])
            extensions[members] = level * wildcard_mask[members].any()
        masked_contexts = np.where(wildcard_mask, _WILDCARD, level_contexts)
        class_ids = _kinds(np.column_stack([seeds, lengths[rows], masked_contexts]))
        representatives = np.unique(class_ids, return_index=True)[1]
        classes, members = distinct_pairs(class_ids, items[rows])
        yield pa.table(
            {
                "seed": seeds[representatives],
                "context": _to_ragged(masked_contexts[representatives]).to_lists(),
                "length": lengths[rows[representatives]],
                "items": Ragged(
                    members, np.append(find_run_starts(classes), len(classes))
                ).to_lists(),
                "extensions": extensions[representatives],
            }
        )
        if not wildcard_mask.any():
            return
        seeds = extend_seeds(seeds, level_contexts)[wildcard_mask]
        rows = rows[np.nonzero(wildcard_mask)[0]]


def split_crowd(crowd: pa.Table) -> pa.Table:
    """Build probes (see ``PROBES_SCHEMA``) from rows of ``seed``, ``context``, ``length`` and ``item``.

    ``extensions`` is the number of words added by the probe's extended seeds, or 0 if it has none.
    """
    contexts = (
        crowd["context"].combine_chunks().flatten().to_numpy().reshape(len(crowd), -1)
    )
    seeds, lengths, items = (
        crowd[name].to_numpy() for name in ("seed", "length", "item")
    )
    return pa.concat_tables(_iter_probe_levels(seeds, contexts, lengths, items))
