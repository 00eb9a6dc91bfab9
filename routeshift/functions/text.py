"""Stop name normalization and similarity. Lengths and edit distances are measured in Unicode code points."""

from routeshift.functions.literals import literal

_WORD_PATTERN = literal(r"[\p{L}\p{N}]+")


def trigrams(text: str) -> str:
    """Extract the distinct character trigrams; empty for strings shorter than three characters."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(.{{3}})).', 1))"


def jaccard(left: str, right: str) -> str:
    """Compute the Jaccard similarity (intersection over union) of two arrays; null if both are empty."""
    return f"try_divide(size(array_intersect({left}, {right})), size(array_union({left}, {right})))"


def rounded_similarity(distance: str, length: str) -> str:
    """Compute ``1 - distance / length``, rounded half up to three decimals and then two, using exact integer math."""
    thousandths = f"(2000L * ({length} - {distance}) + {length}) DIV (2L * {length})"
    return f"(({thousandths} + 5) DIV 10 / 100D)"


def flip_intersection(name: str) -> str:
    """Convert the intersection name ``A / B`` to ``B / A``; null unless it has exactly two streets."""
    streets = f"split({name}, ' / ', -1)"
    return (
        f"CASE WHEN size({streets}) = 2 THEN array_join(reverse({streets}), ' / ') END"
    )


def sort_name_words(name: str) -> str:
    """Lowercase and sort the words of a name so that comparisons ignore case, punctuation and word order."""
    return f"array_join(sort_array(regexp_extract_all(lower({name}), {_WORD_PATTERN}, 0)), ' ')"
