"""Station display name suggestions, based on rewrite rules learned from manual corrections.

A rule drops trailing words from a platform name, sets the casing and optionally appends a suffix. Each correction
votes for the rules that reproduce it exactly, grouped by several patterns for the platform name's ending. A new name
is rewritten using the top rule of the most specific pattern that is supported by enough stations.
"""

from pyspark.sql import DataFrame

from routeshift.functions.literals import literal
from routeshift.operators.corrections import (
    get_most_common_names,
    find_unfixed_stations,
)
from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import lookup_join

_MIN_STATIONS = 3
_RULE_COLUMNS = ("n_dropped", "casing", "suffix")
_CONTEXT_COLUMNS = ("ending", "vagueness")
_WORDS_EXPR = f"regexp_extract_all(stop_name_normalized, {literal(r'\S+')}, 0) AS words"


def _word_shape(word: str) -> str:
    """Compute the word shape: ``W`` for three or more consecutive letters, ``A`` per other letter, ``9`` per number."""
    for pattern, replacement in ((r"\p{L}", "A"), ("A{3,}", "W"), ("[0-9]+", "9")):
        word = f"regexp_replace({word}, {literal(pattern)}, '{replacement}')"
    return word


def _explode_endings(df: DataFrame) -> DataFrame:
    """Explode each name into one row per ending pattern, starting with the most specific (``vagueness`` 0)."""
    last_word, previous_word = (
        f"coalesce(try_element_at(words, {index}), '')" for index in (-1, -2)
    )
    ending_patterns = (
        f"concat(upper({previous_word}), ' ', {_word_shape(last_word)})",
        f"concat({_word_shape(previous_word)}, ' ', {_word_shape(last_word)})",
        _word_shape(last_word),
    )
    return df.selectExpr(
        "*", f"posexplode(array({', '.join(ending_patterns)})) AS (vagueness, ending)"
    )


def _build_stem_expr() -> str:
    prefix = "array_join(slice(words, 1, greatest(size(words) - n_dropped, 1)), ' ')"
    return f"CASE casing WHEN 'upper' THEN upper({prefix}) WHEN 'title' THEN initcap({prefix}) ELSE {prefix} END"


def fit_name_rules(corrections: DataFrame) -> DataFrame:
    """Learn the best rule per ending pattern. ``confidence`` is the share of stations whose correction it reproduces."""
    examples = corrections.filter("stop_name_corrected != ''").selectExpr(
        "stop_code", "stop_name_corrected AS chosen", _WORDS_EXPR
    )
    examples = _explode_endings(examples.filter("size(words) > 0"))
    candidate_rules = (
        examples.selectExpr("*", "explode(sequence(0, size(words) - 1)) AS n_dropped")
        .selectExpr("*", "explode(array('same', 'title', 'upper')) AS casing")
        .selectExpr("*", f"{_build_stem_expr()} AS stem")
        .filter("startswith(concat(chosen, ' '), concat(stem, ' '))")
        .selectExpr("*", "substring(chosen, length(stem) + 1) AS suffix")
    )
    vote_counts = summarize(
        candidate_rules,
        [*_CONTEXT_COLUMNS, *_RULE_COLUMNS],
        votes="count(DISTINCT stop_code)",
    )
    best_rules = first_per_group(
        vote_counts.filter(f"votes >= {_MIN_STATIONS}"),
        _CONTEXT_COLUMNS,
        ["-votes", "length(suffix)", "casing = 'same'", *_RULE_COLUMNS],
    )
    station_counts = summarize(
        examples, _CONTEXT_COLUMNS, n_stations="count(DISTINCT stop_code)"
    )
    return lookup_join(
        best_rules, station_counts, _CONTEXT_COLUMNS, growth=4
    ).selectExpr(
        *_CONTEXT_COLUMNS, *_RULE_COLUMNS, "try_divide(votes, n_stations) AS confidence"
    )


def apply_name_rules(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``stop_code``, ``learned_name`` and ``confidence`` for each named station that matches a rule."""
    station_endings = _explode_endings(
        stations.selectExpr("stop_code", _WORDS_EXPR).filter("size(words) > 0")
    )
    best_matches = first_per_group(
        lookup_join(station_endings, rules, _CONTEXT_COLUMNS),
        ["stop_code"],
        ["vagueness"],
    )
    return best_matches.selectExpr(
        "stop_code",
        f"concat({_build_stem_expr()}, suffix) AS learned_name",
        "confidence",
    )


def suggest_station_names(worksheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the worksheet rows with no matching correction, prefilled with a suggested name.

    ``basis`` is ``earlier_fix`` if the stop code already has a corrected name, ``learned_rule`` (with its
    ``confidence``) if a rule applies, and ``unchanged`` if no rule was learned for the name's ending.
    """
    uncorrected = find_unfixed_stations(worksheet, corrections)
    previous_names = get_most_common_names(corrections).withColumnRenamed(
        "stop_name_corrected", "earlier_name"
    )
    learned_names = apply_name_rules(uncorrected, fit_name_rules(corrections))
    return lookup_join(
        lookup_join(uncorrected, previous_names, ["stop_code"], "left"),
        learned_names,
        ["stop_code"],
        "left",
    ).selectExpr(
        *uncorrected.columns,
        "coalesce(earlier_name, learned_name, stop_name_normalized) AS stop_name_corrected",
        """CASE WHEN earlier_name IS NOT NULL THEN 'earlier_fix'
                WHEN learned_name IS NOT NULL THEN 'learned_rule' ELSE 'unchanged' END AS basis""",
        "if(earlier_name IS NULL, confidence, NULL) AS confidence",
    )
