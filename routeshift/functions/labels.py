"""Expressions for rider-facing route ids and version names."""

import re

from routeshift.config import Study
from routeshift.functions.literals import literal


def _strip_suffix(text: str, suffixes: tuple[str, ...]) -> str:
    pattern = "(?:" + "|".join(map(re.escape, suffixes)) + r")\z"
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def strip_version_marker(route_id: str, study: Study) -> str:
    """Strip one trailing new-version marker so that both versions of a route share the same id."""
    return _strip_suffix(route_id, (study.new_marker,))


def strip_variant_suffix(route_id: str, study: Study) -> str:
    """Strip one trailing variant suffix from the route id."""
    return _strip_suffix(route_id, study.route_variants)


def normalize_route_id(route_id: str, study: Study) -> str:
    """Derive the public route id by stripping the version marker, then the variant suffix."""
    return strip_variant_suffix(strip_version_marker(route_id, study), study)


def parse_route_number(route_id: str) -> str:
    """Parse a route id of one to nine digits as an integer; null for any other id."""
    digits_pattern = literal(r"\A[0-9]{1,9}\z")
    return f"CASE WHEN {route_id} RLIKE {digits_pattern} THEN try_cast({route_id} AS INT) END"


def get_published_source(source: str, study: Study) -> str:
    """Map a schedule version to its published name; unknown names pass through unchanged."""
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {literal(published_name)}"
        for name, published_name in zip(study.sources, study.published)
    )
    return f"CASE {source} {when_clauses} ELSE {source} END"
