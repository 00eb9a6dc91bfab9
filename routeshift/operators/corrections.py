"""Apply, audit and update manually maintained correction sheets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeshift.functions.literals import literal
from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import lookup_join

_NAME_KEY = ("stop_code", "stop_id_normalized", "stop_name_normalized")


def filter_active_fixes(sheet: DataFrame, version: str) -> DataFrame:
    """Return rows whose ``source`` exactly matches ``version``. Adding a suffix to ``source`` disables a row."""
    return sheet.filter(f"source = {literal(version)}")


def _apply_fixes(
    df: DataFrame,
    fixes: DataFrame,
    join_keys: Mapping[str, str],
    target: str,
    replacement: str,
    guard: str = "true",
) -> DataFrame:
    """Overwrite ``target`` where a fix matches. ``join_keys`` maps columns of ``df`` to columns of ``fixes``.

    Fixes are first deduplicated by join key (minimum replacement, nulls last), so the join never adds rows.
    """
    keyed = fixes.selectExpr(
        *(f"{right} AS {left}" for left, right in join_keys.items()),
        f"{replacement} AS fixed",
    )
    unique_fixes = summarize(keyed, list(join_keys), fixed="min(fixed)", has_fix="true")
    joined = lookup_join(df, unique_fixes, list(join_keys), "left")
    return joined.withColumn(
        target, expr(f"if(has_fix AND {guard}, fixed, {target})")
    ).drop("fixed", "has_fix")


def fill_null_stop_codes(stops: DataFrame, sheet: DataFrame, version: str) -> DataFrame:
    """Fill null stop codes from the correction sheet, matching on ``stop_id``."""
    fixes = filter_active_fixes(sheet, version)
    return _apply_fixes(
        stops,
        fixes,
        {"stop_id": "stop_id"},
        "stop_code",
        "stop_code",
        guard="stop_code IS NULL",
    )


def fix_errant_stop_codes(
    stops: DataFrame, sheet: DataFrame, version: str
) -> DataFrame:
    """Replace a stop's code only if it still matches the sheet's ``stop_code_current``."""
    join_keys = {"stop_id": "stop_id", "stop_code": "stop_code_current"}
    return _apply_fixes(
        stops,
        filter_active_fixes(sheet, version),
        join_keys,
        "stop_code",
        "stop_code_corrected",
    )


def correct_stop_names(
    stations: DataFrame, sheet: DataFrame, version: str
) -> DataFrame:
    """Apply display names to stations that match on stop code, representative platform and platform name."""
    join_keys = {name: name for name in _NAME_KEY}
    return _apply_fixes(
        stations,
        filter_active_fixes(sheet, version),
        join_keys,
        "stop_name_normalized",
        "stop_name_corrected",
    )


def audit_code_fixes(
    stops: DataFrame, null_sheet: DataFrame, errant_sheet: DataFrame, version: str
) -> DataFrame:
    """Return each distinct code fix with its status: inactive, unknown_stop, stale, overruled or applied."""
    fix_keys = ["sheet", "source", "stop_id", "old_code"]
    all_fixes = null_sheet.selectExpr(
        "'null_code' AS sheet",
        "source",
        "stop_id",
        "string(NULL) AS old_code",
        "stop_code AS new_code",
    ).union(
        errant_sheet.selectExpr(
            "'errant_code'",
            "source",
            "stop_id",
            "stop_code_current",
            "stop_code_corrected",
        )
    )
    fixes = summarize(all_fixes, [*fix_keys, "new_code"], n_rows="count(*)")
    selected_fixes = summarize(
        filter_active_fixes(all_fixes, version), fix_keys, winner="min(new_code)"
    )
    codes = fill_null_stop_codes(
        stops.selectExpr("stop_id", "stop_code", "stop_code AS feed_code"),
        null_sheet,
        version,
    )

    fixes_with_codes = lookup_join(
        fixes, codes.selectExpr("*", "true AS known"), ["stop_id"], "left"
    )
    return lookup_join(
        fixes_with_codes, selected_fixes, fix_keys, "left", match_nulls=["old_code"]
    ).selectExpr(
        *fix_keys,
        "new_code",
        "n_rows",
        f"""CASE WHEN NOT source <=> {literal(version)} THEN 'inactive'
                 WHEN known IS NULL THEN 'unknown_stop'
                 WHEN if(sheet = 'null_code', feed_code IS NULL, old_code = stop_code) IS NOT TRUE THEN 'stale'
                 WHEN NOT new_code <=> winner THEN 'overruled'
                 ELSE 'applied' END AS status""",
    )


def build_name_correction_worksheet(
    stops: DataFrame, stations: DataFrame, version: str
) -> DataFrame:
    """Return multi-platform stations in the name sheet's schema, with a blank display name.

    ``stations`` must not have name fixes applied yet, or the completed rows would not match any station.
    """
    shared_codes = summarize(stops, ["stop_code"], n_platforms="count(*)").filter(
        "n_platforms > 1"
    )
    return lookup_join(stations, shared_codes, ["stop_code"], "semi").selectExpr(
        f"{literal(version)} AS source", *_NAME_KEY, "'' AS stop_name_corrected"
    )


def find_unfixed_stations(worksheet: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return worksheet rows with a non-null name and no matching fix, dropping the blank display name column."""
    named = worksheet.filter("stop_name_normalized IS NOT NULL").drop(
        "stop_name_corrected"
    )
    return lookup_join(named, sheet, [*_NAME_KEY, "source"], "anti")


def get_most_common_names(sheet: DataFrame) -> DataFrame:
    """Return the most frequent display name per stop code, counting distinct sheet rows across all versions."""
    named = sheet.filter("stop_name_corrected != ''").distinct()
    name_counts = summarize(
        named, ["stop_code", "stop_name_corrected"], votes="count(*)"
    )
    return first_per_group(
        name_counts, ["stop_code"], ["-votes", "stop_name_corrected"]
    ).drop("votes")


def carry_forward_name_fixes(sheet: DataFrame, worksheet: DataFrame) -> DataFrame:
    """Deduplicate the name sheet and append ``carried`` rows giving unfixed stations their most common display name."""
    carried = lookup_join(
        find_unfixed_stations(worksheet, sheet),
        get_most_common_names(sheet),
        ["stop_code"],
    )
    return (
        sheet.distinct()
        .selectExpr("*", "false AS carried")
        .unionByName(carried.selectExpr("*", "true AS carried"))
    )
