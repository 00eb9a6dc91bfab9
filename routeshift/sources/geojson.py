"""Read and parse GeoJSON ward boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from routeshift.functions.literals import literal
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import estimate_input_bytes
from routeshift.sources.split_scan import (
    StateTransition,
    SplitScan,
    concat_text_expr,
    read_fragments,
    with_forward_fill,
)

# The feature properties that hold a ward's id, name and number.
WARD_PROPERTIES = ("OBJECTID", "NAME", "WARD")

# Array levels, outermost first: polygons, rings, positions, [longitude, latitude].
_MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"

# Files up to this size are faster to parse whole than to split.
WHOLE_FILE_BYTES = 2**23

# Nesting depth before a feature's opening brace: one level each for the file, the collection and its features array.
_FEATURE_DEPTH = 3
_ESCAPE_PATTERN = literal(r"\\.")
_FEATURES_START_PATTERN = literal(r'"features"\s*+:\s*+\[(?:\s*+null\s*+,)*+\s*+\z')
_FEATURE_SEPARATOR_PATTERN = literal(r"\}\s*+,(?:\s*+null\s*+,)*+\s*+\z")


def read_zones(
    spark: SparkSession,
    path: str,
    properties: tuple[str, str, str] = WARD_PROPERTIES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read FeatureCollection files as the ``wards`` table, one row per feature. Malformed files raise an error.

    Files larger than ``whole_file_bytes`` are read in parallel and split at feature boundaries, regardless of line
    breaks, so no task has to hold more than one feature.
    """
    id_field, name_field, number_field = (f"`{field}`" for field in properties)
    schema = f"struct<properties: struct<{id_field}: string, {name_field}: string, {number_field}: string>, geometry: string>"
    files_df = spark.read.schema(f"features array<{schema}>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    small_files_df = files_df.filter(f"_metadata.file_size <= {whole_file_bytes}")
    features_df = small_files_df.selectExpr("explode(features) AS feature").filter(
        "feature IS NOT NULL"
    )
    if estimate_input_bytes(files_df) > whole_file_bytes:
        feature_json_df = _extract_feature_texts(
            read_fragments(spark, path, "{", whole_file_bytes + 1)
        )
        features_df = features_df.union(
            feature_json_df.select(from_json("text", schema, {"mode": "FAILFAST"}))
        )
    return features_df.selectExpr(
        f"bigint(feature.properties.{id_field}) AS objectid",
        f"feature.properties.{name_field} AS name",
        f"feature.properties.{number_field} AS ward",
        "feature.geometry AS geometry_json",
    )


def _scan_nesting(fragments_df: DataFrame) -> SplitScan:
    """Track quote state and JSON nesting depth across fragments.

    Each fragment represents an opening brace and the text after it. Splitting it on quotes yields segments that
    alternate between outside and inside string literals.
    """
    length_without = "octet_length(replace(stretch, '{}'))".format
    depth_delta = f"{length_without(']')} + {length_without('}')} - {length_without('[')} - octet_length(stretch)"
    segments = f"""split(regexp_replace(text, {_ESCAPE_PATTERN}, ''), '"', -1)"""

    def build_transition(starts_quoted: bool) -> StateTransition:
        unquoted_deltas = (
            f"filter(changes, (change, at) -> at % 2 = {int(starts_quoted)})"
        )
        total_delta = f"aggregate({unquoted_deltas}, {int(not starts_quoted)}, (depth, change) -> depth + change)"
        return StateTransition(f"size(changes) % 2 = {int(starts_quoted)}", total_delta)

    deltas_df = fragments_df.selectExpr(
        "*", f"transform({segments}, stretch -> {depth_delta}) AS changes"
    )
    return SplitScan.of(deltas_df, build_transition(False), build_transition(True))


def _extract_feature_texts(fragments_df: DataFrame) -> DataFrame:
    """Return the ``text`` of each object in ``features``, from its opening brace up to the next sibling object."""
    scan = _scan_nesting(fragments_df)
    if malformed := scan.endings().filter("quoted OR depth != 1").first():
        raise ValueError(
            f"{malformed.file} is cut off, or its brackets or quotes do not pair up"
        )
    starts_object = f"NOT quoted AND depth <= {_FEATURE_DEPTH}"
    starts_member = f"NOT after.quoted AND after.depth = {_FEATURE_DEPTH} AND text NOT RLIKE {_FEATURE_SEPARATOR_PATTERN}"
    filled_df = with_forward_fill(
        scan.settled(),
        begun=f"if({starts_object}, number, NULL)",
        listed=f"if({starts_member}, text RLIKE {_FEATURES_START_PATTERN}, NULL)",
    )
    objects_df = summarize(
        filled_df.selectExpr("*", f"if({starts_object}, number, begun) AS first"),
        ["file", "first"],
        is_feature=f"bool_or(number = first AND depth = {_FEATURE_DEPTH} AND listed)",
        text=f"'{{' || {concat_text_expr('{')}",
    )
    return objects_df.filter("is_feature").select("text")


def parse_zones(wards_df: DataFrame) -> DataFrame:
    """Return ``id``, ``name``, ``number`` and ``geometry`` (a MultiPolygon as nested arrays, or null if invalid)."""
    coordinates_expr = """CASE shape.type
        WHEN 'Polygon' THEN concat('[', shape.coordinates, ']')
        WHEN 'MultiPolygon' THEN shape.coordinates END"""
    is_valid = """size(flatten(flatten(polygons))) > 0 AND forall(
        flatten(flatten(polygons)), point -> abs(get(point, 0)) + abs(get(point, 1)) < double('inf'))"""
    shape_expr = "from_json(geometry_json, 'type string, coordinates string', map('allowSingleQuotes', 'false'))"
    return (
        wards_df.selectExpr("*", f"{shape_expr} AS shape")
        .selectExpr(
            "*", f"from_json({coordinates_expr}, '{_MULTIPOLYGON_TYPE}') AS polygons"
        )
        .selectExpr(
            "objectid AS id",
            "name",
            "ward AS number",
            f"if({is_valid}, polygons, NULL) AS geometry",
        )
    )
