"""Test parallel reads of large CSV and GeoJSON files against sequential parsers.

All input files, including the malformed ones, are synthetic.
"""

import csv
import io
import json
from random import Random

import pytest

from routeshift.session import temporary_settings
from routeshift.sources.csv_files import read_csv_table
from routeshift.sources.csv_records import CsvQuotingError
from routeshift.sources.geojson import read_zones
from routeshift.sources.split_scan import read_fragments
from tests.support import NO_BROADCAST, assert_same_rows


def split_size_settings(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def read_stops(spark, tmp_path, content: str):
    (tmp_path / "stops.txt").write_bytes(content.encode())
    return read_csv_table(spark, f"{tmp_path}/stops.txt", "stops").select(
        "stop_id", "stop_name", "stop_code"
    )


def test_line_breaks_and_unescaped_quotes_across_splits_match_sequential_parser(
    spark, tmp_path
):
    rng = Random(1)

    def make_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(['6" PIPE', 'a"b"', "", "plain", " padded ", 'x""'])
        return (
            '"'
            + "".join(
                rng.choices(
                    ['""', ",", "\n", "\r\n", "\r", "é", "x"], k=rng.randrange(7)
                )
            )
            + '"'
        )

    records = [
        f"{stop_id},{make_field()},{make_field()}"
        + rng.choice(["\n", "\r\n", "\r", "\n\n"])
        for stop_id in range(900)
    ]
    records[400] = '400,"' + "a line, and a comma\n" * 300 + '",long\n'
    content = "stop_id,stop_name,stop_code\n" + "".join(records).rstrip("\r\n")
    _, *expected = (
        [cell or None for cell in row]
        for row in csv.reader(io.StringIO(content, newline=""))
        if row
    )
    assert len(expected) == 900
    with temporary_settings(spark, split_size_settings(1500) | NO_BROADCAST):
        assert_same_rows(read_stops(spark, tmp_path, chr(0xFEFF) + content), expected)


def test_large_csv_with_multiline_field_is_read_in_parallel(spark, tmp_path):
    lines = [f'{stop_id},"MILL, {stop_id}",6" PIPE' for stop_id in range(20_000)]
    lines[9000] = '9000,"MILL\nNORTH",6" PIPE'
    with temporary_settings(spark, split_size_settings(2**16)):
        stops_df = read_stops(
            spark, tmp_path, "\n".join(["stop_id,stop_name,stop_code", *lines])
        )
        partition_sizes = (
            stops_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in partition_sizes) == 20_000
        and max(row["count"] for row in partition_sizes) < 7_000
    )
    assert_same_rows(
        stops_df.filter("stop_id = '9000'"), [("9000", "MILL\nNORTH", '6" PIPE')]
    )


@pytest.mark.parametrize(
    ("records", "line"),
    [
        ('1,"MILL\n2,OAK\n3,ELM\n4,"ASH\n5,PINE\n', 2),
        ('1,"MILL\nNORTH"\n2,6" PIPE\n3,"ELM', 5),
    ],
)
def test_unclosed_quote_raises_error_with_line_number(spark, tmp_path, records, line):
    with pytest.raises(CsvQuotingError, match=f"line {line} of .*stops.txt"):
        read_stops(spark, tmp_path, "stop_id,stop_name\n" + records)


def test_accidentally_balanced_quotes_are_logged(spark, tmp_path, caplog):
    stops_df = read_stops(
        spark, tmp_path, 'stop_id,stop_name\n1,"MILL\n2,OAK\n3,PIPE 6"\n4,ASH\n'
    )
    assert stops_df.count() == 2
    assert "lines 2 to 4" in caplog.text


def make_ward_geojson(rng: Random, n_features: int) -> dict:
    def make_feature(ward_id: int) -> dict:
        name = "".join(
            rng.choices(
                ["{", "}", "[", "]", '"', "\\", '"features":[', "},", "é", "\n"], k=4
            )
        )
        ring = [
            [rng.random(), rng.random()] for _ in range(rng.choice([4] * 30 + [300]))
        ]
        members = {
            "type": "Feature",
            "properties": {
                "OBJECTID": ward_id,
                "NAME": name,
                "WARD": f"{ward_id:03d}",
                "features": [{"a": {}}],
            },
            "geometry": rng.choice(
                [None, *[{"type": "Polygon", "coordinates": [ring]}] * 5]
            ),
        }
        return dict(rng.sample(list(members.items()), 3))

    non_feature = {"type": "name", "properties": {"OBJECTID": -1}}
    features = [make_feature(ward_id) for ward_id in range(n_features)]
    return {
        "crs": non_feature,
        "before": [non_feature],
        "features": features,
        "links": [1, non_feature, non_feature],
        "bbox": [0, 0, 1, 1],
    }


def test_geojson_is_split_on_feature_boundaries_regardless_of_formatting(
    spark, tmp_path
):
    rng, expected = Random(2), []
    for name, n_features, indent in (
        ("compact", 120, None),
        ("pretty", 40, 1),
        ("small", 1, None),
    ):
        content = make_ward_geojson(rng, n_features)
        (tmp_path / f"{name}.geojson").write_text(
            json.dumps(content, indent=indent, ensure_ascii=False), "utf-8"
        )
        expected += [
            (*list(ward["properties"].values())[:3], ward["geometry"])
            for ward in content["features"]
        ]
    with temporary_settings(spark, split_size_settings(5000)):
        assert (
            read_fragments(spark, f"{tmp_path}/compact.geojson", "{")
            .select("split")
            .distinct()
            .count()
            > 5
        )
        wards = read_zones(spark, str(tmp_path), whole_file_bytes=2000).collect()
    assert_same_rows(
        [(*ward[:3], json.loads(ward.geometry_json or "null")) for ward in wards],
        expected,
    )


def test_truncated_large_geojson_raises_error(spark, tmp_path):
    (tmp_path / "wards.geojson").write_text(
        json.dumps(make_ward_geojson(Random(3), 9))[:-400]
    )
    with pytest.raises(ValueError, match="cut off"):
        read_zones(spark, str(tmp_path), whole_file_bytes=0)
