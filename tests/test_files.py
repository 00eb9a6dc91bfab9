"""Tests for readers, writers and file-to-file jobs."""

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from routeshift import Feed, Model, StoredModel, ingest_feed
from routeshift.cli import main
from routeshift.operators.wards import ward_extents
from routeshift.plans.ingest import ingest_wards
from routeshift.primitives.concurrency import run_concurrently
from routeshift.queries import audits, intake, stations
from routeshift.session import temporary_settings
from routeshift.sources.csv_files import parquet_to_csv, read_csv_table
from routeshift.sources.parquet_files import publish_parquet
from routeshift.workspace import (
    StagedTable,
    exists,
    new_temp_path,
    stage,
    temporary_staging,
    workspace,
)
from tests.support import assert_same_rows, read_csv_rows, make_df

# Synthetic feed with reordered, extra and missing columns, a byte-order mark, CRLF and no trailing newline.
FEED_FILES = {
    "calendar.txt": "service_id,friday,start_date,end_date\n"
    "OLD,1,20250301,20250426\nNEW,1,20250427,20250628\nBAD,1,20250230,\n",
    "stops.txt": f"{chr(0xFEFF)}stop_name,zone,stop_id,stop_code,stop_lat,stop_lon\r\n"
    '"MILL, ""A""",x,01,0512,1.5,1.5\r\n MILL B ,x,02,,1.6,1.6\r\nYARD,x,03,,north,9',
    "trips.txt": "route_id,service_id,trip_id,trip_headsign,direction_id\n"
    "7,OLD,007,Été,0\n7-1,NEW,7-1,,0\n7,BAD,off,,0\n",
    "stop_times.txt": "trip_id,arrival_time,stop_id,stop_sequence\n"
    "007,16:00:00,01,1\n007,16:10:00,02,2\n7-1,9:00:00,01,1\noff,10:00:00,03,1\n",
    "null_code_fixes.csv": 'source,stop_id,stop_code,notes\nrevised-2025-04,02,0512,sign says "0512"',
    "station_name_fixes.csv": "source,stop_code,stop_id_normalized,stop_name_normalized,stop_name_corrected\n"
    'revised-2025-04,0512,01,"MILL, ""A""",Mill\nrevised-2025-04-OFF,0512,02, MILL B ,""\n',
    "wards.geojson": json.dumps(
        {
            "type": "FeatureCollection",
            "features": [
                {
                    "type": "Feature",
                    "properties": {"OBJECTID": 1, "NAME": "Mill", "WARD": "04"},
                    "geometry": {
                        "type": "Polygon",
                        "coordinates": [[[1, 1], [3, 1], [1, 3], [1, 1]]],
                    },
                },
                {
                    "type": "Feature",
                    "properties": {"OBJECTID": 2, "WARD": 5},
                    "geometry": None,
                },
            ],
        },
        indent=1,
    ),
}


@pytest.fixture(scope="module")
def gtfs_dir(tmp_path_factory) -> str:
    feed_dir = tmp_path_factory.mktemp("gtfs")
    for filename, content in FEED_FILES.items():
        (feed_dir / filename).write_bytes(content.encode())
    return str(feed_dir)


def read_csv_dicts(csv_dir: str) -> list[dict]:
    header, *records = read_csv_rows(csv_dir)
    return [dict(zip(header, record)) for record in records]


def test_correction_sheets_preserve_unescaped_quotes_and_empty_strings(spark, gtfs_dir):
    feed = Feed.from_folder(spark, gtfs_dir)
    assert feed.null_code_fixes.first().notes == 'sign says "0512"'
    assert_same_rows(
        feed.station_name_fixes.select("stop_name_corrected"), [("Mill",), ("",)]
    )


def test_large_stop_times_file_is_split_into_multiple_partitions(spark, tmp_path):
    lines = (
        f'"trip, ""{number}""",08:00:00,5" pole,{number}' for number in range(100_000)
    )
    (tmp_path / "stop_times.txt").write_text(
        "\n".join(["trip_id,arrival_time,stop_id,stop_sequence", *lines])
    )
    for feed in (
        Feed.from_folder(spark, str(tmp_path)),
        Feed.from_files(spark, str(tmp_path), keep_empty_text=True),
    ):
        stop_times_df = feed.stop_times.selectExpr("*", "spark_partition_id() AS task")
        stats_df = stop_times_df.selectExpr(
            "count(DISTINCT task) > 2",
            "count(stop_sequence)",
            "min(trip_id)",
            "max(stop_id)",
        )
        assert tuple(stats_df.first()) == (True, 100_000, 'trip, "0"', '5" pole')


def test_quoted_newline_is_preserved_and_unclosed_quote_raises(spark, tmp_path):
    # Synthetic malformed files that violate the GTFS specification.
    (tmp_path / "stops.txt").write_text(
        'stop_id,stop_name,stop_lat\n1,"MILL\nNORTH",45.0\n2,OAK,46.0\n'
    )
    (tmp_path / "trips.txt").write_text('trip_id,route_id,service_id\n1,"7,W\n2,7,W\n')
    feed = Feed.from_files(spark, str(tmp_path))
    assert_same_rows(
        feed.stops.select("stop_id", "stop_name", "stop_lat"),
        [("1", "MILL\nNORTH", 45.0), ("2", "OAK", 46.0)],
    )
    with pytest.raises(ValueError, match="never closed"):
        feed.table("trips")


def test_invalid_input_files_and_directories_raise(spark, gtfs_dir, tmp_path):
    with pytest.raises(ValueError, match="stop_id"):
        read_csv_table(spark, f"{gtfs_dir}/trips.txt", "stops")
    with pytest.raises(FileNotFoundError):
        Feed.from_files(spark, gtfs_dir, sheets_dir=f"{gtfs_dir}/misspelled")
    with pytest.raises(FileNotFoundError):
        StoredModel(spark, str(tmp_path))


def test_ingest_wards_keeps_features_with_null_geometry(spark, gtfs_dir, tmp_path):
    extents_df = ward_extents(
        ingest_wards(spark, f"{gtfs_dir}/wards.geojson", str(tmp_path))
    )
    assert_same_rows(
        extents_df,
        [(1, "Mill", "04", 1, 0, 4, 1.0, 3.0, 1.0, 3.0), (2, None, "5", *[None] * 7)],
    )


def test_temporary_staging_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            existing_df = stage(spark.range(3), "earlier")
            with temporary_staging():
                assert stage(existing_df, "passing").count() == 3
                existing_df.write.parquet(new_temp_path(spark, "scratch"))
                assert len(list(tmp_path.glob("routeshift/*"))) == 3
    assert [path.name.split("-")[0] for path in tmp_path.glob("routeshift/*")] == [
        "earlier"
    ]


def test_temporary_staging_cleans_up_its_concurrent_jobs_but_not_unrelated_threads(
    spark,
):
    with ThreadPoolExecutor(1) as pool, temporary_staging():
        unrelated_table = pool.submit(StagedTable, spark.range(3), "theirs").result()
        scoped_table = run_concurrently(
            spark, {"own": partial(StagedTable, spark.range(3), "own")}
        )["own"]
    assert exists(spark, unrelated_table.path) and not exists(spark, scoped_table.path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_workspace_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace(SimpleNamespace(conf={}, sparkContext=context))


def test_parquet_to_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        "007",
        'a,"b"',
        "line\nbreak",
        "cr\r\nlf",
        "back\\slash\\",
        "#hash",
        "Été",
        '""',
    ]
    input_df = make_df(
        spark,
        "text string, number double",
        [(text, 0.1 + index / 3e7) for index, text in enumerate(texts)],
    )
    input_df.write.parquet(str(tmp_path / "in"))
    round_trip_df = parquet_to_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(round_trip_df.collect(), key=repr) == sorted(
        input_df.collect(), key=repr
    )


def test_publish_parquet_archives_unmanaged_files_instead_of_deleting_them(
    spark, tmp_path
):
    (tmp_path / "numbers.parquet").mkdir()
    (tmp_path / "numbers.parquet" / "theirs").touch()
    publish_parquet(spark.range(1), str(tmp_path), "numbers")
    (tmp_path / "numbers.parquet" / "added by hand").touch()
    assert publish_parquet(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert {"theirs", "added by hand"} <= {
        path.name for path in tmp_path.glob("_superseded/*/*")
    }


def test_completed_worksheet_renames_stations(spark, odd_dir, tmp_path):
    worksheet_df = audits.name_correction_worksheet(
        spark, odd_dir, out_dir=str(tmp_path)
    )
    fixes_df = read_csv_table(
        spark,
        f"{tmp_path}/name_worksheet.csv",
        "station_name_fixes",
        keep_empty_text=True,
    )
    assert_same_rows(fixes_df, worksheet_df)
    model = Model(
        Feed.from_tables(
            spark,
            station_name_fixes=fixes_df.replace("", "Chosen", "stop_name_corrected"),
        )
    )
    stations_df = Model.from_folder(spark, odd_dir).stations
    renamed_df = model.with_display_names(stations_df).filter(
        "stop_name_normalized = 'Chosen'"
    )
    assert_same_rows(
        renamed_df.select("stop_code"),
        worksheet_df.filter("stop_name_normalized IS NOT NULL").select("stop_code"),
    )


def test_reports_are_sorted_and_preserve_null_row(spark, data_dir, tmp_path):
    codes = [
        row.stop_code
        for row in stations.multiplatform_codes(
            spark, data_dir, out_dir=str(tmp_path)
        ).collect()
    ]
    records = read_csv_dicts(f"{tmp_path}/multiplatform_codes.csv")
    assert [record["stop_code"] for record in records] == [
        *sorted(filter(None, codes)),
        "",
    ]


def test_busiest_stations_are_sorted_by_count_descending(spark, small_dir):
    for query in (stations.busiest_stops, stations.busiest_stop_locations):
        counts = [row.n for row in query(spark, small_dir).collect()]
        assert counts == sorted(counts, reverse=True)


def test_invalid_records_are_quarantined_with_raw_values(spark, gtfs_dir, tmp_path):
    counts = dict(
        map(
            tuple,
            intake.validate_feed(spark, gtfs_dir, out_dir=str(tmp_path)).collect(),
        )
    )
    assert len(counts) == 10
    assert {rule for rule in counts if counts[rule]} == {
        "bad_date_range",
        "bad_position",
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/violations.parquet")
    assert (
        json.loads(quarantine_df.filter("table_name = 'calendar'").first().record)[
            "start_date"
        ]
        == "20250230"
    )


def test_cli_runs_queries_with_arguments_and_study_config(
    spark, gtfs_dir, tmp_path, capsys
):
    main(["list"])
    assert "compare_stop_frequency" in capsys.readouterr().out
    main(["query", "trips_for_stop", gtfs_dir, "stop_id=02"])
    assert "Été" in capsys.readouterr().out
    (tmp_path / "study.json").write_text(
        '{"old_published": "before", "new_published": "after"}'
    )
    options = [
        'windows=["off_peak_midday"]',
        "--study",
        f"{tmp_path}/study.json",
        "--csv",
        f"{tmp_path}/answer",
    ]
    main(["query", "compare_stop_frequency", gtfs_dir, *options])
    assert [
        (row["n_stops_before"], row["n_stops_after"])
        for row in read_csv_dicts(f"{tmp_path}/answer")
    ] == [("0", "1")]


def test_cli_queries_ingested_feed_and_stored_model_and_prints_report_path(
    spark, gtfs_dir, tmp_path, capsys
):
    input_options = ["--sheets", gtfs_dir, "--wards", f"{gtfs_dir}/wards.geojson"]
    (tmp_path / "study.json").write_text(
        '{"old_published": "before", "new_published": "after"}'
    )
    main(["ingest", gtfs_dir, f"{tmp_path}/feed", *input_options])
    main(
        [
            "load",
            gtfs_dir,
            f"{tmp_path}/model",
            *input_options,
            "--study",
            f"{tmp_path}/study.json",
        ]
    )
    capsys.readouterr()
    main(
        [
            "sql",
            f"{tmp_path}/feed",
            "SELECT stop_name_normalized || ward_number FROM stops_normalized",
        ]
    )
    assert "Mill04" in capsys.readouterr().out
    main(["query", "compare_stop_frequency", f"{tmp_path}/model"])
    assert "n_stops_before" in capsys.readouterr().out
    report_options = [
        "--only",
        "compare_stop_frequency",
        "--windows",
        "off_peak_midday",
    ]
    main(["report", f"{tmp_path}/model", f"{tmp_path}/out", *report_options])
    assert f"Wrote {tmp_path}/out/compare_stop_frequency.csv" in capsys.readouterr().out
    assert read_csv_rows(f"{tmp_path}/out/compare_stop_frequency.csv")[1:] == [
        ["0512", "Mill", "1.5", "1.5", "04", "0", "1"]
    ]
