"""Queries for station platforms, names and arrival counts in each schedule version."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators import stations
from routeshift.operators.arrivals import count_platform_arrivals
from routeshift.plans.model import Model
from routeshift.queries.output import publish_csv_report
from routeshift.workspace import stage


def multiplatform_stops(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a CSV report of the platforms at stations with multiple platforms within a version."""
    platforms_df = stations.multiplatform_stops(
        Model.from_folder(spark, data_dir, study).stop_versions
    )
    return publish_csv_report(
        platforms_df,
        "multiplatform_stops",
        out_dir,
        ["stop_code", "source", "stop_name", "stop_id"],
    )


def multiplatform_codes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a CSV report of the stop codes with multiple platforms in at least one version."""
    codes_df = stations.multiplatform_codes(
        Model.from_folder(spark, data_dir, study).stop_versions
    )
    return publish_csv_report(codes_df, "multiplatform_codes", out_dir, ["stop_code"])


def name_worksheet_by_source(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the naming worksheet listing each multi-platform station's names per version."""
    model = Model.from_folder(spark, data_dir, study)
    worksheet_df = stations.name_worksheet_by_source(
        model.stop_versions, model.version_stations
    )
    return publish_csv_report(
        worksheet_df, "name_worksheet_by_source", out_dir, ["stop_code", "source"]
    )


def platform_usage_rank(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank platforms by arrival count within each station and version."""
    model = Model.from_folder(spark, data_dir, study)
    return stations.rank_platforms_by_usage(
        model.stop_versions, count_platform_arrivals(model.arrivals, ["source"])
    )


def stations_by_source(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each version's stations, represented by their busiest platform in that version."""
    return Model.from_folder(spark, data_dir, study).version_stations


def canonical_platforms(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Map each platform of a served station to that station's busiest platform, per version."""
    model = Model.from_folder(spark, data_dir, study)
    mapped_df = stations.attach_canonical_stop(
        model.stop_versions, model.version_stations, ["source"]
    )
    return mapped_df.select(
        "source", "stop_id", "stop_id_normalized", "stop_code", *stations.PLACE
    )


def renamed_stations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stations whose canonical name differs between versions."""
    return stations.find_renamed_stops(
        Model.from_folder(spark, data_dir, study).version_stations, study
    )


def stop_name_rank(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank stop names by arrival count within each station and version."""
    model = Model.from_folder(spark, data_dir, study)
    return stations.rank_stop_names(model.usage(["source"]), model.stop_versions)


def busiest_stops(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count arrivals per station, version and service day, with each station's most used name, busiest first."""
    model = Model.from_folder(spark, data_dir, study)
    return stations.busiest_stops(
        stage(model.usage(["source", "service_id"]), "usage"), model.stop_versions
    )


def busiest_stop_locations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the name and location with the most arrivals for each station and version, busiest first."""
    model = Model.from_folder(spark, data_dir, study)
    return stations.busiest_stop_locations(
        stage(model.usage(["source"]), "usage"), model.stop_versions
    )
