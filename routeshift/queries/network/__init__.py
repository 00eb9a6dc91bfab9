"""Network connectivity and reachability for each schedule version."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators import network
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.plans.model import Model


def network_components(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute connected components of the station graph per version and service day.

    Two stations are connected if a trip serves both. A small component indicates an area isolated in that version.
    """
    return network.network_components(
        Model.from_folder(spark, data_dir, study).journey_calls(LABEL_COLUMNS)
    )


def rides_from_hub(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the minimum number of rides from the busiest station to each station.

    Transfers are allowed only within a station, and scheduled times are ignored. ``n_rides`` is null for
    unreachable stations.
    """
    journey_stops_df = Model.from_folder(spark, data_dir, study).journey_calls(
        LABEL_COLUMNS
    )
    return network.compute_min_rides(
        journey_stops_df, network.find_busiest_station(journey_stops_df, "n_calls")
    )


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    day: str = "weekday",
    start_s: int = 8 * 3600,
) -> DataFrame:
    """Compute the earliest arrival at each station from the busiest one, starting at 08:00 on a weekday by default.

    Transfers within a station take no time, and walking between stations is not modelled. ``earliest_s`` is null
    for stations that are unreachable that day.
    """
    model = Model.from_folder(spark, data_dir, study).in_bulk()
    hub = network.find_busiest_station(model.usage([]), "n_stops")
    return network.earliest_arrivals(model.coded_arrivals, hub, day, start_s)
