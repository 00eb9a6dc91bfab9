-- uses: trip_runs
SELECT source, service_id, if(whole_network, NULL, route_id) AS route_id, count(*) AS n_trips,
       sum(if(end_s > start_s, end_s - start_s, 0)) / 3600 AS vehicle_hours, sum(km) AS vehicle_km,
       max(under_way) AS peak_vehicles
FROM (
    SELECT *, (
        SELECT count(*) FROM trip_runs other
        WHERE other.source = run.source AND other.service_id = run.service_id
          AND (whole_network OR other.route_id = run.route_id)
          AND other.start_s <= run.start_s AND run.start_s < other.end_s
    ) AS under_way
    FROM (SELECT *, unnest([false, true]) AS whole_network FROM trip_runs) run
)
GROUP BY 1, 2, 3
