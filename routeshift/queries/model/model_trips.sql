-- uses: model_services
SELECT route_id, day_of_week AS service_id, trip_id, trip_headsign, direction_id, source,
       trips.service_id AS service_id_original
FROM trips JOIN model_services USING (service_id)
UNION ALL
SELECT route_id, 'weekday', trip_id, trip_headsign, direction_id,
       if(service_id LIKE '%-1%', 'revised', 'legacy'), service_id
FROM trips
SEMI JOIN forced_trips ON representative_trip_id = trip_id
ANTI JOIN model_services USING (service_id)
WHERE route_id SIMILAR TO '30[1-4](-1)?'
