-- uses: running_days, sample_days, model_services
SELECT r.service_id, r.service_date, d.day_of_week, d.source, m.service_id IS NOT NULL AS in_model
FROM running_days r
JOIN sample_days d ON d.day = r.service_date
LEFT JOIN model_services m ON m.service_id = r.service_id AND m.day_of_week = d.day_of_week AND m.source = d.source
