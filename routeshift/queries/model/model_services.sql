-- uses: calendar_labels, sampled_exceptions
SELECT *
FROM (
    SELECT * FROM calendar_labels
    UNION
    SELECT service_id, day_of_week, source FROM sampled_exceptions WHERE exception_type = 1
)
WHERE service_id NOT IN (
    SELECT service_id FROM sampled_exceptions GROUP BY 1 HAVING bool_and(exception_type IS NOT DISTINCT FROM 2))
