-- The default study's sample dates with their labels.
SELECT friday + later AS day, day_of_week, source
FROM (
    SELECT *, unnest([0, 1, 2]) AS later, unnest(['weekday', 'saturday', 'sunday']) AS day_of_week
    FROM (VALUES (DATE '2025-04-11', 'legacy'), (DATE '2025-05-09', 'revised')) AS weekends(friday, source)
)
