-- uses: dated_exceptions, sample_days
SELECT e.*, d.day_of_week, d.source
FROM dated_exceptions e JOIN sample_days d ON d.day = e.date
