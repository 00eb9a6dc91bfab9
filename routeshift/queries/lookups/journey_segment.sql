-- uses: uncoded_visits
SELECT * FROM uncoded_visits JOIN stop_times USING (trip_id) WHERE stop_sequence BETWEEN 61 AND 65
