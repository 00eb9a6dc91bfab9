-- uses: uncoded_visits
SELECT * FROM uncoded_visits JOIN trips USING (trip_id)
