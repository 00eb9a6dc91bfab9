-- uses: similar_stop_pairs, match_stops_across_sources
SELECT match_kind,
       row_number() OVER (PARTITION BY match_kind
                          ORDER BY -similarity, distance, id1, id2, source1, source2)::INT AS match_rank,
       * EXCLUDE (match_kind)
FROM (
    SELECT 'across' AS match_kind, * FROM match_stops_across_sources
    UNION ALL BY NAME
    SELECT 'within' AS match_kind, * FROM similar_stop_pairs
)
QUALIFY match_rank <= 100
