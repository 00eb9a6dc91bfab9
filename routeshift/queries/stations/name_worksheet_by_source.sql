-- uses: stations_by_source, multiplatform_codes
SELECT source, stop_code, stop_id_normalized, stop_name_normalized, '' AS stop_name_corrected
FROM stations_by_source SEMI JOIN multiplatform_codes USING (stop_code)
