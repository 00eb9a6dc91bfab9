SELECT *
FROM stop_versions own
WHERE stop_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stop_versions other
                  WHERE other.stop_name = own.stop_name AND other.source <> own.source)
