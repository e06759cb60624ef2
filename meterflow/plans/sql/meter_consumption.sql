WITH r AS (SELECT DISTINCT * FROM meter_readings), p AS (
  SELECT r.*, (SELECT r2.reading FROM r r2 WHERE r2.tenant_id = r.tenant_id AND r2.reading IS NOT NULL
      AND (r2.read_on, r2.reading_id) < (r.read_on, r.reading_id) ORDER BY r2.read_on DESC, r2.reading_id DESC LIMIT 1) AS prev
  FROM r)
SELECT reading_id, user_id, tenant_id, read_on,
  CASE WHEN reading IS NOT NULL AND prev IS NOT NULL AND reading >= prev THEN (reading - prev)::DECIMAL(13,2) END AS units,
  CASE WHEN reading IS NULL THEN 'missing_reading' WHEN prev IS NULL THEN 'first_reading' WHEN reading < prev THEN 'meter_reset' END AS reason
FROM p
