WITH rows AS (
  SELECT 'bills' AS source, bill_id AS row_id, user_id, tenant_id FROM bills
  UNION ALL
  SELECT 'meter_readings' AS source, reading_id AS row_id, user_id, tenant_id FROM (SELECT DISTINCT * FROM meter_readings)
)
SELECT r.source, r.row_id, r.user_id, r.tenant_id,
  CASE WHEN t.tenant_id IS NULL THEN 'unknown_tenant' ELSE 'owner_mismatch' END AS problem
FROM rows r LEFT JOIN tenants t ON t.tenant_id = r.tenant_id
WHERE t.tenant_id IS NULL OR t.user_id IS DISTINCT FROM r.user_id
