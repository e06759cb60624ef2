WITH up AS (
  SELECT new_tenant.* FROM row_changes WHERE table_name = 'tenants' AND op = 'update' AND new_tenant.tenant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY new_tenant.tenant_id ORDER BY change_id DESC) = 1)
SELECT t.tenant_id, CASE WHEN u.tenant_id IS NULL THEN t.user_id ELSE u.user_id END AS user_id,
  CASE WHEN u.tenant_id IS NULL THEN t.name ELSE u.name END AS name, CASE WHEN u.tenant_id IS NULL THEN t.room ELSE u.room END AS room,
  CASE WHEN u.tenant_id IS NULL THEN t.property_name ELSE u.property_name END AS property_name, t.move_in_date,
  CASE WHEN u.tenant_id IS NULL THEN t.move_out_date ELSE u.move_out_date END AS move_out_date, t.created_at
FROM tenants t LEFT JOIN up u ON u.tenant_id = t.tenant_id
