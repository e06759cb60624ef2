WITH inc AS (
  SELECT change_id, new_tenant.tenant_id AS tenant_id, new_tenant.user_id AS user_id, new_tenant.name AS name, new_tenant.room AS room,
    new_tenant.property_name AS property_name, new_tenant.move_out_date AS move_out_date
  FROM row_changes WHERE table_name = 'tenants' AND op = 'insert' AND new_tenant.tenant_id IS NOT NULL
), first_inc AS (SELECT * FROM inc QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY change_id) = 1)
SELECT * FROM tenants UNION ALL
SELECT tenant_id, user_id, name, room, property_name, NULL::DATE AS move_in_date, move_out_date, NULL::TIMESTAMPTZ AS created_at
FROM first_inc WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants)
