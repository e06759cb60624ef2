SELECT t.user_id, t.property_name, count(*) AS tenants,
  count(*) FILTER (WHERE (t.move_in_date IS NULL OR t.move_in_date <= DATE '2025-07-01') AND (t.move_out_date IS NULL OR t.move_out_date > DATE '2025-07-01')) AS occupied,
  coalesce(sum(u.units), 0)::DECIMAL(22,2) AS units_30d
FROM tenants t LEFT JOIN (SELECT tenant_id, sum(units) AS units FROM bills WHERE bill_date > DATE '2025-07-01' - 30 AND bill_date <= DATE '2025-07-01' GROUP BY tenant_id) u
  ON u.tenant_id = t.tenant_id
GROUP BY t.user_id, t.property_name
