SELECT t.tenant_id, t.user_id, r.last_read_on, (DATE '2025-07-01' - r.last_read_on)::INTEGER AS days_since
FROM tenants t LEFT JOIN (SELECT tenant_id, max(read_on) AS last_read_on FROM meter_readings WHERE reading IS NOT NULL AND read_on <= DATE '2025-07-01' GROUP BY tenant_id) r
  ON r.tenant_id = t.tenant_id
WHERE (t.move_out_date IS NULL OR t.move_out_date > DATE '2025-07-01')
  AND (r.last_read_on IS NULL OR r.last_read_on <= DATE '2025-07-01' - 45)
