SELECT tenant_id, user_id, name, room, coalesce(property_name, 'My Property') AS property_name, move_in_date, move_out_date, created_at FROM tenants
