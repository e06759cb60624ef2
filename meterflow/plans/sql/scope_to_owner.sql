SELECT * FROM tenants WHERE user_id = 999000000001
