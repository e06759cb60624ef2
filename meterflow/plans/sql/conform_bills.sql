SELECT bill_id, user_id, tenant_id, bill_date, units, fixed_charge, tax_percent, 0::DECIMAL(10,2) AS tax_amount, pump, slab, notes, created_at FROM bills
