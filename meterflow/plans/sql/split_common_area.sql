SELECT c.common_bill_id, c.user_id, t.tenant_id,
  (CASE WHEN t.tenant_id IS NULL THEN (c.amount * 100)::BIGINT
        ELSE (c.amount * 100)::BIGINT // k + CASE WHEN rn <= (c.amount * 100)::BIGINT % k THEN 1 ELSE 0 END END / 100.0)::DECIMAL(10,2) AS share
FROM common_area_bills c
LEFT JOIN (SELECT c2.common_bill_id, t.tenant_id, count(*) OVER (PARTITION BY c2.common_bill_id) AS k,
             row_number() OVER (PARTITION BY c2.common_bill_id ORDER BY t.tenant_id) AS rn
           FROM common_area_bills c2 JOIN tenants t ON t.user_id = c2.user_id AND (t.move_out_date IS NULL OR t.move_out_date > c2.bill_date)) t
  ON t.common_bill_id = c.common_bill_id
