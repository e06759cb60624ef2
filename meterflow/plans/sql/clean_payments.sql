SELECT p.payment_id, p.user_id, p.bill_id, p.paid_on, p.amount,
  CASE WHEN b.bill_id IS NULL THEN 'unknown_bill' WHEN b.user_id = p.user_id THEN 'ok' ELSE 'owner_mismatch' END AS status,
  CASE WHEN b.bill_id IS NULL THEN NULL ELSE p.paid_on < b.bill_date END AS early
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN bills b ON b.bill_id = p.bill_id
