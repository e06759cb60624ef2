WITH RECURSIVE e AS (
  SELECT DISTINCT entry_id, user_id, kind, query_limit, ts, ingested_at FROM quota_ledger
), o AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.user_id ORDER BY ts, entry_id) AS rn, s.ai_assistant_queries_used AS opening
  FROM e LEFT JOIN user_settings s ON s.user_id = e.user_id
), f(user_id, rn, entry_id, kind, allowed, balance) AS (
  SELECT DISTINCT user_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::BOOLEAN, opening FROM o
  UNION ALL
  SELECT o.user_id, o.rn, o.entry_id, o.kind,
    CASE WHEN o.kind = 'consume' THEN coalesce(f.balance IS NOT NULL AND o.query_limit IS NOT NULL AND f.balance < o.query_limit, false) END,
    CASE WHEN f.balance IS NULL THEN NULL
         WHEN o.kind = 'consume' THEN CASE WHEN o.query_limit IS NOT NULL AND f.balance < o.query_limit THEN f.balance + 1 ELSE f.balance END
         WHEN o.kind = 'refund' THEN greatest(0, f.balance - 1)
         WHEN o.kind = 'increment' THEN f.balance + 1
         ELSE f.balance END
  FROM f JOIN o ON o.user_id = f.user_id AND o.rn = f.rn + 1
)
SELECT entry_id, user_id, kind, allowed, balance::INTEGER AS balance FROM f WHERE rn > 0
