SELECT change_id, table_name, op, rule IN ('service', 'owner') AS allowed, rule FROM (
  SELECT *, CASE WHEN actor_role = 'service_role' THEN 'service'
    WHEN actor_id IS NULL OR actor_role = 'anon' THEN 'anonymous'
    WHEN table_name = 'user_settings' AND op = 'delete' THEN 'settings_delete'
    WHEN (op = 'insert' AND coalesce(new_user_id = actor_id, false))
      OR (op = 'delete' AND coalesce(old_user_id = actor_id, false))
      OR (op = 'update' AND coalesce(old_user_id = actor_id, false) AND coalesce(new_user_id = actor_id, false)) THEN 'owner'
    ELSE 'not_owner' END AS rule
  FROM row_changes)
