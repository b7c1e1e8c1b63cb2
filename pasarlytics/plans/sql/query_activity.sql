SELECT ts, "user", role, action, detail FROM activity_log
WHERE "user" = 'staff' AND ts >= TIMESTAMP '2024-10-01' AND ts < TIMESTAMP '2025-01-01'
