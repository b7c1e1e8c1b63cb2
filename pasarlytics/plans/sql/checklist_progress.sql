WITH cat AS (SELECT * FROM (VALUES
  ('At Risk', 'Reactivation Voucher 20%', 0), ('At Risk', 'Product Update', 1), ('At Risk', 'Personalized Product Recommendation', 2),
  ('Loyal Customers', 'Retention Voucher 10%', 0), ('Loyal Customers', 'Post-purchase Feedback', 1),
  ('Loyal Customers', 'Co-creation Engagement', 2), ('Loyal Customers', 'Restock & New Product Notification', 3),
  ('Loyal Customers', 'Personalized Product Recommendation', 4)) t(segment, action, pos)),
saves AS (SELECT DISTINCT ts, segment, "user" FROM checklist_actions ORDER BY ts DESC, segment, "user" LIMIT 20),
done AS (SELECT DISTINCT a.ts, a.segment, a."user", a.action, coalesce(c.pos, 1000000) AS pos
         FROM checklist_actions a LEFT JOIN cat c ON a.segment = c.segment AND a.action = c.action WHERE a.done)
SELECT s.ts, s.segment, s."user",
       coalesce(string_agg(d.action, ', ' ORDER BY d.pos, d.action), 'Belum ada') AS completed,
       CAST(count(d.action) AS INTEGER) AS n_actions
FROM saves s LEFT JOIN done d ON s.ts = d.ts AND s.segment = d.segment AND s."user" = d."user"
GROUP BY s.ts, s.segment, s."user"
