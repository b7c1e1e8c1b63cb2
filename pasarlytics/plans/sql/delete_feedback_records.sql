SELECT * FROM feedback WHERE NOT (recorded_by = 'admin.cs' AND date < DATE '2024-08-01')
