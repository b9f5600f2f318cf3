-- One headline row per weekly run date: the weekly report evaluated at each of them.
SELECT * FROM {weekly_report 2026-03-25}
UNION ALL SELECT * FROM {weekly_report 2026-04-01}
UNION ALL SELECT * FROM {weekly_report 2026-04-08}
UNION ALL SELECT * FROM {weekly_report 2026-04-15}
