WITH periods(grain, role, s, e) AS (VALUES
  ('day', 'current', DATE '2026-06-10', DATE '2026-06-10'), ('day', 'previous', DATE '2026-06-09', DATE '2026-06-09'),
  ('day', 'yoy', DATE '2025-06-10', DATE '2025-06-10'),
  ('week', 'current', DATE '2026-06-08', DATE '2026-06-14'), ('week', 'previous', DATE '2026-06-01', DATE '2026-06-07'),
  ('week', 'yoy', DATE '2025-06-08', DATE '2025-06-14'),
  ('month', 'current', DATE '2026-06-01', DATE '2026-06-30'), ('month', 'previous', DATE '2026-05-01', DATE '2026-05-31'),
  ('month', 'yoy', DATE '2025-06-01', DATE '2025-06-30')),
tagged AS (SELECT p.grain, p.role, f.*, CAST(f.date AS DATE) AS day FROM fact_rows f JOIN periods p ON CAST(f.date AS DATE) BETWEEN p.s AND p.e),cov AS (
  SELECT p.grain, p.s AS period_start, p.e AS period_end, CAST(p.e - p.s + 1 AS INTEGER) AS expected_days,
         (SELECT count(DISTINCT day) FROM tagged t WHERE t.grain = p.grain AND t.role = 'current') AS covered_days
  FROM periods p WHERE p.role = 'current')
SELECT *, expected_days - covered_days AS missing_days, expected_days - covered_days = 0 AS is_complete FROM cov
