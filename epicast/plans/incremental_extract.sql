-- Watched district's dengue rows of every file year, location cleaned.
WITH n AS (SELECT *, regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey FROM notifications WHERE disease = 'DENG')
SELECT notif_no, disease, year, event_date, epi_week, onset_date, ckey AS location, sex, age_years, final_class, received_at, notes FROM n WHERE ckey IN (SELECT location FROM locations WHERE district = 'DS07')
