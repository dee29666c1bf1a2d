-- Display texts of the dashboard figures.
WITH s AS (
WITH n AS (
    SELECT *,
        regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey,
        CASE
            WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(event_date, '[0-9]{8}')
                THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE)
        END AS d0
    FROM notifications
),
e AS (
    SELECT *, CASE WHEN year(d0) BETWEEN 1678 AND 2261 THEN d0 END AS day,
        CASE WHEN year(d0) BETWEEN 1678 AND 2261 THEN d0 + CAST((7 - isodow(d0)) % 7 AS INTEGER) END AS week
    FROM n
),
r AS (SELECT ckey AS location, week FROM e WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023 AND ckey IN (SELECT location FROM locations WHERE district = 'DS07')),
cnt AS (
    SELECT location, week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY location, week
),
span AS (
    SELECT location, min(week) AS lo, max(week) AS hi FROM cnt GROUP BY location
),
cal AS (
    SELECT location, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
dense_place AS (
    SELECT cal.location, cal.week, coalesce(cnt.cases, 0) AS cases
    FROM cal LEFT JOIN cnt USING (location, week)
),
whole_cnt AS (SELECT week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY week),
whole_span AS (SELECT min(week) AS lo, max(week) AS hi FROM whole_cnt),
whole_cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM whole_span WHERE lo IS NOT NULL),
dense_whole AS (SELECT whole_cal.week, coalesce(whole_cnt.cases, 0) AS cases FROM whole_cal LEFT JOIN whole_cnt USING (week)),
tot AS (SELECT location, count(*) AS total_reports FROM r GROUP BY location),
st AS (
    SELECT location, count(*) AS weeks, count(*) FILTER (WHERE cases = 0) AS empty_weeks,
        avg(cases) AS weekly_mean, max(cases) AS peak, arg_min(week, (-cases, week)) AS peak_week
    FROM dense_place GROUP BY location
)
SELECT tot.location, tot.total_reports, coalesce(st.weeks, 0) AS weeks, coalesce(st.empty_weeks, 0) AS empty_weeks,
    st.weekly_mean, st.peak, st.peak_week
FROM tot LEFT JOIN st USING (location)
UNION ALL
SELECT NULL AS location, (SELECT count(*) FROM r) AS total_reports, count(*) AS weeks,
    count(*) FILTER (WHERE cases = 0) AS empty_weeks, avg(cases) AS weekly_mean, max(cases) AS peak,
    arg_min(week, (-cases, week)) AS peak_week
FROM dense_whole
)
SELECT location,
    replace(format('{:,}', total_reports), ',', '.') AS total_label,
    CAST(peak AS VARCHAR) AS peak_label,
    strftime(peak_week, '%d/%m/%Y') AS peak_week_label,
    format('{:.1f}', weekly_mean) AS mean_label,
    ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month(peak_week)] AS month_name
FROM s
