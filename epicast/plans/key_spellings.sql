-- Raw dengue place-key spellings with clean form, known flag and frequency.
WITH s AS (SELECT location AS raw_key, count(*) AS rows FROM notifications WHERE disease = 'DENG' GROUP BY 1)
SELECT raw_key,
    regexp_replace(raw_key, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS clean_key,
    coalesce(regexp_replace(raw_key, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN (SELECT location FROM locations), false) AS known,
    rows
FROM s
