-- Dengue rows of file years 2019 to 2023, all columns unchanged.
SELECT notif_no, disease, year, event_date, epi_week, onset_date, location, sex, age_years, final_class, received_at, notes FROM notifications WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023
