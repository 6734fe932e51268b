-- Every day from the first grant to the last.
WITH days AS (
    SELECT min(granted_on)
           + CAST(unnest(generate_series(0, max(granted_on) - min(granted_on))) AS INTEGER) AS d
    FROM (SELECT granted_on FROM aid_records UNION ALL SELECT granted_on FROM mart_aid)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS calendar_date,
       CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
       CAST(month(d) AS INTEGER) AS calendar_month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS iso_weekday
FROM days
