SELECT day, CAST(isodow(day) AS INTEGER) AS weekday, isodow(day) >= 6 AS is_weekend,
       dayofmonth(day) <= 3 AS is_month_start, dayofmonth(day) >= 25 AS is_month_end,
       CASE strftime(day, '%m-%d') WHEN '01-01' THEN 'new_year' WHEN '02-14' THEN 'valentines_day'
            WHEN '03-08' THEN 'womens_day' WHEN '05-01' THEN 'labour_day' WHEN '06-01' THEN 'childrens_day'
            WHEN '10-01' THEN 'national_day' WHEN '11-11' THEN 'double_11' WHEN '12-12' THEN 'double_12'
            WHEN '12-25' THEN 'christmas' END AS holiday
FROM (SELECT DISTINCT CAST(date AS DATE) AS day FROM fact_rows)
