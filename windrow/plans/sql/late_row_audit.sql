WITH loads AS (
    SELECT *, loaded_at::DATE AS load_date,
           min(loaded_at::DATE) OVER (PARTITION BY valid_time, latitude, longitude) AS first_date
    FROM stored
), marks AS (
    SELECT load_date, (SELECT max(valid_time) FROM loads e WHERE e.load_date < d.load_date) AS mark
    FROM (SELECT DISTINCT load_date FROM loads) d
)
SELECT load_date, mark, count(*) AS loaded_rows, count(*) FILTER (valid_time <= mark) AS late_rows,
       count(DISTINCT (valid_time, latitude, longitude))
           FILTER (valid_time <= mark AND first_date = load_date) AS lost_readings,
       max(date_sub('hour', valid_time, mark)) FILTER (valid_time <= mark) AS max_late_hours
FROM loads JOIN marks USING (load_date) GROUP BY load_date, mark
