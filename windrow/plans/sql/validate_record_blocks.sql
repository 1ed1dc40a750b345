SELECT block_id, count(*) AS line_count, count(*) - count(moment) AS bad_times,
       min(line_no) FILTER (moment IS NULL) AS first_bad_line, count(*) = count(moment) AS accepted,
       min(moment) AS first_time, max(moment) AS last_time
FROM records GROUP BY block_id
