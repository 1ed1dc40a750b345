SELECT block_id, line_no,
       CASE WHEN coalesce(valid_time, '') = '' THEN 'no_time' WHEN moment IS NULL THEN 'bad_time'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point' END AS reason,
       valid_time, latitude, longitude
FROM records WHERE reason IS NOT NULL
