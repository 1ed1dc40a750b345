SELECT lead_hours, count(*) AS pairs, sqrt(avg((a.u10 - b.u10) ^ 2 + (a.v10 - b.v10) ^ 2)) AS rmse,
       avg(abs(a.u10 - b.u10) + abs(a.v10 - b.v10)) AS mae
FROM (SELECT *, unnest(range(1, 13))::INT AS lead_hours FROM winds) a
JOIN winds b ON b.valid_time = a.valid_time + to_hours(lead_hours)
            AND b.latitude = a.latitude AND b.longitude = a.longitude
GROUP BY lead_hours
