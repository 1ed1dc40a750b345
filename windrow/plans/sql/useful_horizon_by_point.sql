SELECT latitude, longitude, count(*)::INT AS scored_steps,
       (count(*) FILTER (gain > 0))::INT AS winning_steps,
       min(step) FILTER (gain > 0) AS first_win, max(step) FILTER (gain > 0) AS last_win,
       first(step ORDER BY gain DESC, step) AS best_step, max(gain) AS best_gain
FROM (SELECT latitude, longitude, step,
             round(sqrt(avg(persist_error)) - sqrt(avg(error)), 9) AS gain
      FROM paired WHERE model_name = 'tuned' AND persist_error IS NOT NULL GROUP BY ALL)
GROUP BY latitude, longitude
