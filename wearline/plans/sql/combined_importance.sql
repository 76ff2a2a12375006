-- uses: scores
SELECT *, row_number() OVER (run ORDER BY combined_score DESC, feature)::INT AS place,
       place <= 10 AS is_top,
       combined_score > avg(combined_score) OVER run AND combined_score > min(combined_score) OVER run
           AS is_dominant
FROM (SELECT run_id, feature, count(*)::INT AS n_methods, avg(score) AS combined_score FROM scores GROUP BY ALL)
WINDOW run AS (PARTITION BY run_id)
