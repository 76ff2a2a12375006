-- uses: scores
SELECT run_id, feature, n_methods
FROM scores
JOIN (SELECT run_id, count(DISTINCT method_name)::INT AS n_methods FROM scores GROUP BY ALL) USING (run_id)
WHERE place <= 10
GROUP BY ALL HAVING count(*) = n_methods
