-- uses: scored
SELECT model_name, dataset_id, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(e) AS mean_error, avg((e < 0)::INT) AS overestimate_share
FROM scored GROUP BY ALL
