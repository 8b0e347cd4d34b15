SELECT CAST(floor(time_spent / 60.0) AS BIGINT) AS minute, count(*) AS trips FROM fact_trips GROUP BY 1
