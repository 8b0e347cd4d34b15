SELECT c.year, c.quarter_of_year, c.month,
  CAST(sign(sum(p.amount)) * ((CAST(abs(sum(p.amount)) AS HUGEINT) * 20000 + count(p.amount))
       // nullif(2 * count(p.amount), 0)) * 0.0001 AS DECIMAL(14, 4)) AS avg_amount,
  CAST(sum(p.amount) AS DECIMAL(20, 0)) AS sum_amount
FROM fact_payments p JOIN calendar c ON p.date = c.date
GROUP BY c.year, c.quarter_of_year, c.month ORDER BY 1, 2, 3
