, p AS (
  SELECT amount AS raw,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(amount) AS DECIMAL(18, 2)) END AS cents,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN round(TRY_CAST(trim(amount) AS DECIMAL(18, 4)), 0) END AS whole
  FROM payments
)
SELECT CASE WHEN raw IS NULL THEN 'null' WHEN cents IS NULL THEN 'unparsed'
            WHEN cents < 0 THEN 'negative' ELSE 'positive' END AS form,
  count(*) AS rows, CAST(sum(cents) AS DECIMAL(20, 2)) AS raw_total, CAST(sum(whole) AS DECIMAL(20, 0)) AS rounded_total
FROM p GROUP BY 1
