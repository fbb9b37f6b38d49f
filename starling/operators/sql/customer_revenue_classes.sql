-- Customers by total spend with running totals and revenue classes A, B and C.
WITH trimmed AS (
  SELECT customer_id, item_id, amount,
         regexp_replace(amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM customer_orders
), pieces AS (
  SELECT *,
         regexp_extract(t, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 2) AS i,
         regexp_extract(t, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 3) AS f,
         regexp_extract(t, '^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$', 4) AS e
  FROM trimmed
), parsed AS (
  SELECT customer_id, item_id, amount,
         CASE WHEN regexp_full_match(t, '([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?')
                   AND length(i || f) > 0
                   AND (e = '' OR try_cast(e AS INTEGER) IS NOT NULL)
                   AND (CASE WHEN rtrim(i || f, '0') = '' THEN 0
                             ELSE length(f) - coalesce(try_cast(nullif(e, '') AS INTEGER), 0)
                                  - (length(i || f) - length(rtrim(i || f, '0'))) END) <= 2
              THEN try_cast(t AS DECIMAL(18,2)) END AS amount_value
  FROM pieces
), totals AS (
  SELECT customer_id, CAST(sum(amount_value) AS DECIMAL(28,2)) AS total
  FROM parsed
  WHERE amount_value IS NOT NULL
  GROUP BY customer_id
), running AS (
  SELECT row_number() OVER down AS rank, customer_id, total,
    CAST(sum(total) OVER down AS DECIMAL(38,2)) AS running_total, sum(total) OVER () AS revenue
  FROM totals WINDOW down AS (ORDER BY total DESC, customer_id))
SELECT rank, customer_id, total, running_total,
  CASE WHEN revenue <= 0 THEN 'C' WHEN running_total - total < revenue * 0.8 THEN 'A'
       WHEN running_total - total < revenue * 0.95 THEN 'B' ELSE 'C' END AS class
FROM running
