-- Order rows with a valid amount, as exact decimals.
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
)
SELECT customer_id, item_id, amount_value AS amount
FROM parsed
WHERE amount_value IS NOT NULL
