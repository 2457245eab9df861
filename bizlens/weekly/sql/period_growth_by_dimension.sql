WITH c AS (
  SELECT CAST(strptime(week_date, '%d/%m/%y') AS DATE) AS week_date,
    CAST(week(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS week_number,
    CAST(month(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS month_number,
    CAST(year(CAST(strptime(week_date, '%d/%m/%y') AS DATE)) AS INTEGER) AS calendar_year,
    region, platform,
    CASE WHEN length(segment) = 2 THEN segment ELSE 'unknown' END AS segment,
    CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
    CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
    customer_type, transactions, sales,
    CASE WHEN transactions > 0 THEN CAST(CAST((200 * sales + transactions) // (2 * transactions) AS DOUBLE) / 100 AS DECIMAL(18,2)) END AS avg_transaction
  FROM (SELECT DISTINCT * FROM weekly_sales)
)
, t AS (
  SELECT *, CASE WHEN week_date BETWEEN DATE '2020-06-15' - 84 AND DATE '2020-06-14' THEN 'before'
                 WHEN week_date BETWEEN DATE '2020-06-15' AND DATE '2020-06-15' + 83 THEN 'after' END AS period
  FROM c
),
l AS (
  SELECT 'region' AS dimension, region AS value, period, sales FROM t WHERE period IS NOT NULL
  UNION ALL SELECT 'platform', platform, period, sales FROM t WHERE period IS NOT NULL
  UNION ALL SELECT 'age_band', age_band, period, sales FROM t WHERE period IS NOT NULL
  UNION ALL SELECT 'demographic', demographic, period, sales FROM t WHERE period IS NOT NULL
  UNION ALL SELECT 'customer_type', customer_type, period, sales FROM t WHERE period IS NOT NULL
),
s AS (SELECT dimension, value, coalesce(sum(sales) FILTER (WHERE period = 'before'), 0) AS b, coalesce(sum(sales) FILTER (WHERE period = 'after'), 0) AS a FROM l GROUP BY 1, 2)
SELECT dimension, value, b::BIGINT AS before_sales, a::BIGINT AS after_sales, CaSE WHEN b <> 0 THEN CaST(CaST(sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) aS DOUbLE) / 100 aS DECIMaL(7,2)) END AS percentage_growth FROM s
