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
, n(weeks) AS (VALUES (4), (12)),
p AS (
  SELECT CAST(weeks AS INTEGER) AS weeks, 'before' AS period, DATE '2020-06-15' - 7 * weeks AS lo, DATE '2020-06-15' - 1 AS hi FROM n
  UNION ALL
  SELECT CAST(weeks AS INTEGER), 'after', DATE '2020-06-15', DATE '2020-06-15' + 7 * weeks - 1 FROM n
),
tagged AS (SELECT p.weeks, p.period, c.* FROM c JOIN p ON c.week_date BETWEEN p.lo AND p.hi),
s AS (SELECT weeks, sum(sales) FILTER (WHERE period = 'before') AS b, sum(sales) FILTER (WHERE period = 'after') AS a FROM tagged GROUP BY 1),
x AS (SELECT CAST(n.weeks AS INTEGER) AS weeks, coalesce(s.b, 0) AS b, coalesce(s.a, 0) AS a FROM n LEFT JOIN s ON s.weeks = n.weeks)
SELECT weeks, b::BIGINT AS before_sales, a::BIGINT AS after_sales, (a - b)::BIGINT AS growth, CaSE WHEN b <> 0 THEN CaST(CaST(sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) aS DOUbLE) / 100 aS DECIMaL(7,2)) END AS percentage_growth FROM x
