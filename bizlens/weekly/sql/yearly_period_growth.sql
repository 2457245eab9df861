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
, y(year) AS (VALUES (2018), (2019), (2020)),
p AS (
  SELECT CAST(year AS INTEGER) AS year, 'before' AS period, make_date(year, 6, 15) - 84 AS lo, make_date(year, 6, 15) - 1 AS hi FROM y
  UNION ALL
  SELECT CAST(year AS INTEGER), 'after', make_date(year, 6, 15), make_date(year, 6, 15) + 83 FROM y
),
tagged AS (SELECT p.year, p.period, c.* FROM c JOIN p ON c.week_date BETWEEN p.lo AND p.hi),
s AS (SELECT year, sum(sales) FILTER (WHERE period = 'before') AS b, sum(sales) FILTER (WHERE period = 'after') AS a FROM tagged GROUP BY 1),
x AS (SELECT CAST(y.year AS INTEGER) AS year, coalesce(s.b, 0) AS b, coalesce(s.a, 0) AS a FROM y LEFT JOIN s ON s.year = y.year)
SELECT year, (a - b)::BIGINT AS sales_growth, CaSE WHEN b <> 0 THEN CaST(CaST(sign(a - b) * ((2 * abs(a - b) * 10000 + b) // (2 * b)) aS DOUbLE) / 100 aS DECIMaL(7,2)) END AS sales_growth_percentage FROM x
