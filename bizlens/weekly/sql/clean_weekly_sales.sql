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
SELECT * FROM c
