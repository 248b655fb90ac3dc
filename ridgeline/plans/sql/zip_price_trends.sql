WITH latest AS (
  SELECT * FROM home_sales
  QUALIFY row_number() OVER (PARTITION BY document_number ORDER BY street_number DESC NULLS LAST, direction_one DESC NULLS LAST,
    street DESC NULLS LAST, street_type DESC NULLS LAST, direction_two DESC NULLS LAST, suite DESC NULLS LAST, city DESC NULLS LAST,
    state DESC NULLS LAST, zip DESC NULLS LAST, sale_date DESC NULLS LAST, recorded_date DESC NULLS LAST,
    sale_price DESC NULLS LAST, deed_type DESC NULLS LAST) = 1),
monthly AS (
  SELECT left(CASE WHEN regexp_full_match(zip, '[0-9]{1,4}') THEN lpad(zip, 5, '0') ELSE zip END, 5) AS zip5,
    CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n_sales, median(CAST(sale_price AS DOUBLE)) AS median_price
  FROM latest WHERE sale_date IS NOT NULL AND sale_price > 0 AND trim(zip) <> '' GROUP BY 1, 2)
SELECT m.*, m.median_price / y.median_price AS year_ratio
FROM monthly m LEFT JOIN monthly y ON y.zip5 = m.zip5 AND y.month = m.month - INTERVAL 1 YEAR
