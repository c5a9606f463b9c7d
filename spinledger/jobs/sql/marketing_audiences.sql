WITH overall AS (
    SELECT count(*) AS n_buyers, sum(billed) AS all_billed, sum(tenure) AS all_tenure,
           max(last_purchase) AS latest
    FROM buyer
), market AS (
    SELECT billing_country AS country,
           coalesce(sum(total) FILTER (age < 12), 0)
               > coalesce(sum(total) FILTER (age BETWEEN 12 AND 23), 0) AS growing
    FROM (SELECT *, date_diff('month', invoice_date, latest) AS age FROM invoice, overall)
    GROUP BY billing_country
), wealth AS (
    SELECT country, income < median(income) OVER () AS poorer
    FROM country_indicator
    WHERE isfinite(income)
), unwilling AS (
    SELECT DISTINCT customer_id, true AS unsubscribed FROM reaction WHERE kind = 'unsubscribe'
), judged AS (
    SELECT customer_id, country, billed, growing, poorer, unsubscribed,
           last_purchase <= latest - to_months(3) AS lapsed,
           billed * n_buyers > all_billed AND tenure * n_buyers <= all_tenure AS promising
    FROM (SELECT * FROM buyer, overall)
    JOIN store_customer USING (customer_id)
    LEFT JOIN market USING (country)
    LEFT JOIN wealth USING (country)
    LEFT JOIN unwilling USING (customer_id)
)
SELECT audience, customer_id, country, billed::DOUBLE AS billed,
       unsubscribed IS NOT NULL AS suppressed
FROM judged, (VALUES ('loyalty'), ('stagnant_market'), ('lower_income')) AS listed(audience)
WHERE CASE audience
          WHEN 'loyalty' THEN promising
          WHEN 'stagnant_market' THEN lapsed AND country IS NOT NULL AND growing IS NOT TRUE
          ELSE lapsed AND poorer
      END
