-- Monthly customer report with the favourite category per month (DuckDB dialect), used to check the Spark plan.
-- Fee and mean are rounded half away from zero with exact integer arithmetic.
WITH lines AS (
    SELECT f.customer_id, f.craftsman_id, p.product_type, p.product_price, f.order_status,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
    JOIN d_customer u ON u.customer_id = f.customer_id
    WHERE f.order_created_date IS NOT NULL
),
m AS (
    SELECT customer_id, report_period,
           sum(product_price) AS money,
           count(product_price) AS priced,
           count(*) AS count_order,
           quantile_cont(days, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM lines GROUP BY customer_id, report_period
),
cat AS (
    SELECT customer_id, report_period, product_type,
           row_number() OVER (PARTITION BY customer_id, report_period
                              ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM lines GROUP BY customer_id, report_period, product_type
),
craft AS (
    SELECT customer_id, craftsman_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id ASC) AS rn
    FROM lines GROUP BY customer_id, craftsman_id
)
SELECT m.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
       CAST(m.money AS DECIMAL(15,2)) AS customer_money,
       CAST(sign(m.money) * floor(abs(m.money) * 0.1 + 0.5) AS BIGINT) AS platform_money,
       m.count_order,
       CAST(CASE WHEN m.priced > 0 THEN
            CAST(sign(m.money) * ((2 * CAST(abs(m.money) * 100 AS HUGEINT) + m.priced) // (2 * m.priced)) AS DECIMAL(38,0)) * 0.01
       END AS DECIMAL(10,2)) AS avg_price_order,
       CAST(round(m.med, 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       cat.product_type AS top_product_category,
       craft.craftsman_id AS top_craftsman_id,
       m.count_order_created, m.count_order_in_progress, m.count_order_delivery,
       m.count_order_done, m.count_order_not_done,
       m.report_period
FROM m
JOIN cat ON cat.customer_id = m.customer_id AND cat.report_period = m.report_period AND cat.rn = 1
JOIN craft ON craft.customer_id = m.customer_id AND craft.rn = 1
JOIN d_customer u ON u.customer_id = m.customer_id
