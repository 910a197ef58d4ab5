-- uses: _payouts
SELECT *,
       sum(earnings) OVER (PARTITION BY courier_account ORDER BY month)::BIGINT AS earnings_to_date,
       rank() OVER (PARTITION BY month ORDER BY earnings DESC) AS position
FROM (
    SELECT lower(courier_account) AS courier_account,
           date_trunc('month', created_at)::DATE AS month,
           count(*) AS deliveries, sum(courier_payout)::BIGINT AS earnings
    FROM _payouts JOIN shop_orders o ON o.id = order_id
    WHERE o.status = 'COMPLETE' AND courier_account IS NOT NULL
    GROUP BY 1, 2
)
