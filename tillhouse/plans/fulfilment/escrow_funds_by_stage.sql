-- uses: _payouts
SELECT coalesce(strftime(o.created_at, '%Y-%m'), 'unknown') AS month,
       CASE WHEN closed THEN 'settled'
            WHEN NOT paid THEN 'unpaid'
            WHEN courier_account IS NULL THEN 'awaiting_courier'
            WHEN regexp_full_match(courier_account, '(0[xX])?0{40}') THEN 'locked'
            ELSE 'in_delivery' END AS stage,
       count(*) AS escrow_count, sum(e.amount)::BIGINT AS amount,
       sum(CASE WHEN closed THEN residual WHEN paid THEN e.amount ELSE 0 END)::BIGINT AS held
FROM _payouts e LEFT JOIN shop_orders o ON o.id = order_id
GROUP BY 1, 2
