-- uses: _payouts
SELECT order_id, settled_at, amount, courier_payout, owner_payout, residual
FROM (SELECT order_id, arg_min(changed_at, change_id) AS settled_at FROM status_changes
      WHERE new_status = 'COMPLETE' GROUP BY order_id)
JOIN _payouts USING (order_id)
