-- uses: _payouts
SELECT order_id, courier_account, amount, courier_payout, owner_payout, residual
FROM _payouts JOIN shop_orders o ON o.id = order_id
WHERE o.status = 'COMPLETE'
