-- uses: _event_replay, _payouts
WITH accepted AS (
    SELECT r.seq, e.ts, p.order_id, e.action, p.amount, courier_payout, owner_payout,
           '0x' || r.customer AS customer,
           '0x' || regexp_replace(lower(r.courier_account), '^0x', '') AS courier
    FROM _event_replay r
    JOIN (SELECT DISTINCT seq, ts, action FROM order_events) e ON e.seq = r.seq
    JOIN _payouts p ON p.order_id = r.id
    WHERE r.message IS NULL AND p.amount > 0
)
SELECT * FROM (
    SELECT seq, ts, order_id, 'payment' AS transfer, customer AS account, amount
    FROM accepted WHERE action = 'pay'
    UNION ALL
    SELECT seq, ts, order_id, 'courier_payout', courier, -courier_payout
    FROM accepted WHERE action = 'deliver'
    UNION ALL
    SELECT seq, ts, order_id, 'owner_payout', NULL, -owner_payout
    FROM accepted WHERE action = 'deliver'
)
WHERE amount <> 0
