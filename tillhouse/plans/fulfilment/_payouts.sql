-- Each escrow with the way in which its amount is split on delivery.
SELECT *, amount // 5 AS courier_payout,
       ((amount - courier_payout)::HUGEINT * 4 // 5)::BIGINT AS owner_payout,
       amount - courier_payout - owner_payout AS residual
FROM escrows
