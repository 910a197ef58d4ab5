"""Fulfilment: payments, pickups, deliveries, payouts and their lead times."""
