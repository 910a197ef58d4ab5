-- uses: order_event_audit
SELECT * FROM order_event_audit
