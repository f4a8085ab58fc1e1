-- log: gateway_log
SELECT * FROM events
