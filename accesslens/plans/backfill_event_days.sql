SELECT * FROM stored WHERE ts IS NULL OR ts < TIMESTAMP '2026-11-02'
UNION ALL
SELECT * FROM events WHERE ts >= TIMESTAMP '2026-11-02'
