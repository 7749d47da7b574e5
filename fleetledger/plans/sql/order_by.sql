SELECT * FROM workers ORDER BY status, last_ping DESC, id
