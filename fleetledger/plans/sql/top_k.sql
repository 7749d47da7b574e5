SELECT * FROM worker_history ORDER BY ts DESC, id DESC LIMIT 100
