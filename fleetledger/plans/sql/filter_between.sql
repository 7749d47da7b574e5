SELECT * FROM worker_history WHERE ts BETWEEN TIMESTAMP '2025-02-22' AND TIMESTAMP '2025-03-01'
