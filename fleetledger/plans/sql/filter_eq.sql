SELECT * FROM worker_history WHERE status = 'alive' AND lstatus = 'leader'
