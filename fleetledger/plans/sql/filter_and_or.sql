SELECT * FROM workers WHERE status = 'closing' OR lstatus = 'candidate' OR (status = 'dead' AND lstatus = 'leader')
