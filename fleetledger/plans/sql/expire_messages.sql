SELECT * FROM messages WHERE valid_until >= TIMESTAMP '2025-03-01'
