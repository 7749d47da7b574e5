SELECT * FROM messages WHERE valid_until > created + INTERVAL 1 HOUR
