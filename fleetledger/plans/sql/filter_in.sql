SELECT * FROM messages WHERE cmd IN ('stop_topology', 'kill_topology', 'shutdown')
