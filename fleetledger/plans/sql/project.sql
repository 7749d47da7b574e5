SELECT id, uuid AS job, enabled <> 0 AS enabled, length(config)::INTEGER AS config_length FROM jobs
