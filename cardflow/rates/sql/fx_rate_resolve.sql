SELECT lookup_id, looked_up_at, rate, source FROM resolved_rates
