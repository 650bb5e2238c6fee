"""Multi-step batch jobs that read and write persisted tables; the entry points for a scheduler."""
