"""Multi-step plans: the daily load over runs, with its run store."""
