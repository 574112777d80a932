"""Query plans over the tables: dashboard reports, checks, jobs and upkeep."""
