"""Multi-step jobs: the daily batch, incremental upkeep, backfills, keyed tables, SQL steps."""
