"""Fixed clock and parameters the scheduled jobs run with by default."""

# Wall-clock time at which status-dependent jobs are evaluated.
AS_OF = "2026-01-15 12:00:00"
TODAY = AS_OF[:10]

# Retention cutoff of the contest purge job.
PURGE_CUTOFF = "2025-04-01 00:00:00"

# Number of rounds the round generator creates per contest.
ROUND_COUNT = 5
