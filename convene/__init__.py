"""convene: Spark jobs for running conventions and contests.

Reports, joins, business rules, integrity audits and live feeds over the
tables of an event-operations system (contests, entries, payments,
venues, lodging, sponsorship, judging), expressed as DataFrame plans so that
Catalyst and AQE choose the physical strategy.
"""

__all__ = ["schema", "sources", "functions", "operators", "plans", "streaming"]
