"""Default job parameters.

Jobs never read the system clock. The as-of date is always a parameter, so reruns are deterministic.
"""

from datetime import date

AS_OF = date(2024, 8, 31)
RETENTION_MONTHS = 6
SEED = 42
