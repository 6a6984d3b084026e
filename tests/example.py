"""One day of synthetic network data, small enough to verify by hand. Runs are at 10:00 and 12:00."""

from tests.support import utc_time

SLA_MINUTES = 120

SHEET = [
    ("ALFA", "SIM"),
    (" alfa ", "sim"),
    ("BETA", "SIM"),
    ("BETA", "NÃO"),
    ("GAMA", "S"),
    ("DELTA", "SIM"),
    ("SÃO JOÃO", "SIM"),
    ("ZETA", "NÃO"),
    ("ETA", None),
    (None, "SIM"),
]

OCCURRENCES = [
    (1, "ALFA", "NORTE", "feeder", 100, utc_time("08:00"), None),
    (1, "ALFA", "NORTE", "feeder", 100, utc_time("08:00"), None),
    (2, " alfa", "NORTE", "local", 5, utc_time("11:00"), None),
    (3, "BETA", "NORTE", "feeder", 40, utc_time("10:00"), None),
    (4, "BETA", "NORTE", "local", 7, utc_time("09:00"), utc_time("12:00")),
    (5, "GAMA", "SUL", "local", 3, utc_time("09:30"), utc_time("11:00")),
    (6, "DELTA", "SUL", "feeder", None, utc_time("11:58:59"), None),
    (7, "São João", None, "local", 12, utc_time("07:00"), utc_time("11:00")),
    (8, "SÃO JOÃO", None, "local", 9, utc_time("11:30"), utc_time("13:00")),
    (9, "ZETA", "SUL", "local", 1, utc_time("09:00"), None),
    (10, "ETA", "SUL", "local", 1, utc_time("09:00"), None),
    (11, "OMEGA", "SUL", "local", 1, utc_time("09:00"), None),
    (12, None, "SUL", "local", 1, utc_time("09:00"), None),
    (13, "ALFA", "NORTE", "local", 50, utc_time("10:30"), utc_time("11:30")),
]

# regional, asset_group, previous_count, current_count, delta, trend, impact, breached
EXPECTED_COMPARISON = [
    (None, "SÃO JOÃO", 1, 1, 0, "same", 9, 0),
    ("NORTE", "ALFA", 1, 2, 1, "up", 105, 1),
    ("NORTE", "BETA", 2, 1, -1, "down", 40, 0),
    ("SUL", "DELTA", 0, 1, 1, "new", None, 0),
    ("SUL", "GAMA", 1, 0, -1, "cleared", None, None),
]
