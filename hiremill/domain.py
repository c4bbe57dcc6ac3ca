"""Domain constants shared across jobs: names, codes and exchange rates."""

from datetime import date, timedelta
from decimal import Decimal

FLAT_BOARD = "flat_board"
NESTED_BOARD = "nested_board"
SHEET = "sheet"

# Run date for the predefined ``*_query`` functions. The underlying jobs accept any date.
REPORT_DATE = date(2026, 6, 30)

# Labels for rows with no city and for rollup rows across all cities.
UNKNOWN = "Unknown"
ALL_CITIES = "All Cities"

# Each board's level codes by seniority bucket. By default, marts count only flat board codes.
FLAT_LEVELS = {
    "junior": ("entry_level",),
    "middle": ("mid_level",),
    "senior": ("senior", "manager", "executive"),
}
NESTED_LEVELS = {
    "junior": ("noExperience",),
    "middle": ("between1And3",),
    "senior": ("between3And6", "moreThan6"),
}
ALL_LEVELS = {
    bucket: codes + NESTED_LEVELS[bucket] for bucket, codes in FLAT_LEVELS.items()
}

# Maximum length in characters of each field and of a skill name in the core tables.
MAX_LENGTHS = {
    "company": 200,
    "industry": 200,
    "city": 40,
    "region": 100,
    "currency": 6,
    "level": 100,
    "employment": 100,
}
MAX_SKILL_LENGTH = 100

# Roubles per unit of currency at load time. Any other currency is converted through USD.
RUB_RATES = {
    "RUR": Decimal(1),
    "RUB": Decimal(1),
    "EUR": Decimal(100),
    "USD": Decimal(90),
}

# Lookback window for each extraction, to catch late-arriving postings.
LOOKBACK_DAYS = 10

# Number of days after publication that a posting is considered current.
MAX_AGE_DAYS = 30

# Sources that must load within the readiness window before the transform, keyed by column label.
GATING_SOURCES = {"flat": FLAT_BOARD, "sheet": SHEET}
READINESS_WINDOW = timedelta(minutes=15)
