"""Default job settings."""

# Time zone for the reports' calendar days and wall-clock bounds.
TIME_ZONE = "Asia/Jakarta"

# Default reporting scope.
DEFAULT_ZONE = "main"

# Maximum number of series in a capped selection.
MAX_SERIES = 700

# Latency thresholds in milliseconds between green and yellow, and between yellow and red.
YELLOW_MS = 1000
RED_MS = 2000

# Percentiles reported by minute and by day.
MINUTE_PERCENTILES = (50, 75, 95)
DAILY_PERCENTILES = (50, 70, 90)

# Local wall-clock ranges for the band reports and the daily summary; the end is exclusive.
BAND_REPORT_START = "2024-09-08T00:00:00"
BAND_REPORT_END = "2024-09-09T00:00:00"
DAILY_REPORT_START = "2024-08-26T00:00:00"
DAILY_REPORT_END = "2024-09-11T00:00:00"
