"""Default parameters of the monitoring jobs: the dashboard's clock and ranges.

The topic holds the week 2025-06-01 .. 2025-06-07 (UTC); "now" for the dashboard and
API defaults is the last second of that week, and the dashboard's default range is the
hour ending then. The archive's history panel ends on the day before the topic starts.
"""

import datetime as dt

# Last second of the topic's week, 2025-06-07T23:59:59Z, used as "now".
AS_OF = 1749340799
# The dashboard's default range: the last hour, 2025-06-07T23:00:00Z .. 23:59:59Z.
RANGE_START = 1749337200
RANGE_END = 1749340799
# Hourly snapshot history: the last second of every hour of the week (168 hours).
HISTORY_FIRST_AS_OF = 1748739599
HISTORY_STEP_S = 3600
HISTORY_HOURS = 168
# Forecasts start with the topic's week, 2025-06-01T00:00:00Z, and cover its 168 hours.
FORECAST_START = 1748736000
FORECAST_HOURS = 168
# The maintenance report covers the topic's week.
WEEK_START = 1748736000
# Archive day ranges.
SCAN_FIRST_DAY = dt.date(2025, 5, 1)
SCAN_LAST_DAY = dt.date(2025, 5, 7)
HISTORY_LAST_DAY = dt.date(2025, 5, 31)
# First day the topic covers; older event days belong to the archive.
TOPIC_FIRST_DAY = dt.date(2025, 6, 1)
# A dashboard query for the default range and metric.
DEFAULT_QUERY_BODY = (
    '{"range": {"from": "2025-06-07T23:00:00.000Z", "to": "2025-06-07T23:59:59.000Z"}, '
    '"targets": [{"target": "temperature"}]}'
)
