"""Default analysis parameters.

These are the values the factory's retest analysis has always used; every job
takes them as plain arguments so a caller can override any of them.
"""

from __future__ import annotations

# Default analysis window, inclusive at both ends, UTC.
DEFAULT_START = "2025-07-07 07:00:00"
DEFAULT_END = "2025-08-09 07:00:00"

# Attempts at this station estimate how many units a model produced.
VOLUME_STATION = "TOP42"
# Error code with which station software asks for a retest; only it drives retry logic.
RETRY_CODE = "E034"
# Number of highest-volume models analysed.
TOP_N = 5
# A learned route must visit more than five stations.
MIN_ROUTE_LENGTH = 6
# Stations that share a step with the station before them.
LINKED_STATIONS = ("TOP31", "TOP51")
# A wait longer than this, without forward progress, opens a new retest session.
GAP_SECONDS = 3600
# Label given to a missing first defect item by the labelled report variants.
NULL_ITEM_LABEL = "0"
