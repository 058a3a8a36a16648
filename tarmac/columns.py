"""Column names of the on-time records and of the tables derived from them."""

# The 29 source columns of a delivered on-time record, in the delivery order.
SOURCE_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# The sixteen source columns the delay model never uses.
DROPPED_COLUMNS = (
    "Year", "ArrTime", "FlightNum", "TailNum", "ActualElapsedTime", "AirTime",
    "TaxiIn", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "CRSArrTime",
    "LateAircraftDelay",
)

# The thirteen source columns cleaning keeps, as spelled in the source.
KEPT_SOURCE_COLUMNS = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "UniqueCarrier", "CRSElapsedTime", "ArrDelay", "DepDelay", "Origin",
    "Dest", "Distance", "TaxiOut",
)

# Fields whose exact text 'NA' marks a flight as incomplete.
NA_TESTED_COLUMNS = ("DepDelay", "DepTime", "TaxiOut", "ArrDelay", "CRSElapsedTime")

# Source columns typed as 32-bit integers, with their output names.
INT_COLUMNS = (
    ("Month", "Month"),
    ("DayofMonth", "DayOfMonth"),
    ("DayOfWeek", "DayOfWeek"),
    ("CRSElapsedTime", "CRSElapsedTime"),
    ("ArrDelay", "ArrDelay"),
    ("DepDelay", "DepDelay"),
    ("Distance", "Distance"),
    ("TaxiOut", "TaxiOut"),
)

# Clock-time columns replaced by their hour.
HOUR_COLUMNS = ("DepTime", "CRSDepTime")

# Code columns kept as exact text.
CODE_COLUMNS = ("UniqueCarrier", "Origin", "Dest")

# Output order of the clean flight table (after the row key).
CLEAN_COLUMNS = (
    "Month", "DayOfMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut",
    "UniqueCarrier", "Origin", "Dest",
)

# The seven categorical columns, in the order their codes are added.
CATEGORICAL_COLUMNS = (
    "Month", "DayOfMonth", "DayOfWeek", "Origin", "Dest", "UniqueCarrier",
    "CRSDepTime",
)

# Categorical feature slots 0..6 of the feature vector, by source column.
CATEGORICAL_SLOTS = (
    "Month", "DayOfMonth", "DayOfWeek", "UniqueCarrier", "Origin", "Dest",
    "CRSDepTime",
)

# Continuous columns that are scaled, slots 8..11.
SCALED_COLUMNS = ("DepDelay", "MeanArrDelay", "Distance", "TaxiOut")

# Unscaled numeric slot 7.
UNSCALED_COLUMN = "CRSElapsedTime"

# Columns of the per-aircraft history table (after the row key).
HISTORY_COLUMNS = (
    "TailNum", "Year", "Month", "DayOfMonth", "DayOfWeek", "DepTime", "ArrDelay",
)

# Time order of an aircraft's flights; the row key breaks ties.
HISTORY_TIME_ORDER = ("Year", "Month", "DayOfMonth", "DepTime")

LABEL = "ArrDelay"
HOUR_KEY = "CRSDepTime"


def index_name(column: str) -> str:
    """Name of the code column of a categorical column."""
    return f"{column}Indx"
