"""Business rules and constants shared across jobs."""

# A flight is on time if it arrives less than this many minutes late.
ONTIME_MINUTES = 15

# The meeting is cancelled when the on-time probability is below this threshold.
CANCEL_THRESHOLD = 0.7

# Numeric features used by every model, in weight order.
NUMERIC_FEATURES = ("dep_delay", "taxi_out", "distance")

# Carrier vocabulary of the models, in embedding index order.
CARRIERS = (
    "9E",
    "AA",
    "AS",
    "B6",
    "DL",
    "F9",
    "WN",
    "G4",
    "HA",
    "MQ",
    "NK",
    "YX",
    "OO",
    "OH",
    "UA",
)

# The number of hash buckets for origin and destination airports.
ORIGIN_BUCKETS = 1000
DEST_BUCKETS = 100

# Local time columns of a flight report, grouped by the airport whose time zone applies.
CLOCK_COLUMNS_BY_SIDE = {
    "origin": ("crs_dep_time", "dep_time", "wheels_off"),
    "dest": ("wheels_on", "crs_arr_time", "arr_time"),
}
CLOCK_COLUMNS = CLOCK_COLUMNS_BY_SIDE["origin"] + CLOCK_COLUMNS_BY_SIDE["dest"]

# Flight event types in chronological order, mapped to their event-time columns.
EVENT_TIME_COLUMNS = {
    "departed": "dep_time",
    "wheelsoff": "wheels_off",
    "arrived": "arr_time",
}
EVENT_TYPES = tuple(EVENT_TIME_COLUMNS)

# Fields masked for each event type.
MASKED_FIELDS = {
    "departed": (
        "taxi_out",
        "wheels_off",
        "wheels_on",
        "taxi_in",
        "arr_time",
        "arr_delay",
        "distance",
    ),
    "wheelsoff": ("wheels_on", "taxi_in", "arr_time", "arr_delay", "distance"),
}

# Metrics recorded for each training epoch.
HISTORY_METRICS = ("loss", "accuracy", "rmse", "val_loss", "val_accuracy", "val_rmse")

# Training stops after this many consecutive epochs without improving on the best validation loss.
EARLY_STOPPING_PATIENCE = 3

# Rows per gradient step.
BATCH_SIZE = 64

# Column that holds the reason a row was rejected. It is null for accepted rows.
REJECT_REASON = "reject_reason"
