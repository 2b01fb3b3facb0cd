"""Default settings for the two main jobs. Functions accept them as parameters."""

from datetime import timedelta

# Sensor monitor. A reading is hot when its temperature is strictly above the threshold. The hot
# readings in the latest window are ranked after every batch interval; the summary shows the top
# two. Readings remain queryable for the retention period.
THRESHOLD = 100
BATCH_INTERVAL = timedelta(seconds=2)
WINDOW_LENGTH = timedelta(seconds=20)
TOP_N = 5
TOP_N_SHOWN = 2
RETENTION = timedelta(minutes=1)

# Alert message template (formatted with the sensor id and temperature) and the name of the SQL
# view that exposes hot readings.
ALERT_TEMPLATE = "Sensor id %s has temp of %s"
HOT_VIEW = "hot_sensors"

# Clustering job: number of clusters, maximum k-means iterations, percentage of pickups used for
# training, and the random seed for every split and fit.
ZONES = 10
ITERATIONS = 3
TRAIN_PERCENT = 70
SEED = 5043
