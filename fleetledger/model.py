"""Key columns, allowed values and limits of the coordination store."""

from datetime import datetime, timedelta

# Names are not unique across clusters, so every key starts with the cluster ID.
CLUSTER = ("cluster_id",)
WORKER = ("cluster_id", "name")
JOB = ("cluster_id", "uuid")
SETTING = ("cluster_id", "name")
# Foreign key to a worker from jobs, messages and heartbeats.
HOST = ("cluster_id", "worker")

# Audit log sort order: by timestamp, with the ID as a tiebreaker.
LOG_ORDER = ("ts", "id")

# Feeds of state-changing calls. Calls with equal timestamps are applied in this order.
CALL_FEEDS = ("worker_requests", "job_requests", "message_sends")

# Values written by the cluster software. The store itself accepts any string.
WORKER_STATUSES = ("alive", "closing", "dead", "unloaded")
LEADERSHIP_STATUSES = ("", "candidate", "leader")
JOB_STATUSES = ("unassigned", "waiting", "running", "error")
JOB_OPS = (
    "register",
    "assign",
    "set_status",
    "set_pid",
    "enable",
    "disable",
    "clear_error",
    "stop",
    "kill",
    "delete",
    "info",
)

# Maximum string length of each column, in code points.
MAX_LENGTHS = {
    "status": 10,
    "lstatus": 10,
    "name": 100,
    "uuid": 100,
    "worker": 100,
    "cmd": 100,
    "worker_affinity": 200,
    "error": 1000,
}

# Timing rules of the coordination protocol.
WORKER_TIMEOUT = timedelta(seconds=30)
LEADER_LEASE = timedelta(seconds=10)
WAITING_TIMEOUT = timedelta(seconds=30)
START_VALIDITY = timedelta(seconds=30)
STOP_VALIDITY = timedelta(seconds=30)
SHUTDOWN_VALIDITY = timedelta(seconds=60)
RETRY_DELAY = timedelta(seconds=10)

RECENT_HISTORY_ROWS = 100
SCHEMA_VERSION = 17
VERSION_SETTING = "db_version"

# Defaults for the jobs' time arguments. Jobs never read the wall clock, so reruns are deterministic.
SNAPSHOT_AT = datetime(2025, 3, 1)
HISTORY_START = SNAPSHOT_AT - timedelta(days=28)
FEED_END = SNAPSHOT_AT + timedelta(minutes=30)
