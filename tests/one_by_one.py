"""Reference coordination store that applies calls sequentially, used as a test oracle for the set-based operators."""

import json
import re
from collections.abc import Iterable
from datetime import timedelta

from fleetledger.model import JOB_OPS

STRING_OR_COMMENT = re.compile(r'("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', re.DOTALL)


def get_ordered_calls(feed: Iterable[dict], *ops: str) -> list[dict]:
    """Return the feed's calls deduplicated and sorted by ``seq``, optionally filtered to ``ops``."""
    return [
        call
        for _, call in sorted({call["seq"]: call for call in feed}.items())
        if not ops or call["op"] in ops
    ]


def parse_placement(config: str | None) -> dict | None:
    try:
        general = json.loads(
            STRING_OR_COMMENT.sub(lambda match: match[1] or " ", config)
        )["general"]
        weight = general.get("weight")
        names = general.get("worker_affinity")
    except (TypeError, ValueError, KeyError, AttributeError):
        return None
    return {
        "config": config,
        "weight": float(weight) if type(weight) in (int, float) and weight else 1.0,
        "worker_affinity": (
            ",".join(name for name in names if isinstance(name, str))
            if isinstance(names, list)
            else ""
        ),
    }


class ReferenceStore:
    def __init__(self, workers: Iterable[dict] = (), jobs: Iterable[dict] = ()):
        self.workers = {
            (row["cluster_id"], row["name"]): dict(row)
            for row in sorted(workers, key=lambda row: -row["id"])
        }
        self.jobs = {
            (row["cluster_id"], row["uuid"]): dict(row)
            for row in sorted(jobs, key=lambda row: -row["id"])
        }
        self.worker_log = []
        self.job_log = []
        self.outbox = []
        self.rejected = []

    def worker_call(self, call: dict) -> None:
        key = (call["cluster_id"], call["name"])
        op = call["op"]
        worker = self.workers.get(key)
        peers = [
            peer
            for (cluster_id, _), peer in self.workers.items()
            if cluster_id == call["cluster_id"]
        ]
        has_leader = any(peer["lstatus"] == "leader" for peer in peers)
        if op == "register":
            worker = self.workers.setdefault(
                key, {"id": None, "cluster_id": key[0], "name": key[1]}
            )
            self._change_worker(worker, call, status="alive", lstatus="")
        elif op == "shutdown":
            self._send(call, call["name"], "shutdown", "{}", 60)
        elif op == "announce" and worker and not has_leader:
            self._change_worker(worker, call, lstatus="candidate")
        elif op == "check" and worker:
            candidates = [
                peer["name"] for peer in peers if peer["lstatus"] == "candidate"
            ]
            is_elected = (
                not has_leader and max(candidates, default=None) == call["name"]
            )
            for peer in peers if is_elected else ():
                peer["lstatus"] = ""
            self._change_worker(worker, call, lstatus="leader" if is_elected else "")
        elif op not in ("set_status", "set_lstatus", "delete"):
            return
        elif worker is None:
            self._reject(call, "missing")
        elif op == "delete" and worker["status"] == "unloaded":
            del self.workers[key]
        elif op == "delete" or call["arg"] is None:
            self._reject(call, "not_unloaded" if op == "delete" else "null_argument")
        else:
            self._change_worker(worker, call, **{op.removeprefix("set_"): call["arg"]})

    def heartbeat(self, event: dict) -> None:
        if worker := self.workers.get((event["cluster_id"], event["worker"])):
            worker["last_ping"] = max(worker["last_ping"], event["ts"])

    def job_call(self, call: dict) -> None:
        key = (call["cluster_id"], call["uuid"])
        op = call["op"]
        job = self.jobs.get(key)
        ping_update = {"last_ping": call["ts"]}
        reason = self._objection(call, job)
        if reason:
            self._reject(call, reason)
            if reason == "wrong_owner":
                self._change_job(job, call)
        elif op == "register":
            defaults = dict.fromkeys(("id", "worker", "error", "pid")) | {
                "status": "unassigned",
                "enabled": 0,
                **ping_update,
            }
            job = self.jobs.setdefault(
                key, {"cluster_id": key[0], "uuid": key[1], **defaults}
            )
            self._change_job(job, call, **parse_placement(call["config"]))
        elif op == "assign":
            self._change_job(
                job, call, worker=call["worker"], status="waiting", **ping_update
            )
        elif op == "set_status":
            self._change_job(
                job, call, status=call["status"], error=call["error"], **ping_update
            )
        elif op == "set_pid":
            self._change_job(job, call, pid=call["pid"], **ping_update)
        elif op == "clear_error":
            self._change_job(job, call, status="unassigned", error=None, **ping_update)
        elif op in ("enable", "disable"):
            self._change_job(job, call, enabled=int(op == "enable"))
        elif op in ("stop", "kill"):
            self._change_job(job, call, enabled=0)
            content = json.dumps(
                {"uuid": key[1]}, ensure_ascii=False, separators=(",", ":")
            )
            self._send(call, job["worker"], f"{op}_topology", content, 30)
        elif op == "delete":
            del self.jobs[key]

    @staticmethod
    def _objection(call: dict, job: dict | None) -> str | None:
        op = call["op"]
        if op not in JOB_OPS:
            return "unknown_op"
        if op == "register":
            return None if parse_placement(call["config"]) else "bad_config"
        if job is None:
            return "not_found"
        if op == "set_status" and call["status"] is None:
            return "null_argument"
        if op == "set_status" and call["worker"] and call["worker"] != job["worker"]:
            return "wrong_owner"
        if op == "clear_error" and job["status"] != "error":
            return "not_error"
        return "no_worker" if op in ("stop", "kill") and not job["worker"] else None

    def _change_worker(self, worker: dict, call: dict, **values: object) -> None:
        worker.update(values, last_ping=call["ts"])
        self.worker_log.append(self._entry(worker, call))

    def _change_job(self, job: dict, call: dict, **values: object) -> None:
        job.update(values)
        self.job_log.append(self._entry(job, call))

    @staticmethod
    def _entry(row: dict, call: dict) -> dict:
        state = {
            name: value
            for name, value in row.items()
            if name not in ("id", "last_ping", "config")
        }
        return {"seq": call["seq"], "ts": call["ts"], **state}

    def _reject(self, call: dict, reason: str) -> None:
        self.rejected.append({"seq": call["seq"], "reason": reason})

    def _send(
        self, call: dict, worker: str, cmd: str, content: str, ttl_seconds: int
    ) -> None:
        timestamps = {
            "created": call["ts"],
            "valid_until": call["ts"] + timedelta(seconds=ttl_seconds),
        }
        recipient = {"cluster_id": call["cluster_id"], "worker": worker}
        self.outbox.append(
            {
                "seq": call["seq"],
                **recipient,
                "cmd": cmd,
                "content": content,
                **timestamps,
            }
        )
