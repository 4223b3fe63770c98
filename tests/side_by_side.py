"""Distribute multi-file test runs across pytest workers, since Spark leaves most cores idle on tiny tables.

Set `TEST_WORKERS=1` to run all tests in a single process, which is required when using a debugger.
"""

import json
import os
import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor, as_completed
from itertools import cycle, groupby

WORKERS = "TEST_WORKERS"
REPORT_FILE = "TEST_REPORT_FILE"


class ParallelTestPlugin:
    """Pytest plugin that runs tests in parallel. Workers write reports to files, and the main process replays them."""

    def __init__(self, config):
        self.config = config

    def pytest_runtest_logreport(self, report):
        if REPORT_FILE in os.environ:
            data = self.config.hook.pytest_report_to_serializable(
                config=self.config, report=report
            )
            with open(os.environ[REPORT_FILE], "a") as report_file:
                print(json.dumps(data), file=report_file)

    def pytest_runtestloop(self, session):
        n_workers = int(os.environ.get(WORKERS, min(4, os.cpu_count() // 2)))
        n_files = len({item.path for item in session.items})
        if (
            min(n_workers, n_files) < 2
            or session.testsfailed
            or self.config.option.collectonly
        ):
            return None
        shards = [[] for _ in range(n_workers)]
        for shard, (_, cases) in zip(
            cycle(shards), groupby(session.items, lambda item: item.function)
        ):
            shard.extend(case.nodeid for case in cases)
        hooks = self.config.hook
        with ThreadPoolExecutor(n_workers) as pool:
            for future in as_completed(
                pool.submit(self._run, shard) for shard in shards if shard
            ):
                for data in future.result():
                    report = hooks.pytest_report_from_serializable(
                        config=self.config, data=data
                    )
                    hooks.pytest_runtest_logreport(report=report)
        return True

    def _run(self, node_ids):
        command = [
            sys.executable,
            "-m",
            "pytest",
            f"--maxfail={self.config.option.maxfail or 0}",
            *node_ids,
        ]
        with tempfile.NamedTemporaryFile("r") as report_file:
            environment = os.environ | {WORKERS: "1", REPORT_FILE: report_file.name}
            process = subprocess.run(
                command,
                cwd=self.config.rootpath,
                env=environment,
                capture_output=True,
                text=True,
            )
            reports = [json.loads(line) for line in report_file]
        if process.returncode and not any(
            report["outcome"] == "failed" for report in reports
        ):
            raise RuntimeError(
                f"A test process broke off:\n{process.stdout}\n{process.stderr}"
            )
        return reports
